"""paddock: batch and streaming analytics over motor-racing history and incident-complaint logs, on Spark.

Layout:

* ``paddock.sources``   - declared table schemas, readers, writers, format conversion, keyed tables.
* ``paddock.functions`` - column expressions: lap-time durations, lenient numbers, half-up rounding,
  wall-clock timestamps, text labels, and their SQL registrations.
* ``paddock.operators`` - ``DataFrame -> DataFrame`` building blocks: season finales, lap sequences,
  driver cohorts, teammate comparisons, rank fusion, interval joins, sketches, graphs and ratings.
* ``paddock.plans``     - end-to-end jobs ``job(spark, data_dir)`` that read a folder of tables,
  compose the operators and, where the job says so, write their output.
* ``paddock.streaming`` - Structured Streaming versions of the live-feed jobs.

Most operators are lazy Spark plans of built-in expressions. Rankings, graphs, ratings and learned models run jobs while they
are planned: they store intermediate tables, and bring only counts and bounded summaries to the driver.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
