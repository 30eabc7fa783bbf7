"""End-to-end jobs: ``job(spark, data_dir)`` reads the tables under ``data_dir`` (as ``<table>.parquet``,
a ``<table>/`` Parquet folder or ``<table>.csv``) and returns a DataFrame."""
