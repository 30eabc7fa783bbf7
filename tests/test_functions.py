"""Column expressions on small hand-built rows, including odd ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from paddock.functions.durations import duration_kind, format_duration, parse_duration
from paddock.functions.numeric import lenient_double, lenient_int, round_ratio
from paddock.functions.text import concat_strict, null_marker
from paddock.functions.timestamps import epoch_seconds, parse_wall_clock


def test_parse_duration_kinds(spark):
    rows = [("1:23.456",), ("12:03.001",), ("\\N",), (None,), ("97.412",), ("1:23.456 ",), ("1:2.345",),
            ("123:00.000",), ("1:23.456\n",), ("a:bc.def",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select("t", parse_duration("t").alias("ms"), duration_kind("t").alias("k")).collect()
    assert [(r.ms, r.k) for r in got] == [
        (83456, "valid"), (723001, "valid"), (180000, "marker"), (None, "null"), (None, "malformed"),
        (None, "malformed"), (None, "malformed"), (None, "malformed"), (None, "malformed"), (None, "malformed"),
    ]


def test_format_duration_round_trip(spark):
    df = spark.range(0, 6_000_000, 997).select(F.col("id").alias("ms"))
    back = df.select("ms", parse_duration(format_duration("ms"), None).alias("back"))
    assert back.where(F.col("ms") != F.col("back")).count() == 0
    fixed = spark.createDataFrame([(0,), (63003,), (600000,), (None,)], "ms long").select(
        format_duration("ms").alias("f")).collect()
    assert [r.f for r in fixed] == ["0:00.000", "1:03.003", "10:00.000", None]


def test_lenient_numbers(spark):
    df = spark.createDataFrame([("12",), ("12.9",), ("\\N",), ("abc",), (None,), ("-3",), (" 4",), ("7.",)], "t string")
    got = df.select(lenient_int("t").alias("i"), lenient_double("t").alias("d")).collect()
    assert [r.i for r in got] == [12, 12, None, None, None, None, None, 7]
    assert [r.d for r in got] == [12.0, 12.9, None, None, None, None, None, 7.0]


def test_round_ratio_is_half_up_and_exact(spark):
    df = spark.createDataFrame([(23, 40), (1, 8), (-1, 8), (2, 3), (0, 5), (5, 0), (1, None)], "n long, d long")
    got = [r.r for r in df.select(round_ratio("n", "d", 2).alias("r")).collect()]
    assert got == [0.58, 0.13, -0.13, 0.67, 0.0, None, None]
    pct = df.limit(2).select(round_ratio("n", "d", 2, scale=100).alias("r")).collect()
    assert [r.r for r in pct] == [57.5, 12.5]


def test_wall_clock_parse(spark):
    # Made-up date and time texts for the test, covering the dirty shapes of the complaint log.
    rows = [("03/08/2015", "02:30:00"), ("02/29/2016", "23:59:59"), ("02/30/2015", "10:00:00"),
            ("01/01/2015", "24:00:00"), (None, "10:00:00"), ("01/01/2015", None), ("06/15/1015", "12:00:00"),
            ("1/1/2015", "10:00:00"), ("12/31/2015", "23:30:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r.ts for r in df.select(parse_wall_clock("d", "t").alias("ts")).collect()]
    assert got == [datetime(2015, 3, 8, 2, 30), datetime(2016, 2, 29, 23, 59, 59), None, None, None, None,
                   datetime(1015, 6, 15, 12, 0), None, datetime(2015, 12, 31, 23, 30)]
    secs = df.select(epoch_seconds(parse_wall_clock("d", "t")).alias("s")).collect()[0].s
    assert secs == int((datetime(2015, 3, 8, 2, 30) - datetime(1970, 1, 1)).total_seconds())


def test_text_helpers(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None), ("\\N", "x ")], "x string, y string")
    got = df.select(concat_strict("x", "y").alias("c"), null_marker("x").alias("n")).collect()
    assert [(r.c, r.n) for r in got] == [("a b", "a"), (None, "a"), ("\\N x ", None)]


def _python_lap_ms(text):
    import re

    if text is None:
        return None
    if text == "\\N":
        return 180000
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})\.([0-9]{3})", text)
    return int(m.group(1)) * 60000 + int(m.group(2)) * 1000 + int(m.group(3)) if m else None


def _python_wall_clock(d, t):
    import re

    if d is None or t is None:
        return None
    if not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", d) or not re.fullmatch(r"[0-9]{2}:[0-9]{2}:[0-9]{2}", t):
        return None
    try:
        return datetime(int(d[6:10]), int(d[0:2]), int(d[3:5]), int(t[0:2]), int(t[3:5]), int(t[6:8]))
    except ValueError:
        return None


def test_parsers_match_python_on_random_text(spark):
    import random

    rng = random.Random(3)
    digits = "0123456789"
    pieces = [":", ".", " ", "/", "a", "\\N", "", "0", "9"]

    def noisy(template):
        out = []
        for ch in template:
            r = rng.random()
            if r < 0.04:
                out.append(rng.choice(pieces))
            elif r < 0.06:
                continue
            else:
                out.append(rng.choice(digits) if ch == "d" else ch)
        return "".join(out)

    laps = [noisy(rng.choice(["d:dd.ddd", "dd:dd.ddd", "dd.ddd"])) for _ in range(3000)] + ["\\N", None]
    df = spark.createDataFrame([(x,) for x in laps], "t string")
    got = [r.ms for r in df.select(parse_duration("t").alias("ms")).collect()]
    assert got == [_python_lap_ms(x) for x in laps]

    stamps = [(noisy("dd/dd/dddd"), noisy("dd:dd:dd")) for _ in range(3000)]
    stamps += [("02/29/2016", "12:00:00"), ("02/29/2015", "12:00:00"), ("12/31/1015", "23:59:59"), (None, None),
               ("01/01/0000", "00:00:00"), ("01/01/0001", "00:00:00")]
    df = spark.createDataFrame(stamps, "d string, t string")
    got = [r.ts for r in df.select(parse_wall_clock("d", "t").alias("ts")).collect()]
    assert got == [_python_wall_clock(d, t) for d, t in stamps]


def test_round_ratio_matches_decimal_half_up(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(5)
    rows = [(rng.randint(-10**6, 10**6), rng.randint(1, 10**4)) for _ in range(3000)] + [(1, 8), (-5, 8), (0, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(round_ratio("n", "d", 2).alias("a"), round_ratio("n", "d", 4, scale=100).alias("b")).collect()
    for (n, d), r in zip(rows, got):
        a = float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        b = float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
        assert r.a == a and r.b == b, (n, d, r)
