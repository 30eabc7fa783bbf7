"""Streaming jobs over the lap-timing, pit-stop, results and complaint feeds.

Each job takes ``(spark, data_dir)`` plus an optional ``output`` folder (default: a new folder under
the session's shared directory), runs the stream to the end of the available input, restarts it from
its checkpoint, and returns the sink's final contents.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from paddock.functions.numeric import lenient_int
from paddock.functions.text import canonical_text
from paddock.functions.timestamps import parse_date
from paddock.operators.complaints import LEFT_BOROUGHS, RIGHT_BOROUGHS, TWO_HOURS, with_start
from paddock.operators.intervals import interval_join
from paddock.session import fresh_dir
from paddock.sources.tables import TableFolder
from paddock.streaming.common import run_to_keyed_table, run_to_parquet, stream_table


# The per-group functions below run in Python workers; shipping this module by value lets them
# run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


def _out(spark: SparkSession, name: str, output: str | None) -> str:
    return output or fresh_dir(spark, name)


# --- lap feed -------------------------------------------------------------------------------------

POSITION_CHANGES_SCHEMA = _schema(
    ("raceId", LongType()), ("driverId", LongType()), ("positionsGained", LongType()), ("positionsLost", LongType())
)
LAP_STATE_SCHEMA = "laps array<int>, positions array<int>"


def _position_changes_state(key, batches, state):
    """Keeps the (lap, position) sequence of one driver in one race and re-scores it on every update,
    so a late lap lands in its place as if it had arrived in order; repeated laps overwrite themselves."""
    laps, positions = (list(state.get[0]), list(state.get[1])) if state.exists else ([], [])
    seen = pd.DataFrame({"lap": laps, "position": positions}, dtype="int64")
    frames = [seen] + [b[["lap", "position"]].astype("int64") for b in batches]
    seq = pd.concat(frames, ignore_index=True).drop_duplicates("lap", keep="last").sort_values("lap")
    d = np.diff(seq["position"].to_numpy())
    state.update((seq["lap"].tolist(), seq["position"].tolist()))
    yield pd.DataFrame({
        "raceId": [key[0]], "driverId": [key[1]],
        "positionsGained": [int(-d[d < 0].sum())], "positionsLost": [int(d[d > 0].sum())],
    })


def streaming_position_changes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Places gained and lost per driver and race, maintained while lap rows arrive."""
    out = _out(spark, "streaming_position_changes", output)
    laps = stream_table(spark, data_dir, "lap_times").select("raceId", "driverId", "lap", "position")
    result = laps.groupBy("raceId", "driverId").applyInPandasWithState(
        _position_changes_state, POSITION_CHANGES_SCHEMA, LAP_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return run_to_keyed_table(result, f"{out}/table", ["raceId", "driverId"], f"{out}/checkpoint")


def streaming_laps_led(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running count of distinct laps led per driver and race; repeated rows never count twice."""
    out = _out(spark, "streaming_laps_led", output)
    led = (
        stream_table(spark, data_dir, "lap_times")
        .where(F.col("position") == 1)
        .select("raceId", "driverId", "lap")
        .dropDuplicates(["raceId", "driverId", "lap"])
    )
    result = led.groupBy("raceId", "driverId").agg(F.count(F.lit(1)).alias("lapsLed"))
    return run_to_keyed_table(result, f"{out}/table", ["raceId", "driverId"], f"{out}/checkpoint")


LEAD_CHANGES_SCHEMA = _schema(
    ("raceId", LongType()), ("leaders", LongType()), ("leadChanges", LongType()), ("firstLeaderId", LongType())
)
LEADER_STATE_SCHEMA = "laps array<int>, leaders array<bigint>"


def _lead_changes_state(key, batches, state):
    """Keeps the leader of every led lap of one race (lowest driverId when several) and recounts."""
    laps, leaders = (list(state.get[0]), list(state.get[1])) if state.exists else ([], [])
    seen = pd.DataFrame({"lap": laps, "driverId": leaders}, dtype="int64")
    frames = [seen] + [b[["lap", "driverId"]].astype("int64") for b in batches]
    seq = pd.concat(frames, ignore_index=True).groupby("lap", as_index=False)["driverId"].min().sort_values("lap")
    ids = seq["driverId"].to_numpy()
    state.update((seq["lap"].tolist(), seq["driverId"].tolist()))
    yield pd.DataFrame({
        "raceId": [key[0]], "leaders": [int(len(np.unique(ids)))],
        "leadChanges": [int((ids[1:] != ids[:-1]).sum())], "firstLeaderId": [int(ids[0])],
    })


def streaming_lead_changes(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Lead changes per race as laps arrive; a late lap is slotted into lap order."""
    out = _out(spark, "streaming_lead_changes", output)
    led = stream_table(spark, data_dir, "lap_times").where(F.col("position") == 1).select("raceId", "lap", "driverId")
    result = led.groupBy("raceId").applyInPandasWithState(
        _lead_changes_state, LEAD_CHANGES_SCHEMA, LEADER_STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return run_to_keyed_table(result, f"{out}/table", ["raceId"], f"{out}/checkpoint")


# --- pit stops and results ------------------------------------------------------------------------

LONG_STOP_MS = 60000
PIT_ALERT_COLUMNS = ["raceId", "driverId", "stop", "lap", "milliseconds"]


def streaming_long_pit_stop_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Pit stops over one minute, appended once each to a Parquet folder."""
    out = _out(spark, "streaming_long_pit_stop_alerts", output)
    alerts = (
        stream_table(spark, data_dir, "pit_stops")
        .where(F.col("milliseconds") > LONG_STOP_MS)
        .select(*PIT_ALERT_COLUMNS)
        .dropDuplicates(["raceId", "driverId", "stop"])
    )
    return run_to_parquet(alerts, f"{out}/alerts", f"{out}/checkpoint", PIT_ALERT_COLUMNS)


def streaming_season_points(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running points, wins and races per driver and season; each result is joined with the static
    race calendar (results of unlisted races are ignored)."""
    out = _out(spark, "streaming_season_points", output)
    calendar = TableFolder(spark, data_dir).races.select("raceId", "year")
    results = stream_table(spark, data_dir, "results").select(
        "raceId", "driverId", "points", lenient_int("position").alias("pos"))
    result = results.join(calendar, "raceId").groupBy("year", "driverId").agg(
        F.sum("points").alias("points"),
        F.count_if(F.col("pos") == 1).alias("wins"),
        F.count(F.lit(1)).alias("races"),
    ).select(F.col("year").cast("long").alias("year"), "driverId", "points", "wins", "races")
    return run_to_keyed_table(result, f"{out}/table", ["year", "driverId"], f"{out}/checkpoint").select(
        F.col("year").cast("int").alias("year"), "driverId", "points", "wins", "races")


# --- complaint feed -------------------------------------------------------------------------------

def streaming_complaint_counts_hourly(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hourly complaint counts per canonical borough by start time, late reports included.

    No watermark is set: a report months after the event must still reach its hour, so the dedupe
    keys and the hourly counts stay in the state store (RocksDB is the provider to use at scale).
    """
    out = _out(spark, "streaming_complaint_counts_hourly", output)
    c = stream_table(spark, data_dir, "complaints")
    rows = with_start(c.select("cmplnt_num", "boro_nm", "cmplnt_fr_dt", "cmplnt_fr_tm"), "start").where(
        F.col("start").isNotNull()).select("cmplnt_num", canonical_text("boro_nm").alias("borough"), "start").dropDuplicates(
        ["cmplnt_num", "start"])
    result = rows.groupBy("borough", F.window("start", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("complaints")
    ).select("borough", F.col("w.start").alias("window_start"), "complaints")
    return run_to_keyed_table(result, f"{out}/table", ["borough", "window_start"], f"{out}/checkpoint")


def streaming_complaint_dedupe(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current view with one row per complaint number: arrivals and the latest valid report date."""
    out = _out(spark, "streaming_complaint_dedupe", output)
    c = stream_table(spark, data_dir, "complaints")
    result = c.groupBy("cmplnt_num").agg(
        F.count(F.lit(1)).alias("arrivals"), F.max(parse_date("rpt_dt")).alias("latestReport"))
    return run_to_keyed_table(result, f"{out}/table", ["cmplnt_num"], f"{out}/checkpoint")


FOLLOW_ON_COLUMNS = ["left_ts", "left_id", "right_ts", "right_id"]


def _side(c: DataFrame, boroughs, year: int, id_name: str, ts_name: str) -> DataFrame:
    """Distinct (number, start) of one side, starting in ``year`` (suffix test on the date text)."""
    rows = c.where(F.col("boro_nm").isin(*boroughs) & F.col("cmplnt_fr_dt").endswith(f"/{year:04d}")).select(
        "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm")
    rows = with_start(rows, ts_name).where(F.col(ts_name).isNotNull())
    return rows.select(F.col("cmplnt_num").alias(id_name), ts_name).dropDuplicates([id_name, ts_name])


def streaming_follow_on_incidents(spark: SparkSession, data_dir: str, output: str | None = None,
                                  year: int = 2015) -> DataFrame:
    """Follow-on pairs emitted as complaints stream in: the stream joined with itself over the band.

    Each side is deduplicated on (number, start) before the join, so every pair is emitted exactly
    once whichever side arrives first; join state is kept without a watermark, since a record may
    arrive arbitrarily late.
    """
    out = _out(spark, "streaming_follow_on_incidents", output)
    c = stream_table(spark, data_dir, "complaints")
    left = _side(c, LEFT_BOROUGHS, year, "left_id", "left_ts")
    right = _side(c, RIGHT_BOROUGHS, year, "right_id", "right_ts")
    pairs = interval_join(left, right, "left_ts", "right_ts", TWO_HOURS, same_day=True).select(*FOLLOW_ON_COLUMNS)
    return run_to_parquet(pairs, f"{out}/pairs", f"{out}/checkpoint", FOLLOW_ON_COLUMNS)


BURST_GAP = "30 minutes"
BURST_MIN = 3
def streaming_precinct_bursts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Bursts per precinct: session windows on start time with a 30-minute gap, 3+ complaints.

    Sessions are kept in complete mode, so a late complaint merges sessions exactly as if it had come
    in time order; each micro-batch stores the full session table as one snapshot.
    """
    out = _out(spark, "streaming_precinct_bursts", output)
    c = stream_table(spark, data_dir, "complaints")
    rows = with_start(c.select("cmplnt_num", "addr_pct_cd", "cmplnt_fr_dt", "cmplnt_fr_tm"), "start").where(
        F.col("start").isNotNull() & F.col("addr_pct_cd").isNotNull()).select(
        "cmplnt_num", "addr_pct_cd", "start").dropDuplicates(["cmplnt_num", "start"])
    sessions = rows.groupBy("addr_pct_cd", F.session_window("start", BURST_GAP).alias("s")).agg(
        F.count(F.lit(1)).alias("complaints")
    ).select("addr_pct_cd", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
             "complaints")
    return run_to_keyed_table(sessions, f"{out}/table", ["addr_pct_cd", "session_start"], f"{out}/checkpoint", mode="complete").where(
        F.col("complaints") >= BURST_MIN)
