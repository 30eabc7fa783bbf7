"""Complaint-log operators: typed starts, canonical boroughs, dedupe, version selection, rollups
and the follow-on incident band join.

The log is all text and dirty: invalid or missing dates and times, exact repeated records, and
amended records that reuse a complaint number with a later report date.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import lenient_int, round_ratio
from paddock.functions.text import canonical_text, concat_strict
from paddock.functions.timestamps import epoch_seconds, parse_date, parse_wall_clock, with_wall_clock
from paddock.operators.intervals import interval_join
from paddock.operators.nearby import earlier_nearby, in_regions
from paddock.sources.schemas import COMPLAINT_COLUMNS

# Boroughs on each side of the follow-on pairing, compared exactly as stored.
LEFT_BOROUGHS = ("NORTHGATE", "HARBORSIDE")
RIGHT_BOROUGHS = ("EASTFIELD", "WESTMARSH")
TWO_HOURS = 2 * 3600
DAY_SECONDS = 24 * 3600
# Years a valid complaint start may fall in; other years are typing mistakes.
FIRST_VALID_YEAR = 2006
LAST_VALID_YEAR = 2023
# The earliest possible date, used to rank unparseable report dates below every real one.
EARLIEST = "0001-01-01"


def start_ts(df: DataFrame) -> Column:
    """Start of the complaint as wall-clock ``timestamp_ntz``, NULL when the date or time is bad."""
    return parse_wall_clock("cmplnt_fr_dt", "cmplnt_fr_tm")


def with_start(df: DataFrame, name: str = "start_ts") -> DataFrame:
    """The log with its parsed start in column ``name``, parsed once per row whatever filters follow."""
    return with_wall_clock(df, name, "cmplnt_fr_dt", "cmplnt_fr_tm")


def fingerprint(cols: Sequence[str] = COMPLAINT_COLUMNS) -> Column:
    """64-bit hash of a whole row, with a bit mask of its NULL positions mixed in.

    A hash skips NULL fields, so without the mask two rows that differ only in where a NULL sits
    would collide. Combined with the complaint number it identifies an exact record: two different
    records would need the same number *and* the same hash. Deduplicating on
    ``(cmplnt_num, fingerprint)`` shuffles two narrow columns instead of every text field.
    """
    nulls = sum((F.col(c).isNull().cast("long") * F.lit(1 << i) for i, c in enumerate(cols)), F.lit(0).cast("long"))
    return F.xxhash64(*[F.col(c) for c in cols], nulls)


def distinct_records(complaints: DataFrame, keep: Sequence[str | Column]) -> DataFrame:
    """Exact repeated records collapse to one; returns ``keep`` columns of the distinct records.

    ``keep`` is derived from the record, so equal ``(cmplnt_num, fingerprint)`` implies equal
    ``keep``: a plain ``distinct`` over the three is the dedupe, and it runs as a hash aggregation
    with map-side combining on narrow keys.
    """
    return (
        complaints.select(*keep, F.col("cmplnt_num").alias("_num"), fingerprint().alias("_fp"))
        .distinct()
        .drop("_num", "_fp")
    )


def complaint_start_timestamps(complaints: DataFrame) -> DataFrame:
    ts = start_ts(complaints)
    return complaints.select("cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", ts.alias("start_ts")).withColumn(
        "start_year", F.year("start_ts")
    )


def complaint_location_labels(complaints: DataFrame) -> DataFrame:
    """``loc_of_occur_desc`` + one space + ``prem_typ_desc``, untrimmed; NULL when either is NULL."""
    return complaints.select(
        "cmplnt_num", "loc_of_occur_desc", "prem_typ_desc",
        concat_strict("loc_of_occur_desc", "prem_typ_desc").alias("complete_loc"),
    )


def borough_name_cleanup(complaints: DataFrame) -> DataFrame:
    """Each raw borough spelling with its canonical name, its row count and whether it changes."""
    per = complaints.groupBy("boro_nm").agg(F.count(F.lit(1)).alias("rows"))
    canonical = canonical_text("boro_nm")
    return per.select("boro_nm", canonical.alias("canonical"), "rows",
                      (canonical != F.col("boro_nm")).alias("changed"))


def _report_key() -> Column:
    return F.coalesce(parse_date("rpt_dt"), F.lit(EARLIEST).cast("date"))


def latest_complaint_version(complaints: DataFrame) -> DataFrame:
    """One row per complaint number: the record with the latest report date, and how many distinct
    records carry the number. Ties on the date pick the record with the greatest fingerprint, so
    reruns agree.

    One shuffle by number serves both the removal of exact copies and the ranking of the few versions left.
    """
    keep = ["rpt_dt", "ofns_desc", "boro_nm", "cmplnt_fr_dt", "cmplnt_fr_tm"]
    versions = complaints.select("cmplnt_num", _report_key().alias("_k"), fingerprint().alias("_fp"), *keep).repartition("cmplnt_num").distinct()
    w = Window.partitionBy("cmplnt_num")
    ranked = versions.select(
        "*",
        F.row_number().over(w.orderBy(F.desc("_k"), F.desc("_fp"))).alias("_rn"),
        F.count(F.lit(1)).over(w).alias("versions"),
    )
    return ranked.where(F.col("_rn") == 1).select("cmplnt_num", "rpt_dt", "versions", *keep[1:])


def complaints_by_borough_hour(complaints: DataFrame) -> DataFrame:
    """Distinct records per canonical borough and hour of the start; share of the borough, 4 places."""
    parsed = with_start(complaints, "ts").where(F.col("ts").isNotNull())
    rows = distinct_records(parsed, [canonical_text("boro_nm").alias("borough"), "ts"])
    per = rows.groupBy("borough", F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("complaints")
    )
    total = F.sum("complaints").over(Window.partitionBy("borough"))
    return per.select("borough", "hour", "complaints", round_ratio(F.col("complaints"), total, 4).alias("share"))


def report_delay_stats(complaints: DataFrame) -> DataFrame:
    """Days from start date to report date per canonical borough and law category (distinct records)."""
    rows = distinct_records(
        complaints,
        [canonical_text("boro_nm").alias("borough"), "law_cat_cd",
         parse_date("cmplnt_fr_dt").alias("start"), parse_date("rpt_dt").alias("reported")],
    ).where(F.col("start").isNotNull() & F.col("reported").isNotNull())
    delay = F.datediff("reported", "start")
    return rows.select("borough", "law_cat_cd", delay.alias("delay")).groupBy("borough", "law_cat_cd").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.avg("delay").cast("double").alias("meanDelay"),
        F.max("delay").cast("long").alias("maxDelay"),
        (F.count_if(F.col("delay") > 30) / F.count(F.lit(1))).cast("double").alias("lateShare"),
    )


def offense_mix_by_precinct(complaints: DataFrame) -> DataFrame:
    """Per precinct and offence code: distinct records, share of the precinct (4 places), and whether
    the code is the precinct's most frequent (ties all true)."""
    rows = distinct_records(complaints, ["addr_pct_cd", "ky_cd"])
    per = rows.groupBy("addr_pct_cd", "ky_cd").agg(F.count(F.lit(1)).alias("complaints"))
    w = Window.partitionBy("addr_pct_cd")
    return per.select(
        "addr_pct_cd", "ky_cd", "complaints",
        round_ratio(F.col("complaints"), F.sum("complaints").over(w), 4).alias("share"),
        (F.col("complaints") == F.max("complaints").over(w)).alias("isTop"),
    )


def complaint_starts_in_year(complaints: DataFrame, boroughs: Sequence[str], year: int) -> DataFrame:
    """Distinct ``(cmplnt_num, start)`` of complaints in the given boroughs starting in ``year``.

    The borough test is an exact ``IN`` on a stored column and reaches the Parquet scan. A valid
    ``MM/dd/yyyy`` start falls in ``year`` exactly when its date text ends in ``/<year>``, so the
    year test is a suffix test on stored text (also pushed to the scan) rather than a range on the
    parsed value, and the parse runs once per surviving row.
    """
    rows = complaints.where(
        F.col("boro_nm").isin(*boroughs) & F.col("cmplnt_fr_dt").endswith(f"/{year:04d}")
    ).select("cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm")
    return with_start(rows, "ts").where(F.col("ts").isNotNull()).select("cmplnt_num", "ts").distinct()


def follow_on_incidents(complaints: DataFrame, left_boroughs: Sequence[str] = LEFT_BOROUGHS,
                        right_boroughs: Sequence[str] = RIGHT_BOROUGHS, year: int = 2015,
                        within_seconds: int = TWO_HOURS, same_day: bool = True) -> DataFrame:
    """Pairs of a left-borough complaint and a right-borough complaint starting 0 to ``within`` after it.

    Columns: ``left_ts, left_id, right_ts, right_id``; one row per distinct pair.
    """
    left = complaint_starts_in_year(complaints, left_boroughs, year).withColumnsRenamed(
        {"cmplnt_num": "left_id", "ts": "left_ts"})
    right = complaint_starts_in_year(complaints, right_boroughs, year).withColumnsRenamed(
        {"cmplnt_num": "right_id", "ts": "right_ts"})
    pairs = interval_join(left, right, "left_ts", "right_ts", within_seconds, same_day)
    return pairs.select("left_ts", "left_id", "right_ts", "right_id")


def follow_on_pair_counts(complaints: DataFrame, left_boroughs: Sequence[str] = LEFT_BOROUGHS,
                          right_boroughs: Sequence[str] = RIGHT_BOROUGHS, year: int = 2015,
                          within_seconds: int = TWO_HOURS, same_day: bool = True) -> DataFrame:
    """Every distinct left complaint with the number of follow-on complaints paired with it.

    No pair is built: right-hand complaints are counted per second, a range window per day sums the counts of the
    ``within_seconds`` that follow each second (at most 86,400 rows a day, whatever the number of complaints),
    and left complaints look up their second. Without ``same_day`` each day also holds the counts of the days
    that its windows reach into.
    """
    left = complaint_starts_in_year(complaints, left_boroughs, year).select(
        F.col("cmplnt_num").alias("left_id"), F.col("ts").alias("left_ts"),
        F.to_date("ts").alias("_day"), (epoch_seconds("ts") % DAY_SECONDS).alias("_sec"))
    right = complaint_starts_in_year(complaints, right_boroughs, year).groupBy(
        F.to_date("ts").alias("_day"), (epoch_seconds("ts") % DAY_SECONDS).alias("_sec")).agg(F.count(F.lit(1)).alias("_n"))
    if not same_day:
        back = F.explode(F.sequence(F.lit(0), F.lit(-(-within_seconds // DAY_SECONDS))))
        right = right.withColumn("_back", back).select(
            F.date_sub("_day", F.col("_back")).alias("_day"), (F.col("_sec") + F.col("_back") * DAY_SECONDS).alias("_sec"), "_n")
    asked = left.select("_day", "_sec").distinct().withColumn("_n", F.lit(0).cast("long"))
    ahead = Window.partitionBy("_day").orderBy("_sec").rangeBetween(0, within_seconds)
    sums = right.select("_day", "_sec", "_n").union(asked).groupBy("_day", "_sec").agg(F.sum("_n").alias("_n")).select(
        "_day", "_sec", F.sum("_n").over(ahead).alias("followOns"))
    return left.join(sums, ["_day", "_sec"], "left").select(
        "left_id", "left_ts", F.coalesce("followOns", F.lit(0)).cast("long").alias("followOns"))


def typed_complaints(complaints: DataFrame) -> DataFrame:
    """The log with typed fields, a canonical borough and a quarantine reason (NULL for good rows)."""
    complaints = with_start(complaints, "_start")
    start = F.col("_start")
    reason = (
        F.when(start.isNull(), F.lit("invalid_start"))
        .when(~F.year(start).between(FIRST_VALID_YEAR, LAST_VALID_YEAR), F.lit("start_year_out_of_range"))
        .when(F.col("boro_nm").isNull(), F.lit("missing_borough"))
    )
    return complaints.select(
        "cmplnt_num",
        start.alias("start_ts"),
        parse_wall_clock("cmplnt_to_dt", "cmplnt_to_tm").alias("end_ts"),
        parse_date("rpt_dt").alias("report_date"),
        lenient_int("addr_pct_cd").alias("precinct"),
        "ky_cd", "ofns_desc", "law_cat_cd",
        canonical_text("boro_nm").alias("borough"),
        "loc_of_occur_desc", "prem_typ_desc",
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
        fingerprint().alias("record_fp"),
        reason.alias("reason"),
    )


INGEST_COLUMNS = ["cmplnt_num", "start_ts", "end_ts", "report_date", "precinct", "ky_cd", "ofns_desc",
                  "law_cat_cd", "borough", "loc_of_occur_desc", "prem_typ_desc", "latitude", "longitude"]


def latest_good_records(typed: DataFrame) -> DataFrame:
    """Good rows only, one per complaint number: the latest report date (ties: greatest record)."""
    good = typed.where(F.col("reason").isNull()).select(*INGEST_COLUMNS, "record_fp").repartition("cmplnt_num").distinct()
    key = F.coalesce("report_date", F.lit(EARLIEST).cast("date"))
    rank = F.row_number().over(Window.partitionBy("cmplnt_num").orderBy(key.desc(), F.desc("record_fp")))
    return good.select("*", rank.alias("_rn")).where(F.col("_rn") == 1).select(*INGEST_COLUMNS)


WEEK_SECONDS = 7 * 24 * 3600


def repeat_places(complaints: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """How often complaints recur at the same precinct and premises type within a week.

    A complaint (distinct number and valid start, precinct present; a NULL premises type is a value)
    is a repeat when the previous complaint at the same precinct and premises starts at most
    ``within_seconds`` before it (equal starts included). Columns:
    ``addr_pct_cd, prem_typ_desc, complaints, repeats, repeatShare`` (4 places, half up).

    A place can hold a large share of the log (street complaints in a busy precinct), so the
    sequence is not windowed per place: it is cut into buckets of ``within_seconds`` per place, each
    bucket is ordered on its own, and a bucket's first complaint looks back at the latest start of
    the place's previous bucket, the only one that can lie within the interval.
    """
    place = ["addr_pct_cd", "prem_typ_desc"]
    rows = with_start(complaints.where(F.col("addr_pct_cd").isNotNull()).select(
        *place, "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm"), "ts").where(F.col("ts").isNotNull())
    rows = rows.select(*place, "cmplnt_num", "ts").distinct().withColumn("_sec", epoch_seconds("ts"))
    rows = rows.withColumn("_bucket", F.floor(F.col("_sec") / F.lit(within_seconds)).cast("long"))
    last = rows.groupBy(*place, "_bucket").agg(F.max("_sec").alias("_last")).select(
        *[F.col(c).alias(f"_p_{c}") for c in place], (F.col("_bucket") + 1).alias("_next"), "_last")
    w = Window.partitionBy(*place, "_bucket").orderBy("_sec", "cmplnt_num")
    ordered = rows.withColumn("_prev", F.lag("_sec").over(w))
    cond = (ordered["_bucket"] == last["_next"])
    for c in place:
        cond = cond & ordered[c].eqNullSafe(last[f"_p_{c}"])
    joined = ordered.join(last, cond, "left")
    prev = F.coalesce(F.col("_prev"), F.col("_last"))
    flagged = joined.select(*place, (prev.isNotNull() & (F.col("_sec") - prev <= within_seconds)).alias("_repeat"))
    per = flagged.groupBy(*place).agg(
        F.count(F.lit(1)).alias("complaints"), F.count_if("_repeat").alias("repeats"))
    return per.withColumn("repeatShare", round_ratio("repeats", "complaints", 4))


def yearly_report(complaints: DataFrame) -> DataFrame:
    """Distinct complaints per year by borough and law category with all subtotals, and the change from the year before.

    A subtotal has NULL in the column it runs over, and ``allBoroughs`` or ``allCategories`` true. The log is sorted by complaint
    number once and counted as it passes: no task keeps a table of all its numbers.
    """
    rows = complaints.select(F.year(parse_date("cmplnt_fr_dt")).alias("year"), canonical_text("boro_nm").alias("borough"), "law_cat_cd",
                             "cmplnt_num").where(F.col("year").isNotNull()).repartition("cmplnt_num")
    group = ["borough", "law_cat_cd", "allBoroughs", "allCategories"]
    # A row counts towards a total if no earlier row of its complaint did.
    earlier = F.collect_set(F.struct("year", "borough", "law_cat_cd")).over(
        Window.partitionBy("cmplnt_num").orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_earlier", earlier)
    totals = {(b, c): ["year", *["borough"] * (not b), *["law_cat_cd"] * (not c)] for b in (False, True) for c in (False, True)}
    first = lambda cols: F.col("cmplnt_num").isNotNull() & ~F.exists("_earlier", lambda e: reduce(and_, [e[c].eqNullSafe(F.col(c)) for c in cols]))
    sums = rows.groupBy("year", "borough", "law_cat_cd").agg(F.array(*[F.struct(
        F.lit(b).alias("allBoroughs"), F.lit(c).alias("allCategories"), F.count_if(first(cols)).alias("n")) for (b, c), cols in totals.items()]).alias("_totals"))
    counts = sums.select("year", "borough", "law_cat_cd", F.inline("_totals")).select(
        "year", F.when(~F.col("allBoroughs"), F.col("borough")).alias("borough"),
        F.when(~F.col("allCategories"), F.col("law_cat_cd")).alias("law_cat_cd"), "allBoroughs", "allCategories", "n").groupBy(
        "year", *group).agg(F.sum("n").alias("complaints"))
    years = Window.partitionBy(*group).orderBy("year")
    previous = F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag("complaints").over(years))
    return counts.withColumn("previous", F.coalesce(previous, F.lit(0)).cast("long")).select(
        "year", *group, "complaints", "previous",
        F.try_divide(F.lit(100.0) * (F.col("complaints") - F.col("previous")), F.col("previous")).alias("changePercent"))


def peak_concurrent_incidents(complaints: DataFrame, unknown_seconds: int = TWO_HOURS) -> DataFrame:
    """The most incidents in progress at once per precinct and day, and when: ``precinct, day, started, peak, peak_ts``.

    An end that is missing, invalid or before the start is taken as ``unknown_seconds`` after it. Incidents move once, to the day
    on which they start and to a later one on which they end. One sort by time drops repeats and gives the number in progress
    there; after that each precinct has one row per day, and days hand on what is still in progress.
    """
    rows = with_wall_clock(with_start(complaints, "_start"), "_end", "cmplnt_to_dt", "cmplnt_to_tm").where(
        F.year("_start").between(FIRST_VALID_YEAR, LAST_VALID_YEAR))
    start, end = epoch_seconds("_start"), epoch_seconds("_end")
    rows = rows.select("cmplnt_num", F.col("addr_pct_cd").alias("precinct"), start.alias("start"), F.when(
        end >= start, end).otherwise(start + unknown_seconds).alias("end"))
    day = lambda at: F.floor(F.col(at) / DAY_SECONDS)
    rows = rows.withColumn("_day", F.explode(F.array_distinct(F.array(day("start"), day("end"))))).repartition("precinct", "_day")
    event = lambda at, sec, other, change: F.when(day(at) == F.col("_day"), F.struct(
        sec.alias("sec"), F.lit(change).alias("change"), F.col(other).alias("other")))
    events = rows.select("precinct", "_day", "cmplnt_num", F.explode(F.array(
        event("start", F.col("start"), "end", 1), event("end", F.col("end") + 1, "start", -1))).alias("e")).where("e IS NOT NULL").select(
        "precinct", "_day", "cmplnt_num", "e.*")
    same = Window.partitionBy("precinct", "_day", "sec", "change", "other", "cmplnt_num").orderBy("sec")
    events = events.withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    today = F.sum("change").over(Window.partitionBy("precinct", "_day").orderBy("sec"))
    busiest = F.min(F.when(F.col("change") > 0, F.struct((-F.col("today")).alias("n"), "sec")))
    days = events.withColumn("today", today).groupBy("precinct", "_day").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("started"), busiest.alias("top"))
    earlier = Window.partitionBy("precinct").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return days.withColumn("before", before).where("started > 0").select(
        "precinct", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "started", (F.col("before") - F.col("top.n")).alias("peak"),
        F.expr("timestampadd(SECOND, top.sec, timestamp_ntz'1970-01-01 00:00:00')").alias("peak_ts"))


#: Before every start: no prior was found.
NEVER = np.iinfo(np.int64).min


def near_repeats(complaints: DataFrame, days: int = 28, metres: float = 500.0) -> DataFrame:
    """For every complaint, how many others of the same offence code happened nearby shortly before.

    Columns: ``cmplnt_num, start_ts, ky_cd, priors, last_prior_ts``; a prior starts earlier, by at most ``days``, within
    ``metres`` on a sphere. Rows without a valid start or place are left out; NULL offence codes match nothing.

    Rows move twice: to their complaint number, which tells the few numbers with several rows, and to their offence, region and
    period, where pairs are counted as they are found. Only pairs of complaints with several rows are put together afterwards,
    as the same prior may be close to two of them.
    """
    span = days * DAY_SECONDS
    lat, lon = F.col("latitude").try_cast("double"), F.col("longitude").try_cast("double")
    rows = with_start(complaints, "start_ts").where(F.col("start_ts").isNotNull()).select(
        "cmplnt_num", "ky_cd", epoch_seconds("start_ts").alias("sec"), lat.alias("lat"), lon.alias("lon")).where(
        "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").repartition("cmplnt_num").distinct()
    several = F.col("cmplnt_num").isNull() | (F.count(F.lit(1)).over(Window.partitionBy("cmplnt_num", "ky_cd")) > 1)
    # Grouping alone would send the three keys twice, once beside the row and once in it.
    place = ["ky_cd", "region", "period"]
    places = in_regions(rows.withColumn("several", several), span, metres).repartition(*place).groupBy(*place)

    def search(table: pa.Table, of_several: bool) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Iterator]:
        """The complaints that ask and their positions; each row's start, number and whether it is one of several; the pairs."""
        sec, lat, lon, home, several = (table[c].to_numpy() for c in ("sec", "lat", "lon", "home", "several"))
        asking = np.flatnonzero(home & (several == of_several))
        number = table["cmplnt_num"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        known = table["ky_cd"][0].is_valid
        pairs = earlier_nearby(sec, lat, lon, asking if known else asking[:0], span, metres)
        return table.select(["cmplnt_num", "ky_cd", "sec"]).take(asking), asking, sec, number, several, pairs

    def count(table: pa.Table) -> pa.Table:
        asked, asking, sec, number, several, pairs = search(table, False)
        priors, last, again = np.zeros(len(sec), np.int64), np.full(len(sec), NEVER), [np.zeros(0, np.int64)]
        for one, other in pairs:
            one, other = one[number[other] >= 0], other[number[other] >= 0]
            np.maximum.at(last, one, sec[other])
            priors += np.bincount(one[~several[other]], minlength=len(sec))
            again.append((one * len(sec) + number[other])[several[other]])
        priors += np.bincount(np.unique(np.concatenate(again)) // len(sec), minlength=len(sec))
        last = last[asking]
        return asked.append_column("priors", pa.array(priors[asking])).append_column("last", pa.array(last, mask=last == NEVER))

    def list_pairs(table: pa.Table) -> pa.Table:
        asked, _, sec, number, _, pairs = search(table, True)
        found = [asked.append_column("prior", pa.nulls(len(asked), pa.string())).append_column("last", pa.nulls(len(asked), pa.int64()))]
        for one, other in pairs:
            differ = (number[one] != number[other]) & (number[one] >= 0) & (number[other] >= 0)
            one, other = one[differ], other[differ]
            found.append(table.select(["cmplnt_num", "ky_cd", "sec"]).take(one).append_column(
                "prior", table["cmplnt_num"].take(other)).append_column("last", pa.array(sec[other])))
        return pa.concat_tables(found)

    key = "cmplnt_num string, ky_cd string, sec long"
    single = places.applyInArrow(count, f"{key}, priors long, last long")
    merged = places.applyInArrow(list_pairs, f"{key}, prior string, last long").groupBy("cmplnt_num", "ky_cd", "sec").agg(
        F.count_distinct("prior").alias("priors"), F.max("last").alias("last"))
    at = lambda sec: F.expr(f"timestampadd(SECOND, {sec}, timestamp_ntz'1970-01-01 00:00:00')")
    return single.unionByName(merged).select("cmplnt_num", at("sec").alias("start_ts"), "ky_cd", "priors", at("last").alias("last_prior_ts"))


def report_nowcast(complaints: DataFrame, year: int = 2022, month: int = 12, first_year: int = 2006) -> DataFrame:
    """How many complaints of each month were reported by the given month, how many to expect in all, and how many came.

    Past months show by what factor their reported complaints grew from one month of delay to the next; those factors carry each
    month's reports on. After one count per start month and delay, all tables are as long as the calendar is.
    Columns: ``month, reported, expected, actual``.
    """
    number = lambda d: 12 * F.year(d) + F.month(d)
    as_of, start, report = 12 * year + month, parse_date("cmplnt_fr_dt"), parse_date("rpt_dt")
    rows = complaints.select("cmplnt_num", start.alias("start"), report.alias("report")).where(
        (F.year("start") >= first_year) & (F.col("report") >= F.col("start")))
    first = rows.groupBy("cmplnt_num", number("start").alias("m")).agg(F.min(number("report")).alias("reported"))
    cells = first.groupBy("m", (F.col("reported") - F.col("m")).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    # Growth at delay d compares the months that are at least d + 1 old: each cell counts at every delay it is part of.
    at = F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), as_of - F.col("m") - 1)).alias("d")
    known = cells.where(f"m < {as_of} AND greatest(delay - 1, 0) <= {as_of} - m - 1").select("delay", "n", at)
    growth = known.groupBy("d").agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("d"), F.col("n"))).alias("sooner"))
    growth = growth.select("d", F.coalesce(F.try_divide("later", "sooner"), F.lit(1.0)).alias("factor"))
    onward = growth.select("d", F.product("factor").over(Window.orderBy(F.desc("d"))).alias("factor"))  # one row per month of delay
    months = cells.where(F.col("m") <= as_of).groupBy("m").agg(
        F.coalesce(F.sum(F.when(F.col("m") + F.col("delay") <= as_of, F.col("n"))), F.lit(0)).alias("reported"), F.sum("n").alias("actual"))
    found = months.where("reported > 0").join(onward, as_of - F.col("m") == F.col("d"), "left")
    day = F.make_date(F.floor((F.col("m") - 1) / 12).cast("int"), ((F.col("m") - 1) % 12 + 1).cast("int"), F.lit(1))
    return found.select(day.alias("month"), "reported", (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("expected"), "actual")
