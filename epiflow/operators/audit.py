"""Audits of the raw report history: dates, countries, deliveries, runs, keywords,
landing delays, URL reuse and revisions.

Every grouping that could meet a hot key (one URL or file holding a large share of
rows) is a hash aggregation with map-side partial aggregation; distinct counts are
planned by Spark as two aggregation levels, so no group is ever gathered whole.
"""

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.dates import iso_day
from ..functions.text import ustrip
from ..vocabulary import DEFAULT_KEYWORDS, SURVEILLANCE_MARKER
from .clean import count_backfill, date_normalize
from .gazetteer import Gazetteer


def _hours_between(start, end):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3.6e9


def unparsed_date_audit(raw: DataFrame) -> DataFrame:
    """Per source: rows, rows whose normalised published date is not an ISO date, rows without one."""
    pub = F.col("published_date")
    return date_normalize(raw.select("source", "published_date"), ["published_date"]).groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pub.isNotNull() & iso_day(pub).isNull(), 1)).alias("unparsed"),
        F.count(F.when(pub.isNull(), 1)).alias("missing"))


def unknown_country_values(raw: DataFrame, gazetteer) -> DataFrame:
    """Normalised country values the gazetteer does not know, with their row counts.

    Counting happens before the anti-join, so the join sees one row per value; Spark
    broadcasts the alias side when its size statistics allow and shuffles otherwise."""
    gaz = gazetteer.df if isinstance(gazetteer, Gazetteer) else gazetteer
    values = raw.select(F.lower(ustrip("country")).alias("value")) \
                .where(F.col("value").isNotNull() & (F.col("value") != "")) \
                .groupBy("value").agg(F.count(F.lit(1)).alias("rows"))
    return values.join(gaz.select(F.col("alias").alias("value")), "value", "left_anti")


def repeated_delivery_audit(raw: DataFrame) -> DataFrame:
    """Files whose rows arrived more than once, with the number of extra copies. A row is known by
    its file and its place there."""
    distinct = raw.groupBy("source_file", "row_pos").agg(F.count(F.lit(1)).alias("copies"))
    per_file = distinct.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_file.withColumn("repeated", F.col("rows") - F.col("distinct_rows")).where(F.col("repeated") > 0)


def new_reports_per_run(raw: DataFrame) -> DataFrame:
    """Per run: rows, distinct non-empty URLs, and how many of those no earlier run carried."""
    rows = raw.groupBy("run_ts").agg(F.count(F.lit(1)).alias("rows"))
    pairs = raw.where(F.col("url").isNotNull() & (F.col("url") != "")).select("run_ts", "url").distinct()
    first = pairs.groupBy("url").agg(F.min("run_ts").alias("first_run"))
    per_run = pairs.join(first, "url").groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("run_ts") == F.col("first_run"), 1)).alias("new_urls"))
    return rows.join(per_run, "run_ts", "left").select(
        "run_ts", "rows", F.coalesce("urls", F.lit(0)).alias("urls"), F.coalesce("new_urls", F.lit(0)).alias("new_urls"))


def keyword_hit_counts(raw: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """Per keyword: raw rows matching it in title or summary, and their distinct URLs."""
    low = raw.select(F.lower("title").alias("t"), F.lower("summary").alias("s"), "url")
    hit = [F.when(F.coalesce(F.col("t").contains(k.lower()), F.lit(False))
                  | F.coalesce(F.col("s").contains(k.lower()), F.lit(False)), F.lit(k.lower()))
           for k in dict.fromkeys(keywords)]
    exploded = low.select(F.explode(F.array_compact(F.array(*hit))).alias("keyword"), "url")
    counted = exploded.groupBy("keyword").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_distinct("url").alias("urls"))
    all_kw = raw.sparkSession.createDataFrame([(k.lower(),) for k in dict.fromkeys(keywords)], "keyword string")
    return all_kw.join(counted, "keyword", "left").select(
        "keyword", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("urls", F.lit(0)).alias("urls"))


def landing_delay_profile(raw: DataFrame, late_hours=1.0) -> DataFrame:
    """Per collection day: files landed, files landed more than an hour after their run,
    and the largest delay in hours."""
    files = raw.groupBy("source_file").agg(F.min("run_ts").alias("run_ts"), F.max("landed_at").alias("landed_at"))
    files = files.withColumn("delay", _hours_between("run_ts", "landed_at"))
    return files.groupBy(F.to_date("run_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("delay") > late_hours, 1)).alias("late_files"),
        F.max("delay").alias("max_delay_hours"))


def positional_url_collisions(raw: DataFrame) -> DataFrame:
    """Positional surveillance URLs that carried different titles in different rows."""
    df = raw.where(F.col("source").contains(SURVEILLANCE_MARKER) & F.col("url").contains("#"))
    out = df.groupBy("url").agg(F.count_distinct(F.struct("source_file", "row_pos")).alias("versions"),
                                F.count_distinct("title").alias("titles"))
    return out.where(F.col("titles") >= 2)


def cross_source_overlap(raw: DataFrame) -> DataFrame:
    """URLs carried by at least two distinct sources, with those sources sorted."""
    df = raw.where(F.col("url").isNotNull() & (F.col("url") != "") & F.col("source").isNotNull())
    pairs = df.select("url", "source").distinct()
    out = pairs.groupBy("url").agg(F.count(F.lit(1)).cast("int").alias("n_sources"),
                                   F.array_sort(F.collect_list("source")).alias("sources"))
    return out.where(F.col("n_sources") >= 2)


def report_revision_history(raw: DataFrame) -> DataFrame:
    """Per URL: versions, runs, first and last run and distinct titles."""
    return raw.groupBy("url").agg(
        F.count_distinct(F.struct("source_file", "row_pos")).alias("versions"),
        F.count_distinct("run_ts").alias("runs"),
        F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"),
        F.count_distinct("title").alias("titles"))


def count_revision_log(raw: DataFrame) -> DataFrame:
    """Report versions whose (cases, deaths) differ from the previous version of the URL.

    Versions are ordered by (source_file, row_pos). A single URL may carry a large share
    of all rows, so the comparison is split in two levels: a window inside each
    (url, source_file) group finds in-file predecessors, and a window over the much
    smaller per-file summary (one row per URL and file) supplies the predecessor of each
    file's first version. The counts are read from the texts once and stored, as both levels
    need them. Identical repeated rows compare equal and drop out."""
    df = count_backfill(raw.where(F.col("url").isNotNull() & (F.col("url") != ""))).select(
        "url", "source_file", "row_pos",
        F.col("confirmed_cases").alias("cases"), F.col("confirmed_deaths").alias("deaths")).checkpoint()
    in_file = Window.partitionBy("url", "source_file").orderBy("row_pos")
    df = df.withColumn("_prev", F.lag(F.struct("cases", "deaths")).over(in_file))
    per_file = df.groupBy("url", "source_file").agg(
        F.max_by(F.struct("cases", "deaths"), F.col("row_pos")).alias("_last"))
    across = Window.partitionBy("url").orderBy("source_file")
    per_file = per_file.withColumn("_prev_file", F.lag("_last").over(across)).drop("_last")
    df = df.join(per_file, ["url", "source_file"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_file"))
    changed = prev.isNotNull() & ~(F.col("cases").eqNullSafe(prev["cases"])
                                    & F.col("deaths").eqNullSafe(prev["deaths"]))
    return df.where(changed).select("url", "source_file", "row_pos",
                                    prev["cases"].alias("prev_cases"), "cases",
                                    prev["deaths"].alias("prev_deaths"), "deaths")


def report_first_seen_lag(raw: DataFrame) -> DataFrame:
    """Per report URL: the first run that carried it, the earliest publication date given in that
    run, and the days from that date to the run."""
    dated = date_normalize(raw.where(F.col("url") != "").select("url", "run_ts", "published_date"), ["published_date"]) \
        .select("url", "run_ts", iso_day("published_date").cast("date").alias("day"))
    # The least of these is in the first run, where dated rows come before undated ones.
    first = dated.groupBy("url").agg(F.min(F.struct(
        F.col("run_ts").isNull().alias("unknown"), "run_ts", F.col("day").isNull().alias("undated"), "day")).alias("first"))
    return first.select("url", F.col("first.run_ts").alias("first_run"), F.col("first.day").alias("published"),
                        F.datediff(F.col("first.run_ts").cast("date"), "first.day").alias("lag_days"))
