"""Order-aware deduplication, unions and the master upsert.

Deduplication is an aggregation, not a window: ``max_by``/``min_by`` over a total
order key keeps exactly the row a sequential reader would keep, and Spark combines it
map-side before the shuffle. A key that holds a third of all rows (the bare API
address, or all null URLs) therefore reaches the reducer as one partial row per map
task instead of as one giant window partition.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..schemas import CLEAN_COLUMNS, CLEAN_TYPES, string_columns


def keep_last(df: DataFrame, keys, order, pick=max) -> DataFrame:
    """One row per ``keys`` value: the row with the greatest ``order`` (a list of
    columns compared left to right). Null keys form one group each."""
    cols = df.columns
    agg = F.max_by if pick is max else F.min_by
    kept = df.groupBy(*keys).agg(agg(F.struct(*cols), F.struct(*order)).alias("_kept"))
    return kept.select("_kept.*")


def keep_first(df: DataFrame, keys, order) -> DataFrame:
    return keep_last(df, keys, order, pick=min)


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """Within each collection run, the first row (smallest row_pos) per URL."""
    return keep_first(raw, ["run_ts", "url"], [F.col("row_pos")])


def dedup_keep_last(raw: DataFrame) -> DataFrame:
    """Across runs, the last version (greatest source_file, then row_pos) per URL."""
    return keep_last(raw, ["url"], [F.col("source_file"), F.col("row_pos")])


def blank_to_null(df: DataFrame, columns=None) -> DataFrame:
    """Store '' as null in string columns, as a CSV round trip would."""
    columns = string_columns(df) if columns is None else columns
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def schema_drift_union(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns absent from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def order_key(phase: int, landed=None, name=None, pos=None) -> Column:
    """Total order of rows entering the master: (phase, landing time, file or batch
    name, position). The prior master is phase 0 and every batch phase 1; unused parts
    are null, and within a phase they are null for every row alike."""
    def part(v, t):
        return (F.col(v) if isinstance(v, str) else v).cast(t) if v is not None else F.lit(None).cast(t)
    return F.struct(F.lit(phase).alias("phase"), part(landed, "timestamp_ntz").alias("landed"),
                    part(name, "string").alias("name"), part(pos, "long").alias("pos"))


def with_order(df: DataFrame, key: Column) -> DataFrame:
    """The clean columns with '' stored as null, plus the ``_order`` key."""
    strings = [c for c in CLEAN_COLUMNS if CLEAN_TYPES[c] == "string"]
    return blank_to_null(df.select(*CLEAN_COLUMNS, key.alias("_order")), strings)


def master_upsert(master: DataFrame, batch: DataFrame, master_key: Column = None, batch_key: Column = None,
                  keep_order=False) -> DataFrame:
    """Insert new URLs and replace existing rows whole; the batch ranks after the master.

    Defaults: the master is ordered by row_pos, the batch by (source_file, row_pos).
    Empty strings become null first, so '' and null URLs are one key. The winning row
    replaces the old one entirely, so its nulls overwrite known values; nothing is
    deleted. Frames that already carry ``_order`` keep it; with ``keep_order`` the
    result keeps it too, which makes later upserts independent of how batches are cut
    and safe to replay."""
    m = master if "_order" in master.columns else with_order(master, master_key if master_key is not None
                                                              else order_key(0, pos="row_pos"))
    b = batch if "_order" in batch.columns else with_order(batch, batch_key if batch_key is not None
                                                           else order_key(1, name="source_file", pos="row_pos"))
    merged = keep_last(m.select(*CLEAN_COLUMNS, "_order").unionByName(b.select(*CLEAN_COLUMNS, "_order")),
                       ["url"], [F.col("_order")])
    return merged if keep_order else merged.drop("_order")


def upsert_stats(master: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows before the upsert, distinct URLs after ('' and null as one) and the difference."""
    urls = master.select(F.nullif("url", F.lit("")).alias("url")).unionAll(
        batch.select(F.nullif("url", F.lit("")).alias("url")))
    per_url = urls.groupBy("url").count()
    return per_url.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows_before"),
                       F.count("*").alias("rows_after")) \
                  .withColumn("removed", F.col("rows_before") - F.col("rows_after"))
