"""Small helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from ..session import work_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_id(df: DataFrame, name: str = "row") -> DataFrame:
    """Number the rows, for use within one scan: how files are split, and with it the numbers, can change from
    one scan to the next. ``numbered`` gives numbers that last."""
    return df.withColumn(name, F.monotonically_increasing_id())


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: later steps reuse the result
    and a lost executor costs no recomputation of what came before."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")  # once written, nothing reads this query's shuffles again
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


ROW_BITS = 24  # of a row number made from a row's place in its file; the other 39 tell files apart
SEEDS = 8


def _place_in_files(df: DataFrame):
    """A number for every row of a frame that only reads Parquet files, made from a hash of the file's path and the row's place
    there. None for other frames, and where no seed tells all files apart or a file has too many rows."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    if plan.nodeName() != "LogicalRelation":
        return None
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    hashes = [F.shiftrightunsigned(F.xxhash64(F.lit(seed), file), 1 + ROW_BITS) for seed in range(SEEDS)]
    try:
        files = df.groupBy(file.alias("file"), *[h.alias(f"h{k}") for k, h in enumerate(hashes)]).agg(F.max(place).alias("last"))
    except AnalysisException:  # files of a format that doesn't number rows
        return None
    found = files.agg(F.count("*").alias("files"), F.max("last").alias("last"), *[F.count_distinct(f"h{k}").alias(f"h{k}") for k in range(SEEDS)]).first()
    good = [h for k, h in enumerate(hashes) if found[f"h{k}"] == found["files"]]
    return F.shiftleft(good[0], ROW_BITS).bitwiseOR(place) if good and (found["last"] or 0) < 1 << ROW_BITS else None


def numbered(df: DataFrame, name: str = "row") -> DataFrame:
    """``df`` with a number for every row, so that repeated or missing document ids never mix two rows up.

    The number stays the same however often and on how many executors the frame is read. Rows of Parquet files are known by their
    place there; any other frame is stored with its numbers."""
    place = _place_in_files(df)
    return stored(with_row_id(df, name), "numbered") if place is None else df.withColumn(name, place)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the greatest ``n``: all from some count on, which leaves at most ``limit``.

    The count is found in a histogram of some 500 levels, so no task sorts more than its own rows."""
    level = F.floor(F.log2("n") * 8).cast("int")
    taken, total = None, 0
    for found, rows in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        total += rows
        if total > limit:
            break
        taken = found
    return counts.where(F.lit(False) if taken is None else level >= taken)


def _array(values, kind):
    if not isinstance(values, pa.Array):
        return pa.array(values, kind)
    return values if values.type == kind else values.cast(kind)


def map_arrow(df: DataFrame, function, schema) -> DataFrame:
    """``function`` maps an iterator of record batches to an iterator of {column: values};
    an empty result yields no batch."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches):
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(
                [_array(columns[f.name], f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()  # the worker process lives on, perhaps idle

    return df.mapInArrow(run, schema)
