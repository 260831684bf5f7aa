"""Snapshot sinks, the versioned master store and the CSV export.

Partitioned snapshots are written with dynamic partition overwrite, so a write
replaces exactly the partitions present in its data and leaves every other hour or
date alone. The master is a sequence of immutable version folders; a new version never
overwrites the one being read, which Spark cannot do safely in a single plan.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.merge import blank_to_null, master_upsert
from ..schemas import CLEAN_COLUMNS, CLEAN_SCHEMA, CLEAN_TYPES, RAW_COLUMNS


def _dynamic_overwrite(df: DataFrame, path: str, partition: str, fmt: str = "parquet",
                       cluster: bool = False) -> None:
    """Replace exactly the partitions present in ``df``.

    With ``cluster`` the rows are first gathered by the partition value, so that a small
    partition becomes one file; adaptive execution splits one that is large. Without it each
    task writes its own file into every partition it holds."""
    if cluster:
        df = df.hint("rebalance", partition)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition)
    if fmt == "csv":
        writer.options(header=True, escape='"', ignoreLeadingWhiteSpace=False,
                       ignoreTrailingWhiteSpace=False, emptyValue="").csv(path)
    else:
        writer.parquet(path)


def hour_label(ts):
    return F.date_format(ts, "yyyy-MM-dd_HH'00'")


def latest_runs(raw: DataFrame) -> DataFrame:
    """The rows of each hour's latest run, with their ``snapshot_hour``; they stay where they are.

    The broadcast table has one row for each hour of the calendar, however many reports there are."""
    df = raw.withColumn("snapshot_hour", hour_label(F.col("run_ts")))
    latest = df.groupBy("snapshot_hour").agg(F.max("run_ts").alias("_latest"))
    return df.join(F.broadcast(latest), "snapshot_hour").where(F.col("run_ts") == F.col("_latest")).drop("_latest")


def raw_hourly_sink(raw: DataFrame, path: str, fmt: str = "parquet", gathered: bool = False) -> None:
    """Land raw rows as hourly snapshots partitioned by ``snapshot_hour``.

    Runs are applied in run_ts order, so within one hour only the latest run survives;
    writing just that run per hour with dynamic overwrite gives the same folder as
    writing run by run, in one job. Hours absent from ``raw`` are untouched, so an
    empty run changes nothing. '' is stored as null, as in a CSV round trip.

    Say ``gathered`` when each run's rows lie in one partition already, as those of
    ``collected_rows`` do: an hour is then one file without moving them again."""
    out = blank_to_null(latest_runs(raw).select(*RAW_COLUMNS, "run_ts", "row_pos", "snapshot_hour"),
                        [c for c in RAW_COLUMNS if c not in ("confirmed_cases", "confirmed_deaths")])
    _dynamic_overwrite(out, path, "snapshot_hour", fmt, cluster=not gathered)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RAW_COLUMNS, "run_ts", "row_pos", F.col("snapshot_hour").cast("string"))


def daily_snapshot_sink(clean: DataFrame, path: str, run_date: str) -> None:
    """Write all cleaned rows, duplicates included, under ``snapshot_date = run_date``;
    other dates stay as they are."""
    strings = [c for c in clean.columns if CLEAN_TYPES.get(c) == "string"]
    out = blank_to_null(clean, strings).withColumn("snapshot_date", F.to_date(F.lit(str(run_date))))
    _dynamic_overwrite(out, path, "snapshot_date")


def read_daily(spark: SparkSession, path: str, run_date: str) -> DataFrame:
    return spark.read.parquet(path).where(F.col("snapshot_date") == F.to_date(F.lit(str(run_date))))


def child_folders(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names of the folders in ``path``, and whether each holds a committed write."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    return {st.getPath().getName(): fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
            for st in fs.listStatus(root) if st.isDirectory()}


class MasterStore:
    """Versioned master table: ``<path>/version=<n>/`` folders of Parquet.

    A version becomes visible when Spark commits its folder; readers take the highest
    committed version. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _version_dirs(self):
        """(version, committed) for every version folder present."""
        return sorted((int(name.split("=", 1)[1]), done) for name, done in child_folders(self.spark, self.path).items()
                      if name.startswith("version="))

    def versions(self):
        """Committed versions, ascending."""
        return [v for v, done in self._version_dirs() if done]

    def latest_version(self):
        v = self.versions()
        return v[-1] if v else None

    def read(self, version=None, schema=None) -> DataFrame:
        """The given or latest version; an absent master reads as an empty table."""
        version = self.latest_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], schema or CLEAN_SCHEMA)
        return self.spark.read.parquet(f"{self.path}/version={version}")

    def export_csv(self, path: str, version=None) -> None:
        """Export the given or latest version as one headed CSV file for BI tools."""
        master_csv_export(self.read(version), path)

    def write(self, df: DataFrame, version=None) -> int:
        """Write ``df`` as a new version and return its number.

        Without ``version`` the number is one above every version folder present,
        committed or not, and the write refuses to touch an existing folder. With
        ``version`` (a streaming epoch) the folder is rewritten, so a replayed epoch
        replaces its own earlier, possibly partial, output."""
        if version is None:
            present = [v for v, _ in self._version_dirs()]
            version = max(present) + 1 if present else 1
            df.write.mode("errorifexists").parquet(f"{self.path}/version={version}")
        else:
            df.write.mode("overwrite").parquet(f"{self.path}/version={version}")
        return version

    def upsert(self, master: DataFrame, batch: DataFrame) -> int:
        """Write ``master`` with ``batch`` applied as a new version and return its number."""
        return self.write(master_upsert(master, batch))


def master_csv_export(master: DataFrame, path: str) -> None:
    """Write the master as one headed UTF-8 CSV file in ``path`` (Spark's part file).

    Values are written untrimmed; quotes are doubled; null and '' both become an empty
    field. The rows are gathered into one writer only at the final write, so the plan
    before it stays parallel."""
    master.select(*CLEAN_COLUMNS).repartition(1).write.mode("overwrite").options(
        header=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        emptyValue="", nullValue="", encoding="UTF-8", lineSep="\n").csv(path)


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported master CSV back by header with the clean column types."""
    return spark.read.options(header=True, multiLine=True, quote='"', escape='"', enforceSchema=False,
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                              encoding="UTF-8").schema(CLEAN_SCHEMA).csv(path)
