"""A table of reports split into parts by a hash of their URL, so that a change rewrites only the parts it touches.

Every version has a manifest: for each part, the version whose folder holds it. A new version writes the parts
that changed and a new manifest; all other parts stay where they are. A version becomes visible with its manifest, so
an interrupted write is never read, and earlier versions stay readable.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.merge import blank_to_null, keep_last, master_upsert, order_key
from ..schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from .sinks import MasterStore, child_folders

PARTS = 64


class PartedTable:
    """``<path>/rows/version=<n>/part=<k>`` folders with the manifests ``<path>/manifest/version=<n>``.

    Choose ``parts`` so that a part is about as large as a file should be; it stays as it was at the first write."""

    def __init__(self, spark: SparkSession, path: str, schema, parts: int = PARTS):
        self.spark, self.path, self.schema, self.parts = spark, path.rstrip("/"), schema, parts
        self.manifests = MasterStore(spark, self.path + "/manifest")

    def versions(self) -> list[int]:
        return self.manifests.versions()

    def manifest(self, version: int) -> dict[int, int]:
        """The version that holds each part; a part without rows is missing."""
        return {r["part"]: r["held_by"] for r in self.manifests.read(version).collect()}  # a row for each part

    def with_part(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("url"), F.lit(self.parts)).cast("int"))

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` belong to."""
        return sorted(r[0] for r in self.with_part(rows.select("url")).select("part").distinct().collect())

    def read(self, version: int = None, parts=None) -> DataFrame:
        """The given or latest version, or only some of its ``parts``."""
        version = version if version is not None else max(self.versions(), default=None)
        held = {} if version is None else self.manifest(version)
        paths = [f"{self.path}/rows/version={v}/part={k}" for k, v in sorted(held.items()) if parts is None or k in parts]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, touched: list[int], version: int, base: int = None) -> None:
        """Write ``version``: ``rows`` are the whole content of the ``touched`` parts, the other parts stay as in version ``base``.
        Writing a version again replaces it."""
        held = {} if base is None else self.manifest(base)
        folder = f"{self.path}/rows/version={version}"
        self.with_part(rows).hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(folder)
        written = {int(name.removeprefix("part=")) for name in child_folders(self.spark, folder) if name.startswith("part=")}
        held = {k: v for k, v in held.items() if k not in touched} | {k: version for k in touched if k in written}
        manifest = self.spark.createDataFrame(sorted(held.items()), "part int, held_by int")
        self.manifests.write(manifest.coalesce(1), version=version)


class PartedMaster(PartedTable):
    """The master table in parts, with one row per URL."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        super().__init__(spark, path, CLEAN_SCHEMA, parts)

    def upsert(self, master: DataFrame, batch: DataFrame) -> int:
        """Insert new URLs of ``batch`` and replace existing rows whole, and return the new version's number.

        The first call stores ``master`` as version 0; later ones go on from the latest version and don't read it."""
        versions = self.versions()
        if not versions:
            rows = keep_last(blank_to_null(master), ["url"], [F.col("row_pos")]) if "row_pos" in master.columns else blank_to_null(master)
            self.replace(rows.select(*CLEAN_COLUMNS), list(range(self.parts)), 0)
            versions = [0]
        latest = versions[-1]
        touched = self.touched(blank_to_null(batch.select("url")))
        self.replace(master_upsert(self.read(latest, touched), batch, master_key=order_key(0)), touched, latest + 1, latest)
        return latest + 1
