"""Totals by country that follow the master batch by batch.

The latest counts of every URL are kept in a table split by URL. A batch reads the parts it touches, and the
totals change by the difference between those parts' new rows and their old ones. Each batch writes a new version
from the one before it, so a batch that is applied again gives the same result.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.rates import pooled_rate
from ..operators.analytics import cases_by_country
from ..operators.merge import keep_last
from ..sources.parted import PARTS, PartedTable
from ..sources.sinks import MasterStore

SCHEMA = ("url string, country string, confirmed_cases long, confirmed_deaths long, "
          "_order struct<phase: int, landed: timestamp_ntz, name: string, pos: long>")
COLUMNS = ["url", "country", "confirmed_cases", "confirmed_deaths", "_order"]
SUMS = ["reports", "total_cases", "total_deaths"]


class CountryTotals:
    """Version n holds the totals before batch n, so batch n writes version n + 1."""

    def __init__(self, spark: SparkSession, path: str, parts: int = PARTS):
        self.latest = PartedTable(spark, path + "/latest", SCHEMA, parts)
        self.totals = MasterStore(spark, path + "/totals")

    def _start(self, master: DataFrame, version: int) -> None:
        self.latest.replace(master.select(*COLUMNS), list(range(self.latest.parts)), version)
        self.totals.write(cases_by_country(self.latest.read(version)).drop("fatality_rate"), version=version)

    def apply(self, batch: DataFrame, epoch: int, master_before) -> None:
        """Add a batch of cleaned rows with their order keys. ``master_before`` gives the master before it, and is only called
        where the batch before it left no totals."""
        if epoch not in self.totals.versions():
            self._start(master_before(), epoch)
        batch = batch.select(*COLUMNS)
        touched = self.latest.touched(batch)
        old = self.latest.read(epoch, touched)
        self.latest.replace(keep_last(old.unionByName(batch), ["url"], [F.col("_order")]), touched, epoch + 1, epoch)
        new = self.latest.read(epoch + 1, touched)
        taken_back = cases_by_country(old).select("country", *[(-F.col(c)).alias(c) for c in SUMS])
        changed = self.totals.read(epoch).unionByName(taken_back).unionByName(cases_by_country(new).select("country", *SUMS))
        self.totals.write(changed.groupBy("country").agg(*[F.sum(c).cast("long").alias(c) for c in SUMS]).where("reports > 0"), version=epoch + 1)

    def read(self, master) -> DataFrame:
        """The totals after the latest batch; those of ``master()`` when there has been none."""
        if self.totals.latest_version() is None:
            return cases_by_country(master())
        return self.totals.read().withColumn("fatality_rate", pooled_rate("total_cases", "total_deaths"))
