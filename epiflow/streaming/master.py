"""Streaming master maintenance.

Raw snapshot files are read as a file stream. Each micro-batch is cleaned inside
``foreachBatch`` and committed as a new master version: its rows, with their order
key (phase, landed_at, source_file, row_pos), are written as the delta
``deltas/version=<n>``, so a batch costs what the batch holds, not what the master holds.
``StreamingMaster.read(epoch)`` returns the master as of any applied batch. Every
``compact_every`` batches the deltas are merged into a full version
``master/version=<epoch + 1>`` (version 0 is the starting master), which bounds the
merge work of readers.

The master is the greatest order key per URL over the latest version and the deltas
written after it. Keeping the greatest key is commutative and idempotent, so the result
does not depend on how arrivals are cut into micro-batches, and a replayed epoch simply
rewrites its own delta. Late files are never dropped (no watermark): a late file wins
over earlier-landed rows of the same URL because its landing time is greater.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.clean import clean_reports
from ..operators.gazetteer import Gazetteer
from ..operators.merge import master_upsert, order_key, with_order
from ..schemas import CLEAN_COLUMNS, RAW_REPORTS_SCHEMA
from ..sources.sinks import MasterStore
from .totals import CountryTotals


@dataclass
class StreamResult:
    master: "StreamingMaster"
    totals: CountryTotals
    batches: int


class StreamingMaster:
    """Compacted master versions plus the per-batch deltas written after them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.versions = MasterStore(spark, self.path + "/master")
        self.deltas = MasterStore(spark, self.path + "/deltas")  # a version for each micro-batch

    def write_delta(self, keyed: DataFrame, epoch: int) -> None:
        self.deltas.write(keyed.select(*CLEAN_COLUMNS, "_order"), version=epoch)

    def published(self) -> list[int]:
        """The applied batches, ascending; ``read`` gives the master as of each."""
        return self.deltas.versions()

    def _deltas_between(self, first_epoch: int, last_epoch=None) -> DataFrame:
        """Rows of committed deltas; what an interrupted batch left behind is not read."""
        epochs = [e for e in self.published() if e >= first_epoch and (last_epoch is None or e <= last_epoch)]
        return self.spark.read.parquet(*[f"{self.deltas.path}/version={e}" for e in epochs]) if epochs else None

    def read_keyed(self, epoch=None) -> DataFrame:
        """The master with its order keys, as of the latest batch or as of batch
        ``epoch``: the newest compacted version that batch had reached, merged with
        the deltas written after it up to that batch."""
        committed = self.versions.versions()
        version = committed[-1] if epoch is None else max(v for v in committed if v <= epoch + 1)
        base = self.versions.read(version)
        deltas = self._deltas_between(version, epoch)
        return base if deltas is None else master_upsert(base, deltas, keep_order=True)

    def compact(self, epoch: int) -> None:
        target = epoch + 1
        if target not in self.versions.versions():
            self.versions.write(self.read_keyed(), version=target)

    def read(self, epoch=None) -> DataFrame:
        return self.read_keyed(epoch).select(*CLEAN_COLUMNS)


def incremental_master(spark: SparkSession, landing_path: str, gazetteer: DataFrame, base_master: DataFrame,
                       store_path: str, checkpoint_path: str, max_files_per_trigger: int = None,
                       whole_words: bool = False, compact_every: int = 8,
                       country_totals: bool = False) -> StreamResult:
    """Run the stream until every landed file is applied (``availableNow``); a later
    call with the same paths resumes where the last one stopped.

    With ``country_totals`` every batch also publishes the totals by country. They follow from what the
    batch changes, so a batch reads the master whole only once, when the totals are first asked for."""
    store = StreamingMaster(spark, store_path)
    totals = CountryTotals(spark, store_path + "/country_totals")
    gaz = Gazetteer(gazetteer)
    if store.versions.latest_version() is None:
        store.versions.write(with_order(base_master, order_key(0, pos="row_pos")), version=0)
    applied = []

    def apply(batch: DataFrame, epoch_id: int) -> None:
        cleaned = clean_reports(batch, gaz, whole_words, keep=("row_pos", "landed_at"))
        store.write_delta(with_order(cleaned, order_key(1, landed="landed_at", name="source_file", pos="row_pos")),
                          epoch_id)
        if (epoch_id + 1) % compact_every == 0:
            store.compact(epoch_id)
        if country_totals:
            totals.apply(store.deltas.read(epoch_id), epoch_id, lambda: store.read_keyed(epoch_id - 1))
        applied.append(epoch_id)

    reader = spark.readStream.schema(RAW_REPORTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_path)
    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path) \
                  .trigger(availableNow=True).start()
    query.awaitTermination()
    return StreamResult(master=store, totals=totals, batches=len(applied))


def read_master(result: StreamResult) -> DataFrame:
    return result.master.read()


def read_country_totals(result: StreamResult) -> DataFrame:
    """Country totals after the latest applied batch (of the starting master when no
    batch has been applied yet)."""
    return result.totals.read(result.master.read_keyed)
