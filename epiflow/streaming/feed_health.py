"""Feed health kept current as fetch records land.

Each micro-batch parses the bodies it brings and appends what it learned of every fetch attempt: a small row without
the body. Nothing is kept between batches, so a stream can run for ever. Readers combine the attempts of each fetch,
so a retry counts however late it lands, and copies of an attempt change nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from ..operators.health import attempt_outcomes, fetch_state, verdicts
from ..schemas import RESPONSES_SCHEMA
from ..sources.sinks import MasterStore


def streaming_feed_health(spark: SparkSession, landing_path: str, store_path: str, checkpoint_path: str,
                          max_files_per_trigger: int = None) -> MasterStore:
    """Run until every landed responses file is processed; returns the store of attempts, a version for each batch.

    A batch that is applied again replaces its own version."""
    store = MasterStore(spark, store_path)

    def append(batch: DataFrame, epoch_id: int) -> None:
        store.write(attempt_outcomes(batch).distinct(), version=epoch_id)

    reader = spark.readStream.schema(RESPONSES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = reader.parquet(landing_path).writeStream.foreachBatch(append) \
        .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    return store


def read_feed_health(store: MasterStore, since_epoch: int = 0) -> DataFrame:
    """The verdict on every fetch, from all batches or from those since ``since_epoch``."""
    paths = [f"{store.path}/version={v}" for v in store.versions() if v >= since_epoch]
    if paths:
        attempts = store.spark.read.parquet(*paths)
    else:
        attempts = attempt_outcomes(store.spark.createDataFrame([], RESPONSES_SCHEMA))
    return verdicts(fetch_state(attempts))
