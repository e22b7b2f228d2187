"""File source, trigger configuration and batch history log shared by the streaming jobs."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from acoledger.session import settings_applied
from acoledger.sources.merged_table import MergedTable
from acoledger.sources.schemas import SCHEMAS, to_ddl
from acoledger.sources.tables import create_local_relation

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Keep state on disk in RocksDB and checkpoint only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """Landing directory for one raw table's Parquet files, with the settings for streaming it.

    ``checkpoint_dir`` must be on shared storage and unique to the job; restarting with the same
    directory resumes the query. If no trigger ``interval`` (e.g. ``"5 minutes"``) is set, the job
    processes all available files and stops. ``state_partitions`` only applies on the first run.
    """

    spark: SparkSession
    path: str
    checkpoint_dir: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, feed: str) -> DataFrame:
        """Read incoming files as a stream, using the feed's declared schema."""
        reader = self.spark.readStream.schema(to_ddl(SCHEMAS[feed]))
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return reader.options(**options).parquet(self.path)

    def empty_batch(self, feed: str) -> DataFrame:
        """Return an empty DataFrame with the feed's schema, for deriving a job's output schema."""
        return create_local_relation(self.spark, [], to_ddl(SCHEMAS[feed]))

    def log(self, name: str, template: MergedTable) -> MergedTable:
        """Return a batch history table in the checkpoint directory, bucketed like ``template``.

        Batches insert only new rows, so the table stays compact and replays are idempotent.
        """
        return replace(template, path=f"{self.checkpoint_dir}/{name}", year="NULL")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_STORE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # The query copies the session config on start, so it can be restored immediately.
        with settings_applied(self.spark, settings):
            checkpoint_location = f"{self.checkpoint_dir}/progress"
            return (
                writer.option("checkpointLocation", checkpoint_location)
                .trigger(**trigger)
                .start()
            )
