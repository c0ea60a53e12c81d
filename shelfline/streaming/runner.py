"""Shared streaming setup: sources, checkpoints, triggers and rate limits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfline.operators.frames import union_all
from shelfline.schemas import FEEDS, TABLE_SCHEMAS, Feed
from shelfline.session import cached, default_settings
from shelfline.sinks.lake import Lake
from shelfline.sources.folders import (
    as_empty_files,
    deduplicate_by_file_name,
    stream_folder,
)
from shelfline.sources.inputs import Inputs, add_feed_metadata
from shelfline.sources.listing import LISTING_SCHEMA, list_files
from shelfline.storage import Location

# Without watermarks, state is unbounded. RocksDB keeps it off-heap, and changelog checkpointing
# uploads only each batch's changes. Tracking the row count would cost a read per write.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Streams:
    """Runs streaming queries from ``inputs`` into ``lake``, which also stores their checkpoints.

    By default a query processes all data that arrived since its last run and stops, which suits
    scheduled jobs. With a trigger ``interval`` such as ``"5 minutes"`` it keeps running.
    """

    inputs: Inputs
    lake: Lake
    files_per_batch: int | None = None
    interval: str | None = None

    def rolling_lake(self) -> Lake:
        """Return a lake for one streaming run that doesn't retain per-batch table copies."""
        return Lake(self.lake.spark, str(self.lake.root), rolling=True)

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read an input table's Parquet files as a stream."""
        reader = self.inputs.spark.readStream.schema(
            schema or TABLE_SCHEMAS[name]
        ).options(**self._pace())
        # Use a glob so the path can be either a single file or a directory.
        return reader.parquet(f"{self.inputs.folder}/{{{name}.parquet}}")

    def run(self, name: str, writer: DataStreamWriter) -> None:
        """Start ``writer`` from the checkpoint for ``name`` and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.lake.root}/checkpoints/{name}"
        # A streaming query copies the session config when it starts.
        with default_settings(self.inputs.spark, _STATE_STORE_CONFIG):
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_on_inbox(
        self, name: str, handler: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``handler`` with each batch of new files (``Inputs.inbox`` schema) and its ID."""
        inputs = self.inputs
        feed_folders = {
            feed: folder for feed in FEEDS if (folder := inputs.loose_folder(feed))
        }

        def read_feed_stream(feed: Feed) -> DataFrame:
            if feed in feed_folders:
                files = stream_folder(inputs.spark, feed_folders[feed], self._pace())
            else:
                files = self.table(feed.inbox_table)
            return files.withColumn("feed", F.lit(feed.name))

        def prepare_feed_files(
            batch: DataFrame, batch_id: int, feed: Feed
        ) -> DataFrame:
            files = batch.filter(F.col("feed") == feed.name)
            if feed in feed_folders:
                empty_files = self._new_empty_files(
                    f"{name}-{feed.name}", feed_folders[feed], batch_id
                )
                files = union_all([files, empty_files])
                files = deduplicate_by_file_name(files, files)
            return add_feed_metadata(files, feed)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with cached(batch):
                handler(
                    union_all(
                        prepare_feed_files(batch, batch_id, feed) for feed in FEEDS
                    ),
                    batch_id,
                )

        self.run(
            name,
            union_all(map(read_feed_stream, FEEDS)).writeStream.foreachBatch(
                process_batch
            ),
        )

    def _new_empty_files(self, name: str, folder: Location, batch_id: int) -> DataFrame:
        """Return new zero-byte files, tracked by path as they trigger a batch but yield no rows."""
        seen_files = self.lake.batch_log(
            f"checkpoints/{name}-empty-files", LISTING_SCHEMA
        )
        empty_files = list_files(self.inputs.spark, folder).filter("size_bytes = 0")
        new_files = empty_files.join(
            seen_files.read(range(batch_id)), "path", "left_anti"
        )
        return as_empty_files(seen_files.log(new_files, batch_id))

    def _pace(self) -> dict:
        return (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
