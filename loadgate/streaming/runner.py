"""Write streaming micro-batches to a warehouse with exactly-once semantics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadgate.session import configured
from loadgate.sources.scratch import scratch_scope
from loadgate.sources.warehouse import Transaction, Warehouse

logger = logging.getLogger(__name__)

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRunner:
    """Run streaming queries with a shared target warehouse, trigger and rate limit.

    Without a trigger ``interval``, such as ``"1 minute"``, a query processes the available data
    and stops. When restarted under the same name, it resumes from its checkpoint in the warehouse.
    ``state_partitions`` is fixed when a query first starts; it defaults to the session's number
    of shuffle partitions. The state store is RocksDB unless the session configures a provider.
    """

    warehouse: Warehouse
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def read_parquet(self, folder: str, schema: str) -> DataFrame:
        """Read the Parquet files arriving in a folder as a streaming DataFrame."""
        reader = self.warehouse.spark.readStream.schema(schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(folder)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` on each micro-batch in its own transaction and log the result.

        The transaction is labelled with the batch ID, so a batch that Spark replays after a crash
        is detected and executed only to update the streaming state.
        """
        warehouse = Warehouse(self.warehouse.spark, str(self.warehouse.root))
        stream_label = f"stream {name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_label = f"batch {batch_id} of {stream_label}"
            if warehouse.is_done(batch_label):
                batch_df.write.format("noop").mode("append").save()
                return
            with scratch_scope(warehouse.spark), warehouse.change(
                batch_label, stream_label
            ) as transaction:
                result = write_batch(transaction, batch_df)
            logger.info("%s: %s", batch_label, result)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode(output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        )
        with configured(stream_df.sparkSession, self._state_settings()):
            return writer.start()

    def _state_settings(self) -> dict[str, str]:
        has_provider = (
            self.warehouse.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None
        )
        settings = {} if has_provider else dict(_ROCKSDB_STATE_STORE_CONFIG)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings
