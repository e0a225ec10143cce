"""Shared ``foreachBatch`` runner that gives each micro-batch a load ID stable across replays."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.runtime import override_session_conf, staged
from starload.warehouse.loads import Load

# State grows with the data, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler called for each of its micro-batches.

    On restart, Spark replays an uncommitted micro-batch with the same :class:`Load`, so
    ``handle`` gets exactly-once results from the warehouse's idempotent writes. ``mode`` is the
    output mode: ``append`` for non-aggregated rows, ``update`` or ``complete`` for aggregations,
    whose state is partitioned according to the session's shuffle partition count.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, Load], None]
    mode: str = "append"

    def start(self, checkpoint_dir: str, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query from ``checkpoint_dir``. The default trigger is ``availableNow``."""
        spark = self.stream.sparkSession
        state_store_conf = {
            name: spark.conf.get(name, value)
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(
            self._deliver
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        # The query copies the session configuration at startup, so a temporary override is enough.
        with override_session_conf(spark, state_store_conf):
            return writer.start(checkpointLocation=checkpoint_dir)

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all available data, then stop. Raise an exception if the query fails."""
        self.start(checkpoint_dir).awaitTermination()

    def _deliver(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        spark = self.stream.sparkSession
        # The query ID is stored in the checkpoint, so a new checkpoint gets a new writer ID.
        load = Load(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), micro_batch_id
        )
        if self.mode == "append":
            self.handle(batch_df, load)
            return
        # Evaluating the micro-batch commits its state, so materialize it fully and exactly once.
        with staged(batch_df, spark) as staged_df:
            self.handle(staged_df, load)
