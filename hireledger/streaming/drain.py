"""Run a streaming query until all available data has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hireledger.session import drop_all_materialized
from hireledger.sources.warehouse import Warehouse


def run_available_batches(
    stream_df: DataFrame,
    target: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, Warehouse], object],
) -> None:
    """Call ``process_batch`` on each available micro-batch, resuming from the checkpoint for ``name``."""

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # A micro-batch has its own SparkSession, and any tables combined with it must be read in that session.
        process_batch(batch_df, Warehouse(batch_df.sparkSession, target.root))
        drop_all_materialized(batch_df.sparkSession)

    query = (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", target.progress(name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
