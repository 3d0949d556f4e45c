"""Start streaming queries with a feed's processing-time trigger or an available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from milepost.feeds import Feed
from milepost.sources.tables import repartition_documents


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    feed: Feed,
    drain: bool,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, checkpointing under ``output`` so the query can resume.

    With ``drain``, the query stops after processing the data available at startup. An interrupted batch
    is replayed on restart.
    """
    trigger_options = (
        {"availableNow": True}
        if drain
        else {"processingTime": f"{feed.interval_seconds} seconds"}
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            repartition_documents(batch_df), batch_id
        )
    )
    return (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger_options)
        .start()
    )
