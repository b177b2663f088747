"""Replay recorded deliveries through a streaming job, exactly one delivery per micro-batch."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from clicktide.sources.deliveries import Deliveries
from clicktide.streaming.runner import StreamRunner


def replay(
    deliveries: Deliveries,
    checkpoint_root: str,
    start_query: Callable[[StreamRunner], object],
) -> StreamingQuery:
    """Run the single query started by ``start_query`` on the inbox until all deliveries are done.

    Which events are late depends on the batch boundaries, so these must match the recording. The
    next delivery is made at the end of each batch, while the query is not listing files. This
    prevents both partial reads of a delivery and empty batches that would advance the watermark.
    """

    def deliver_next(batch_id: int) -> None:
        if batch_id + 1 < len(deliveries.numbers):
            deliveries.deliver(deliveries.numbers[batch_id + 1])

    deliver_next(-1)
    with StreamRunner(
        deliveries.spark, checkpoint_root, timedelta(0), deliver_next
    ) as runner:
        start_query(runner)
        (query,) = runner.queries.values()
        query.processAllAvailable()
    return query
