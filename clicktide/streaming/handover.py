"""Bootstrap the running totals from the event history."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from clicktide.functions.time import EPOCH, to_micros
from clicktide.session import run_concurrently
from clicktide.streaming.runner import StreamRunner

HANDOVER = "handover"

_CUTOVER_MARKER = "_cutover="


@dataclass(frozen=True)
class Handover:
    """Pre-aggregated historical increments for each query, and the cutover time.

    The cutover is the history's last arrival time, in epoch microseconds. Both are stored next to
    the checkpoints. A query reads its increments as a second file source, so its checkpoint
    guarantees that they are counted exactly once.
    """

    path: str
    cutover: int | None

    @classmethod
    def find(cls, runner: StreamRunner) -> "Handover | None":
        """Return the committed handover under the runner's root, if any."""
        for marker in runner.root.glob(f"{HANDOVER}/*/{_CUTOVER_MARKER}*"):
            folder, _, cutover = marker.partition(f"/{_CUTOVER_MARKER}")
            return cls(runner.root / folder, int(cutover) if cutover else None)
        return None

    @staticmethod
    def record(
        runner: StreamRunner,
        increments: Mapping[str, DataFrame],
        cutover: datetime | None,
    ) -> None:
        folder = runner.root.new_name(f"{HANDOVER}/increments")
        writes = (
            partial(df.write.parquet, runner.root / f"{folder}/{query_name}")
            for query_name, df in increments.items()
        )
        run_concurrently(runner.spark, writes)
        runner.root.touch(
            f"{folder}/{_CUTOVER_MARKER}{to_micros(cutover - EPOCH) if cutover else ''}"
        )

    def after_cutover(self, events: DataFrame) -> DataFrame:
        """Return the events that arrived after the cutover and so cannot be in the history."""
        if self.cutover is None:
            return events
        return events.filter(col("arrived_at") > timestamp_micros(lit(self.cutover)))

    def with_history(self, increments: DataFrame, query_name: str) -> DataFrame:
        reader = increments.sparkSession.readStream.schema(increments.schema)
        return increments.union(reader.parquet(f"{self.path}/{query_name}"))
