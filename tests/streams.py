"""Test harness that runs a streaming job one micro-batch at a time, with optional crash injection."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.schema import HISTORY_SCHEMA
from clicktide.sinks.store import ResultStore
from clicktide.streaming.runner import StreamRunner
from tests.made_up import add_parquet_file


def _crash_before_commit(batch_id):
    raise RuntimeError("crash before the commit")


class StreamHarness:
    """Manage an input directory, checkpoint root and result store under one temporary directory.

    Each method takes a ``start_job(runner, stream)`` callback and returns the result of its last call.
    """

    def __init__(self, spark, root_dir, schema=HISTORY_SCHEMA):
        self.spark, self.schema = spark, schema
        self.inbox = root_dir / "inbox"
        self.inbox.mkdir()
        self.checkpoints = str(root_dir / "checkpoints")
        self.store = ResultStore(spark, str(root_dir / "results"))
        self.stream = spark.readStream.schema(schema).parquet(str(self.inbox))
        self.queries = {}

    def run_through(self, batches, start_job):
        """Process each of ``batches`` as a micro-batch in a single uninterrupted run."""
        with StreamRunner(self.spark, self.checkpoints, timedelta(0)) as runner:
            result, self.queries = start_job(runner, self.stream), runner.queries
            for rows in batches:
                add_parquet_file(self.inbox, rows, self.schema)
                for query in runner.queries.values():
                    query.processAllAvailable()
        return result

    def run_with_crashes(self, batches, start_job):
        """Crash between each batch's write and its commit, then restart to replay the batch."""
        for rows in batches:
            add_parquet_file(self.inbox, rows, self.schema)
            with StreamRunner(
                self.spark, self.checkpoints, None, _crash_before_commit, catch_up=False
            ) as runner:
                start_job(runner, self.stream)
                for query in runner.queries.values():
                    with pytest.raises(
                        StreamingQueryException, match="crash before the commit"
                    ):
                        query.awaitTermination()
            result = self.resume(start_job)
        return result

    def resume(self, start_job):
        """Restart from the checkpoint and process pending input as a live stream (catch-up disabled)."""
        with StreamRunner(self.spark, self.checkpoints, catch_up=False) as runner:
            result, self.queries = start_job(runner, self.stream), runner.queries
            runner.wait()
        return result


parametrize_run_modes = pytest.mark.parametrize(
    "run",
    [StreamHarness.run_through, StreamHarness.run_with_crashes],
    ids=["unbroken", "crashing"],
)
