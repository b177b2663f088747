"""Relay one streaming query's micro-batch output to downstream queries."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from clicktide.streaming.runner import StreamRunner


class Relay:
    """A Parquet directory under the checkpoint root, read by the queries named in ``consumers``.

    Batches published by this run are deleted once every consumer has read them.
    """

    def __init__(self, runner: StreamRunner, name: str, consumers: Collection[str]):
        self._runner = runner
        self._root = runner.root
        self._name = name
        self._readers = consumers
        self._offered: list[str] = []
        self._read_by: dict[str, int] = {}
        self._root.make_folder(name)

    def stream(self, schema: StructType) -> DataFrame:
        # A consumed directory may be deleted while a consumer is listing new files.
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        reader = self._runner.spark.readStream.schema(schema).options(**options)
        return reader.parquet(self._root / self._name)

    def publish(self, df: DataFrame, tag: str) -> None:
        """Publish ``df`` atomically, unless a batch with this ``tag`` is already published."""
        self._delete_read()
        if not self._root.glob(f"{self._name}/{tag}-*"):
            staging_dir = self._root.new_name("unfinished")
            df.write.parquet(self._root / staging_dir)
            self._root.move(staging_dir, self._root.new_name(f"{self._name}/{tag}"))

    def _delete_read(self) -> None:
        """Delete the directories that every consumer has read.

        A consumer's next batch may already be planned, so only the batch after that is guaranteed
        to cover everything published so far.
        """
        queries = {name: self._runner.queries.get(name) for name in self._readers}
        last_progress = {
            name: query and query.lastProgress for name, query in queries.items()
        }
        if all(last_progress.values()) and all(
            last_progress[name].batchId >= min_batch_id
            for name, min_batch_id in self._read_by.items()
        ):
            for batch_dir in self._offered:
                self._root.discard(batch_dir)
            self._offered = self._root.glob(f"{self._name}/*")
            self._read_by = {
                name: progress.batchId + 2 for name, progress in last_progress.items()
            }
