"""Replay a recorded table into a directory, one batch (a *delivery*) at a time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from clicktide.files import SUCCESS_MARKER, Folder

INBOX = "inbox"
READ_OPTIONS = {"recursiveFileLookup": "true"}


class Deliveries:
    """Rows partitioned into deliveries by the column ``number`` and staged under ``path``.

    The table is written once, in parallel and without a shuffle. Delivering only moves a partition
    directory into the ``inbox`` table, which a stream can read with ``READ_OPTIONS``. If ``path``
    has already been staged, the replay resumes where it stopped.
    """

    def __init__(
        self, df: DataFrame, number: str, path: str, file_format: str = "parquet"
    ):
        self.spark = df.sparkSession
        self._folder = Folder(self.spark, path)
        self._inbox = f"{INBOX}.{file_format}"
        self.inbox = self._folder / self._inbox

        deliveries_df = df.withColumnRenamed(number, "delivery")
        self._format = file_format
        self._schema = df.drop(number).schema
        self._waiting = self._stage(deliveries_df, file_format)
        self._folder.make_folder(self._inbox)

        pending = [
            name.split("=")[-1]
            for name in self._folder.glob(f"{self._waiting}/delivery=*")
        ]
        delivered = [
            name.split("/")[-1] for name in self._folder.glob(f"{self._inbox}/*")
        ]
        self.numbers = sorted({int(name) for name in pending + delivered})

    def _stage(self, deliveries_df: DataFrame, file_format: str) -> str:
        success_markers = self._folder.glob(f"waiting-*/{SUCCESS_MARKER}")
        if success_markers:
            return success_markers[0].split("/")[0]
        staging_dir = self._folder.new_name("waiting")
        deliveries_df.write.partitionBy("delivery").save(
            self._folder / staging_dir, file_format
        )
        return staging_dir

    def stream(self) -> DataFrame:
        """Stream the delivered rows, without the delivery number column."""
        return self.spark.readStream.load(
            self.inbox, self._format, self._schema, **READ_OPTIONS
        )

    def deliver(self, number: int) -> None:
        """Move a delivery into the inbox. No-op if it is empty or already delivered."""
        staged_dir = f"{self._waiting}/delivery={number}"
        if self._folder.holds(staged_dir):
            self._folder.move(staged_dir, f"{self._inbox}/{number}")

    def number_of_batch(self, batch_id_col: str) -> Column:
        """Map each micro-batch ID in ``batch_id_col`` to the number of the delivery it replayed."""
        return get(
            lit(self.numbers).cast("array<bigint>"), col(batch_id_col).cast("int")
        )
