"""Working directory for a plan's results and checkpoints."""

from pyspark.sql import DataFrame, SparkSession

from clicktide.files import Folder
from clicktide.operators.frames import cast_decimals_to_double
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultStore
from clicktide.sources.file_streams import build_batch_options
from clicktide.sources.tables import MESSAGE_TABLE
from clicktide.sources.topics import EARLIEST, FolderTopic
from clicktide.streaming.runner import StreamRunner
from clicktide.workspace import new_scratch_path


class WorkFolder(Folder):
    """A plan's working directory. Defaults to a new folder in the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, work_dir: str | None):
        super().__init__(spark, work_dir or new_scratch_path(spark, "work"))
        self.spark = spark
        self.results = self / "results"
        self.checkpoints = self / "checkpoints"
        self.store = ResultStore(spark, self.results)

    def runner(self) -> StreamRunner:
        """Create a runner whose queries process all available data and then stop."""
        return StreamRunner(self.spark, self.checkpoints)

    def subscribe(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream raw messages from the topic in ``data_dir``, starting at the earliest offset."""
        topic = FolderTopic(
            data_dir, MESSAGE_TABLE, build_batch_options(files_per_batch)
        )
        return topic.stream(self.spark, self.checkpoints, EARLIEST)

    def report(self, result: Result) -> DataFrame:
        """Read the stored rows of ``result``, casting decimals to doubles."""
        return cast_decimals_to_double(self.store.read(result))
