"""Running average of events per user, updated at a cost proportional to the batch size."""

from clicktide.files import Folder
from clicktide.operators.frames import create_single_row_df
from clicktide.operators.kpis import GLOBAL_DOC_ID
from clicktide.sinks.results import Sink
from clicktide.streaming.runner import MicroBatch, StreamRunner


class EngagementWriter:
    """Upserts the total event count divided by the total user count into ``sink``.

    The user count is incremented by each batch's new users, so the stored user totals are never
    read. It is persisted next to the checkpoint, in the name of an empty marker file.
    """

    def __init__(self, runner: StreamRunner, sink: Sink):
        self._spark = runner.spark
        self._sink = sink
        self._folder = Folder(runner.spark, runner.root / "users")
        self._records = self._folder.glob("[0-9]*")

    def update(self, batch: MicroBatch, event_count: int, new_user_count: int) -> None:
        prior_markers = [
            marker for marker in self._records if int(marker.split("-")[0]) < batch.id
        ]
        user_count = new_user_count + (
            int(prior_markers[-1].split("-")[1]) if prior_markers else 0
        )
        self._records = [
            *prior_markers[-1:],
            self._folder.new_name(f"{batch.id:012d}-{user_count}"),
        ]
        self._folder.touch(self._records[-1])
        for marker in prior_markers[:-1]:
            self._folder.discard(marker)
        avg_df = create_single_row_df(
            self._spark,
            doc_id=GLOBAL_DOC_ID,
            avg_interactions_per_user=event_count / user_count,
        )
        self._sink.write(avg_df, batch.tag, 1)
