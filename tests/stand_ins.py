"""Data sources that stand in for the Kafka and Elasticsearch connectors, on top of a folder.

They take the same options and columns. The broker's address is the folder; so is the search
cluster's, after ``http://``. They show what the library sends, not that the services accept it.
"""

import pickle
import time
import uuid
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def writes(folder, pattern):
    """The options and rows of every task that wrote to a matching topic or index, oldest first."""
    paths = sorted(Path(folder).glob(f"{pattern}/*"), key=lambda path: path.name)
    return [pickle.loads(path.read_bytes()) for path in paths]


class _RecordingWriter(DataSourceWriter):
    def __init__(self, folder, options):
        self.folder, self.options = folder, dict(options)

    def write(self, iterator):
        self.folder.mkdir(parents=True, exist_ok=True)
        record = pickle.dumps((self.options, [row.asDict() for row in iterator]))
        (self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(record)
        return WriterCommitMessage()


class _FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.options = options

    def _records(self):
        sent = writes(
            self.options["kafka.bootstrap.servers"], self.options["subscribe"]
        )
        values = [row["value"] for _, rows in sent for row in rows]
        return [
            (value, 0, n, datetime.now(timezone.utc)) for n, value in enumerate(values)
        ]

    def initialOffset(self):
        from_start = self.options["startingOffsets"] == "earliest"
        return {"next": 0 if from_start else len(self._records())}

    def read(self, start):
        records = self._records()
        return iter(records[start["next"] :]), {"next": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(self._records()[start["next"] : end["next"]])


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return "value binary, partition int, offset bigint, timestamp timestamp"

    def simpleStreamReader(self, schema):
        return _FakeKafkaStreamReader(self.options)

    def writer(self, schema, overwrite):
        folder = Path(self.options["kafka.bootstrap.servers"], self.options["topic"])
        return _RecordingWriter(folder, self.options)


class _FakeElasticsearchReader(DataSourceReader):
    def __init__(self, rows):
        self.rows = rows

    def read(self, partition):
        return iter(self.rows)


def _to_indexed_value(value):
    return round(value.timestamp() * 1000) if isinstance(value, datetime) else value


class FakeElasticsearchDataSource(DataSource):
    def _folder(self):
        return Path(self.options["es.nodes"].removeprefix("http://"))

    def _documents(self):
        latest = {
            (options["es.resource"], row.pop(options["es.mapping.id"])): row
            for options, rows in writes(self._folder(), self.options["es.resource"])
            for row in rows
        }
        return [
            {name: _to_indexed_value(row[name]) for name in row}
            for row in latest.values()
        ]

    def schema(self):
        types = {str: "string", int: "bigint", float: "double"}
        fields = [field for document in self._documents() for field in document.items()]
        mapping = {
            name: types[type(value)] for name, value in fields if value is not None
        }
        return ", ".join(f"{name} {kind}" for name, kind in mapping.items())

    def reader(self, schema):
        return _FakeElasticsearchReader(
            [tuple(row[name] for name in schema.names) for row in self._documents()]
        )

    def writer(self, schema, overwrite):
        return _RecordingWriter(
            self._folder() / self.options["es.resource"], self.options
        )
