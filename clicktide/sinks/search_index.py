"""Elasticsearch sinks, one index per result, that use the connector or write bulk request files.

Document IDs are deterministic, so task retries and batch replays are idempotent.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    get_json_object,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_millis,
    to_json,
    when,
)
from pyspark.sql.types import LongType, StringType, TimestampType

from clicktide.functions.wire import TIMESTAMP_FORMAT
from clicktide.operators.frames import cast_decimals_to_double
from clicktide.sinks.results import Result
from clicktide.sinks.store import ResultTable
from clicktide.workspace import counted

CONNECTOR = "org.elasticsearch.spark.sql"

# Default cluster address and the index name prefix that the dashboards expect.
DEFAULT_NODES = "http://localhost:9200"
INDEX_PREFIX = "interaction-agg_"

_ID_COLUMN = "document_id"
_MAX_ID_BYTES = 512
_MISSING_AS_EMPTY = {"es.index.read.missing.as.empty": "true"}
_JSON = {
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreNullFields": "false",
}


def documents(result: Result, df: DataFrame, tag: str) -> DataFrame:
    """Prepare ``df`` for indexing: add document IDs and cast decimals (unsupported) to doubles."""
    with_id_df = result.storable(df).withColumn(_ID_COLUMN, _document_id(result, tag))
    return cast_decimals_to_double(with_id_df).withColumnRenamed(
        "written_at", "@timestamp"
    )


def _document_id(result: Result, tag: str) -> Column:
    """Return the key if it is a valid ID, else its hash. With no key, hash ``tag`` and the row."""
    schema, keys = result.schema, result.keys
    hash_columns = keys or [
        lit(tag),
        *(name for name in schema.names if name != "written_at"),
    ]
    digest = sha2(to_json(struct(*hash_columns), _JSON), 256)
    if len(keys) == 1 and schema[keys[0]].dataType == StringType():
        is_valid_id = octet_length(keys[0]).between(1, _MAX_ID_BYTES)
        return when(is_valid_id, col(keys[0])).otherwise(digest)
    return digest


@dataclass(frozen=True)
class SearchIndices:
    """An Elasticsearch target. Requires the Spark connector and passes ``options`` to it."""

    spark: SparkSession
    nodes: str = DEFAULT_NODES
    prefix: str = INDEX_PREFIX
    options: Mapping[str, str] = field(default_factory=dict)

    def table(self, result: Result) -> "_Index":
        options = {
            "es.write.operation": "upsert" if result.keys else "index",
            "es.mapping.id": _ID_COLUMN,
            "es.mapping.exclude": _ID_COLUMN,
            # Without this, an upsert keeps a field's old value when the new one is null.
            "es.spark.dataframe.write.null": "true",
        }
        return _Index(self.spark, result, options | self._connection(result.name))

    def read(
        self, result: Result, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read the result's documents, optionally filtered to the date range ``[since, until)``."""
        documents_df = self.scan(result.name, like=result)
        if since:
            documents_df = documents_df.filter(
                f"{result.time} >= timestamp '{since}T00:00:00Z'"
            )
        if until:
            documents_df = documents_df.filter(
                f"{result.time} < timestamp '{until}T00:00:00Z'"
            )
        return documents_df

    def scan(self, pattern: str, like: Result) -> DataFrame:
        """Read all indices whose result names match ``pattern``, using the schema of ``like``."""
        options = _MISSING_AS_EMPTY | self._connection(pattern)
        documents_df = self.spark.read.load(format=CONNECTOR, **options)
        # The connector writes timestamps as epoch milliseconds, which an index may map as numbers.
        timestamp_columns = {
            name: timestamp_millis(name)
            for name in like.schema.names
            if like.schema[name].dataType == TimestampType()
            and (name, "bigint") in documents_df.dtypes
        }
        # A field that has only ever been null is absent from the index mapping.
        missing_columns = {
            name: lit(None)
            for name in like.schema.names
            if name not in documents_df.columns
        }
        return like.storable(
            documents_df.withColumns(timestamp_columns | missing_columns)
        )

    def size(self, result: Result) -> DataFrame:
        """Return a single row with the number of ``documents`` in the result's index."""
        return self.read(result).agg(F.count("*").alias("documents"))

    def _connection(self, name: str) -> dict[str, str]:
        cluster_options = {"es.nodes": self.nodes, "es.nodes.wan.only": "true"}
        return {**cluster_options, **self.options, "es.resource": self.prefix + name}


@dataclass(frozen=True)
class _Index:
    spark: SparkSession
    result: Result
    options: Mapping[str, str]

    def write(self, df: DataFrame, tag: str, count: int | None = None) -> None:
        documents_df = documents(self.result, df, tag)
        with counted(documents_df, count) as count:
            if count:
                documents_df.write.save(format=CONNECTOR, mode="append", **self.options)

    def is_written(self) -> bool:
        """Check for any document. Uses an explicit schema since a missing index has no mapping."""
        value_field = self.result.schema[self.result.values[0]]
        column_ddl = f"{value_field.name} {'long' if value_field.dataType == LongType() else 'double'}"
        reader = self.spark.read.schema(column_ddl).options(
            **_MISSING_AS_EMPTY | self.options
        )
        return reader.load(format=CONNECTOR).first() is not None


@dataclass(frozen=True)
class BulkFiles:
    """A target that writes Elasticsearch bulk API requests to ``folder`` without sending them.

    Use it for dry runs, or to load a cluster that Spark cannot reach: POST each index's files to
    ``/_bulk`` in path order.
    """

    spark: SparkSession
    folder: str
    prefix: str = INDEX_PREFIX

    def table(self, result: Result) -> "_BulkLog":
        index = self.prefix + result.name
        log_spec = Result(index, "value string")
        log_table = ResultTable(
            self.spark, f"{self.folder}/{index}", log_spec, None, file_format="text"
        )
        return _BulkLog(result, index, log_table)

    def size(self, result: Result) -> DataFrame:
        """Return a single row with the number of distinct ``documents`` in the bulk requests."""
        lines_df = self.table(result).log.read()
        document_id = get_json_object("value", f"$.{_bulk_action(result)}._id")
        return lines_df.agg(count_distinct(document_id).alias("documents"))


def _bulk_action(result: Result) -> str:
    return "update" if result.keys else "index"


@dataclass(frozen=True)
class _BulkLog:
    result: Result
    index: str
    log: ResultTable

    def write(self, df: DataFrame, tag: str, count: int | None = None) -> None:
        documents_df = documents(self.result, df, tag)
        metadata = struct(lit(self.index).alias("_index"), col(_ID_COLUMN).alias("_id"))
        action = struct(metadata.alias(_bulk_action(self.result)))
        body = struct(*documents_df.drop(_ID_COLUMN).columns)
        if self.result.keys:
            body = struct(body.alias("doc"), lit(True).alias("doc_as_upsert"))
        request = concat_ws("\n", to_json(action), to_json(body, _JSON))
        self.log.write(documents_df.select(request.alias("value")), tag, count)

    def is_written(self) -> bool:
        return self.log.is_written()
