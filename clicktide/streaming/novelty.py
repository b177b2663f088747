"""Detect the first occurrence of a group in an update-mode aggregation.

``dropDuplicates`` can do the same, but it shuffles every duplicate of a key to one task. An
aggregation combines the duplicates before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import now, unix_millis


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the micro-batch start time, which is checkpointed and therefore stable on replay."""
    # Decimal literals are passed to generated code by reference; other types would be inlined and
    # force a recompile for each batch.
    return stream.withColumn("batch_time", unix_millis(now()).cast("decimal(18,0)"))


def is_new_group() -> Column:
    """Return an aggregate that is true if all of the group's rows arrived in the current batch."""
    return F.min("batch_time") == F.max("batch_time")
