"""General-purpose DataFrame helpers."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import DecimalType, StructType

from clicktide.functions.time import EPOCH, MICROSECOND


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema, in a form the optimizer recognizes as empty."""
    null_cols = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single row of literals. Unlike ``createDataFrame``, this needs no Python worker."""
    placeholders = ", ".join(f":{name}" for name in values)
    return spark.sql(f"VALUES ({placeholders})", args=values).toDF(*values)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum of a timestamp column, or ``None`` if it has no non-null values.

    Filtering on the result as a literal enables file skipping, which a join would not.
    """
    epoch_micros = df.agg(unix_micros(F.max(time_col))).first()[0]
    return None if epoch_micros is None else EPOCH + epoch_micros * MICROSECOND


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, so that sums stay exact to the cent."""
    decimal_cols = [f.name for f in df.schema if isinstance(f.dataType, DecimalType)]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
