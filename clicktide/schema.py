"""The event model: funnel stages, table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The values of ``interaction_type`` that make up the funnel, in order.
STAGES = ("view", "click", "add_to_cart", "purchase")
VIEW, CLICK, ADD_TO_CART, PURCHASE = STAGES

# Producers reset their event counter, so an event ID is unique only within its session.
EVENT_KEY_COLUMNS = ("session_id", "event_id")

# Sort columns that define a total ordering of messages by arrival.
ARRIVAL_ORDER = ("arrived_at", "partition_no", "msg_offset")

# The widest decimal that leaves room for the ten digits of precision Spark adds when summing.
PRICE_TYPE = DecimalType(28, 2)


def _build_struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_POSITION_FIELDS = _build_struct_fields(
    partition_no=LongType(), msg_offset=LongType(), arrived_at=TimestampType()
)

EVENT_SCHEMA = StructType(
    _build_struct_fields(
        event_id=StringType(),
        session_id=StringType(),
        user_id=StringType(),
        item_id=StringType(),
        category=StringType(),
        price_usd=PRICE_TYPE,
        interaction_type=StringType(),
        event_time=TimestampType(),
    )
)
HISTORY_SCHEMA = StructType(
    EVENT_SCHEMA.fields
    + _build_struct_fields(arrived_at=TimestampType(), batch_no=LongType())
)
MESSAGE_SCHEMA = StructType(
    _POSITION_FIELDS + _build_struct_fields(payload=BinaryType())
)
LANDED_EVENT_SCHEMA = StructType(_POSITION_FIELDS + EVENT_SCHEMA.fields)
CATALOG_SCHEMA = StructType(
    _build_struct_fields(
        item_id=StringType(), category=StringType(), price_usd=PRICE_TYPE
    )
)
SHOPPER_SCHEMA = StructType(_build_struct_fields(user_id=StringType()))


def to_ddl(schema: StructType) -> str:
    """Format ``schema`` as a DDL string. Unlike ``toDDL``, this needs no Spark session."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, LongType):
        return isinstance(actual, IntegralType)
    if isinstance(expected, DecimalType):
        return isinstance(actual, NumericType)
    return actual == expected


def _needs_no_cast(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return actual.scale == expected.scale and actual.precision <= expected.precision
    return actual == expected


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` with the column order and types of ``schema``, or raise ``SchemaMismatch``.

    Casts narrower integers and prices that are not scale-2 decimals. Extra columns are dropped.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatch("; ".join(errors))
    fields_to_cast = [
        f for f in schema if not _needs_no_cast(actual_types[f.name], f.dataType)
    ]
    cast_exprs = {f.name: col(f.name).cast(f.dataType) for f in fields_to_cast}
    return df.select(*(cast_exprs.get(name, name) for name in schema.names))
