"""Declared schemas of the source tables. All columns are nullable and rows may be duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, expr, timestamp_seconds, to_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

# Payment columns recorded by screening, excluding the warehouse load timestamp.
SCREENING_COLUMNS = {
    "txn_id": "string",
    "txn_ts": "timestamp",
    "txn_type": "string",
    "account_id": "string",
    "client_id": "string",
    "amount_usd": "decimal(18,4)",
    "is_alert": "boolean",
    "is_rfi": "boolean",
    "is_reject": "boolean",
    "fraud_flag": "int",
    "rule_key": "string",
    "rule_name": "string",
}
PAYMENT_COLUMNS = {**SCREENING_COLUMNS, "loaded_at": "timestamp"}

SCHEMAS = {
    "screened_txns": PAYMENT_COLUMNS,
    "txn_corrections": {
        "change_id": "bigint",
        **PAYMENT_COLUMNS,
        "is_deleted": "boolean",
    },
    "excluded_accounts": {"account_id": "string"},
    "client_segments": {"client_id": "string", "segment": "string"},
    "rule_versions": {
        "profile_id": "string",
        "rule_id": "string",
        "created_at": "timestamp",
        "checkpoint": "string",
        "status": "int",
        "actions": "string",
    },
    "rule_evaluations": {"eval_ts": "timestamp", "payload": "string"},
    "previous_snapshot": {"section": "string", "payload": "string"},
}

# String columns that a warehouse may also store as nested types or as string arrays.
_JSON_COLUMNS = ("actions", "payload")
_LIST_COLUMNS = ("rule_key", "rule_name")

# Source types that can be safely cast to each declared type.
_CASTABLE_TYPES = {
    "string": (StringType, IntegralType),
    "timestamp": (TimestampType,),
    "decimal(18,4)": (NumericType,),
    "boolean": (BooleanType,),
    "int": (IntegralType,),
    "bigint": (IntegralType,),
}
_NESTED_TYPES = (ArrayType, StructType, MapType, VariantType)


class SchemaError(ValueError):
    """A source table is missing, lacks a declared column or has an incompatible column type."""


def schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns, or raise ``SchemaError`` listing every mismatch."""
    source_types = {field.name: field.dataType for field in df.schema}
    columns, errors = [], []
    for name, target_type in SCHEMAS[table].items():
        if name not in source_types:
            errors.append(f"column {name} is missing")
        elif source_types[name].simpleString() == target_type:
            columns.append(name)
        elif (
            converted := _cast_column(name, source_types[name], target_type)
        ) is not None:
            columns.append(converted.alias(name))
        else:
            errors.append(
                f"column {name} is {source_types[name].simpleString()}, not {target_type}"
            )
    if errors:
        raise SchemaError(f"table {table}: {'; '.join(errors)}")
    return df.select(*columns)


def _cast_column(name: str, source_type: DataType, target_type: str) -> Column | None:
    if isinstance(source_type, (*_CASTABLE_TYPES[target_type], NullType)):
        return col(name).cast(target_type)
    if target_type == "timestamp" and isinstance(source_type, TimestampNTZType):
        # Interpret TIMESTAMP_NTZ as UTC; a cast would use the session time zone.
        since_epoch = col(name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return timestamp_seconds(since_epoch.cast("decimal(18,6)"))
    if name in _JSON_COLUMNS and isinstance(source_type, _NESTED_TYPES):
        return to_json(name)
    if name in _LIST_COLUMNS and isinstance(source_type, ArrayType):
        return array_join(col(name).cast("array<string>"), ",")
    return None
