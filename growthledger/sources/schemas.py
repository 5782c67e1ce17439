"""Source table schema definitions and schema validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_micros
from pyspark.sql.types import (
    DataType,
    DecimalType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from growthledger.operators.reshape import quoted_col

_ISSUED_COUPON_SCHEMA = (
    "identifier BIGINT, coupon_identifier BIGINT, user_identifier BIGINT, status STRING, "
    "benefit BIGINT, min_order_amount BIGINT, got_date TIMESTAMP_NTZ, used_date TIMESTAMP_NTZ"
)

SCHEMAS = {
    "app_user": "identifier BIGINT, level INT, created_date TIMESTAMP_NTZ",
    "user_order": (
        "order_id BIGINT, user_identifier BIGINT, kind INT, status INT, created_date TIMESTAMP_NTZ, amount BIGINT"
    ),
    "coupon": "identifier BIGINT, name STRING, coupon_group_identifier BIGINT",
    "issued_coupon": _ISSUED_COUPON_SCHEMA,
    "coupon_issued_history": "issued_coupon_identifier BIGINT, issue_kind STRING",
    "issued_coupon_change": f"change_id BIGINT, change_kind STRING, changed_at TIMESTAMP_NTZ, {_ISSUED_COUPON_SCHEMA}",
    "issued_coupon_validity": "issued_coupon_identifier BIGINT, expires_at TIMESTAMP_NTZ, revoked_at TIMESTAMP_NTZ",
    "campaign_assignment": (
        "assignment_id BIGINT, coupon_group_identifier BIGINT, user_identifier BIGINT, arm STRING, "
        "assigned_at TIMESTAMP_NTZ"
    ),
    "point_grant": "identifier BIGINT, status INT, date TIMESTAMP_NTZ, user_identifier BIGINT, amount BIGINT",
    "point_used_history": "accumulated_point_id BIGINT, used_point BIGINT, created_date TIMESTAMP_NTZ",
    "report_cell": "sheet_name STRING, report_day DATE, header STRING, cell_value DOUBLE",
    "tracking_job": (
        "job_name STRING, run_order INT, job_type STRING, sheet_name STRING, "
        "start_date STRING, end_date STRING, n_funnel INT"
    ),
    "tracked_coupon": "job_name STRING, coupon_identifier BIGINT, coupon_group_identifier BIGINT",
}

# Monetary columns. The source type is preserved if it is a decimal with a positive scale.
AMOUNT_COLUMNS = ("amount", "benefit", "min_order_amount", "used_point")

# The narrower types that can be losslessly upcast to each declared type.
_NARROWER_TYPES = {
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float", "int", "smallint", "tinyint"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def enforce_schema(
    df: DataFrame, schema: str, source: str, keep_others: bool = False
) -> DataFrame:
    """Return the declared columns cast to their declared types, or raise a SchemaError listing every mismatch.

    Passing the schema to the file reader instead would fill missing columns with nulls and
    silently zero out reports. With `keep_others`, undeclared columns are appended without casting.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    expected_fields = [
        _resolve_field_type(field, actual_types.get(field.name))
        for field in StructType.fromDDL(schema)
    ]
    errors = [
        f"{field.name} is missing"
        for field in expected_fields
        if field.name not in actual_types
    ]
    errors += [
        f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
        for field in expected_fields
        if field.name in actual_types
        and not _is_compatible_type(actual_types[field.name], field.dataType)
    ]
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    if df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_fields
    ]:
        return df
    lowercase_df = df.toDF(*map(str.lower, df.columns))
    cast_columns = {
        field.name: _cast_column(field, actual_types[field.name]).alias(field.name)
        for field in expected_fields
    }
    extra_columns = [
        quoted_col(name)
        for name in actual_types
        if keep_others and name not in cast_columns
    ]
    return lowercase_df.select(*cast_columns.values(), *extra_columns)


def _resolve_field_type(
    field: StructField, actual_type: DataType | None
) -> StructField:
    is_fractional_amount = (
        field.name in AMOUNT_COLUMNS
        and isinstance(actual_type, DecimalType)
        and actual_type.scale > 0
    )
    return StructField(field.name, actual_type) if is_fractional_amount else field


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if (
        isinstance(actual, DecimalType)
        and actual.scale == 0
        and expected.simpleString() == "bigint"
    ):
        return True
    if isinstance(actual, TimestampType) and isinstance(expected, TimestampNTZType):
        return True
    return actual in (
        expected,
        NullType(),
    ) or actual.simpleString() in _NARROWER_TYPES.get(expected.simpleString(), ())


def _cast_column(field: StructField, actual_type: DataType) -> Column:
    if isinstance(actual_type, TimestampType) and isinstance(
        field.dataType, TimestampNTZType
    ):
        # A plain cast would return the wall-clock time in the session time zone instead of UTC.
        epoch_seconds = unix_micros(field.name).cast("decimal(19,0)") / 1_000_000
        return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + epoch_seconds.cast(
            "interval second"
        )
    return col(field.name).cast(field.dataType)
