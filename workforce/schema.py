"""Declared schemas of the workforce tables and a conforming reader step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DoubleType,
    ShortType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ADDRESS_TYPE = StructType(
    [
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("zip_code", StringType()),
    ]
)

EMPLOYEE_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("salary", FloatType()),
        StructField("is_active", BooleanType()),
        StructField("join_date", DateType()),
        StructField("last_login", TimestampType()),
        StructField("rating", DecimalType(10, 2)),
        StructField("skills", ArrayType(StringType())),
        StructField("metadata", MapType(StringType(), StringType())),
        StructField("address", ADDRESS_TYPE),
        StructField("bonus", FloatType()),
        StructField("projects_completed", IntegerType()),
        StructField("satisfaction_score", FloatType()),
    ]
)

EMPLOYEE_COLUMNS = [f.name for f in EMPLOYEE_SCHEMA.fields]

LOGIN_SCHEMA = StructType(
    [
        StructField("login_id", LongType()),
        StructField("employee_id", LongType()),
        StructField("login_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("success", BooleanType()),
        StructField(
            "device",
            StructType([StructField("os", StringType()), StructField("app_version", StringType())]),
        ),
    ]
)

UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("employee_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("received_at", TimestampType()),
        StructField("op", StringType()),
        StructField("department", StringType()),
        StructField("level", StringType()),
        StructField("salary", FloatType()),
        StructField("is_active", BooleanType()),
        StructField("location", StringType()),
    ]
)

LOCATION_SCHEMA = StructType(
    [
        StructField("location", StringType()),
        StructField("city", StringType()),
        StructField("country", StringType()),
        StructField("time_zone", StringType()),
    ]
)

SCHEMAS = {
    "employees": EMPLOYEE_SCHEMA,
    "logins": LOGIN_SCHEMA,
    "employee_updates": UPDATE_SCHEMA,
    "employees_2023": EMPLOYEE_SCHEMA,
    "employee_updates_2025": UPDATE_SCHEMA,
    "locations": LOCATION_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when a table cannot be conformed to its declared schema."""


def _lossless(source: DataType, target: DataType) -> bool:
    """Whether every value of ``source`` converts to ``target`` without loss."""
    if source == target:
        return True
    integral_rank = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}
    if type(source) in integral_rank and type(target) in integral_rank:
        return integral_rank[type(source)] <= integral_rank[type(target)]
    if type(source) in integral_rank and isinstance(target, DecimalType):
        digits = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}[type(source)]
        return target.precision - target.scale >= digits
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        return (
            source.scale <= target.scale
            and source.precision - source.scale <= target.precision - target.scale
        )
    if isinstance(source, (ByteType, ShortType)) and isinstance(target, FloatType):
        return True
    if isinstance(source, FloatType) and isinstance(target, DoubleType):
        return True
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _lossless(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return _lossless(source.keyType, target.keyType) and _lossless(
            source.valueType, target.valueType
        )
    if isinstance(source, StructType) and isinstance(target, StructType):
        names = {f.name: f.dataType for f in source.fields}
        return all(f.name in names and _lossless(names[f.name], f.dataType) for f in target.fields)
    return False


def _missing_fields(source: DataType, target: DataType, path: str) -> list[str]:
    """Declared nested fields that the source lacks, as dotted paths."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        names = {f.name: f.dataType for f in source.fields}
        return [
            p
            for f in target.fields
            for p in ([f"{path}.{f.name}"] if f.name not in names else _missing_fields(names[f.name], f.dataType, f"{path}.{f.name}"))
        ]
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _missing_fields(source.elementType, target.elementType, path)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return _missing_fields(source.valueType, target.valueType, path)
    return []


def _as_declared(value: Column, source: DataType, target: DataType) -> Column:
    """``value`` with the declared type; struct fields are matched by name at every depth."""
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        names = {f.name: f.dataType for f in source.fields}
        fields = [_as_declared(value.getField(f.name), names[f.name], f.dataType).alias(f.name) for f in target.fields]
        return F.when(value.isNotNull(), F.struct(*fields)).cast(target)
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(value, lambda e: _as_declared(e, source.elementType, target.elementType)).cast(target)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return F.transform_values(value, lambda _, v: _as_declared(v, source.valueType, target.valueType)).cast(target)
    return value.cast(target)


def _atomic(t: DataType) -> bool:
    return not isinstance(t, (ArrayType, MapType, StructType))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the declared columns, in order, with the declared types.

    Extra columns are dropped. A missing column raises ``SchemaMismatch``
    naming it. Widening conversions (int to bigint, float to double, ...) are
    applied directly. Other conversions between plain types are checked on
    the values, in one aggregate: if any non-NULL value does not survive the
    conversion unchanged, ``SchemaMismatch`` names the column. Nested types
    must already convert without loss. The result is a single projection, so
    Catalyst still prunes columns and pushes filters into the scan.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in present]
    missing += [p for f in schema.fields if f.name in present for p in _missing_fields(present[f.name], f.dataType, f.name)]
    if missing:
        raise SchemaMismatch(f"missing column(s): {', '.join(missing)}")
    to_check = []
    bad = []
    for f in schema.fields:
        source = present[f.name]
        if source == f.dataType or _lossless(source, f.dataType):
            continue
        if _atomic(source) and _atomic(f.dataType):
            to_check.append(f)
        else:
            bad.append(f"{f.name} ({source.simpleString()} -> {f.dataType.simpleString()})")
    if bad:
        raise SchemaMismatch(f"column(s) not convertible without loss: {', '.join(bad)}")
    if to_check:
        lost = df.agg(
            *[
                F.count_if(
                    F.col(f.name).isNotNull()
                    & (
                        F.col(f.name).try_cast(f.dataType).isNull()
                        | (F.col(f.name).try_cast(f.dataType).try_cast(present[f.name]) != F.col(f.name))
                    )
                ).alias(f.name)
                for f in to_check
            ]
        ).first()
        lossy = [
            f"{f.name} ({present[f.name].simpleString()} -> {f.dataType.simpleString()}, {lost[f.name]} value(s))"
            for f in to_check
            if lost[f.name]
        ]
        if lossy:
            raise SchemaMismatch(f"column(s) not convertible without loss: {', '.join(lossy)}")
    return df.select(
        [
            _as_declared(F.col(f.name), present[f.name], f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
