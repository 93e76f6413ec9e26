"""Explicit schemas for the input tables. Schema inference is not used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The data columns of a request, excluding the day and hour partition columns.
RECORD_COLUMNS = ("log_date", "env", "servicetype", "logtype", "request", "resultshops")

SHOP_ATTRIBUTES = (
    "shop_nm",
    "shop_owner_no",
    "rgn1_cd",
    "rgn2_cd",
    "rgn3_cd",
    "ct_cd",
    "use_yn",
    "block_yn",
)


class SchemaMismatchError(ValueError):
    """Raised when a table's stored columns or types do not match its declared schema."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _texts(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, StringType())


LOG_SCHEMA = _build_schema(
    log_dt=DateType(),
    log_hour=IntegerType(),
    log_date=TimestampNTZType(),
    **_texts("env", "servicetype", "logtype", "request"),
    resultshops=ArrayType(StringType()),
)

SCHEMAS = {
    "request_log": LOG_SCHEMA,
    "legacy_log": LOG_SCHEMA,
    "log_feed": _build_schema(
        line_id=LongType(), received_at=TimestampNTZType(), payload=StringType()
    ),
    "shops": _build_schema(**_texts("shop_no", *SHOP_ATTRIBUTES)),
    "shop_updates": _build_schema(
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        **_texts("change_kind", "shop_no", *SHOP_ATTRIBUTES),
    ),
    "codes": _build_schema(
        **_texts(
            "main_cd", "det_cd", "cd_nm", "use_yn", "ref_1", "ref_2", "ref_9", "ref_13"
        )
    ),
    "audit_tickets": _build_schema(
        ticket_id=LongType(),
        opened_at=TimestampNTZType(),
        **_texts("env", "logtype", "start_text", "end_text", "owner_no", "shop_no"),
        **_texts(
            "neighborhood_cd",
            "neighborhood_nm",
            "category_cd",
            "category_nm",
            "full_list",
        ),
    ),
}


def check_schema(table: str, actual: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing any differences from the declared schema."""
    expected_types = {
        field.name: field.dataType.simpleString() for field in SCHEMAS[table]
    }
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    differences = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_types.get(name, 'no such column')}"
        for name in expected_types | actual_types
        if expected_types.get(name) != actual_types.get(name)
    ]
    if differences:
        raise SchemaMismatchError(
            f"{table} does not match its schema: {'; '.join(differences)}"
        )
