"""Batch and streaming readers for the input tables.

``data_dir`` is either a directory of ``<name>.parquet`` files or (partitioned) directories, or
``catalog:<database>`` followed by a ``,<name>=<table>`` override for each table with a different
name or database. Catalog columns are cast to the declared types, so ``log_dt`` may be a string.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampType

from listinglens.periods import ALL_DAYS, DayRange
from listinglens.sources import filesystem
from listinglens.sources.schemas import (
    LOG_SCHEMA,
    SCHEMAS,
    SchemaMismatchError,
    check_schema,
)
from listinglens.sources.time_index import prune_files_by_event_date

CATALOG_PREFIX = "catalog:"


def is_catalog(data_dir: str) -> bool:
    return str(data_dir).startswith(CATALOG_PREFIX)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _cast_to_declared_schema(_scan_parquet(spark, data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_log(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Read the request log partitions for ``days``."""
    return read_table(spark, data_dir, "request_log").filter(
        days.contains(F.col("log_dt"))
    )


def read_log_by_event_date(
    spark: SparkSession, data_dir: str, days: DayRange
) -> DataFrame:
    """Read all requests with an *event date* in ``days``, including late-arriving ones.

    Pruning is at file level, so the result may also contain requests from other days.
    """
    log_df = _scan_parquet(spark, data_dir, "request_log")
    if days != ALL_DAYS and _is_file_scan(log_df):
        log_df = prune_files_by_event_date(
            log_df, data_dir, _cast_to_field_type(log_df, LOG_SCHEMA["log_date"]), days
        )
    return _cast_to_declared_schema(log_df, "request_log")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of incoming files."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table := _get_catalog_table_name(data_dir, name):
        return _cast_to_declared_schema(reader.table(table), name)
    path = _get_table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = filesystem.join(data_dir, f"{{{name}.parquet}}")
    return _cast_to_declared_schema(reader.schema(SCHEMAS[name]).parquet(path), name)


def check_stored_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the table's files do not match its declared schema.

    Reading files with an explicit schema silently returns nulls for a missing column. Catalog
    tables are skipped because their columns are checked on read. Empty directories are skipped too.
    """
    if (
        not _get_catalog_table_name(data_dir, name)
        and _scan_parquet(spark, data_dir, name).inputFiles()
    ):
        check_schema(name, spark.read.parquet(_get_table_path(data_dir, name)).schema)


def _scan_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if table := _get_catalog_table_name(data_dir, name):
        return _read_catalog_table(spark, table, name)
    return spark.read.schema(SCHEMAS[name]).parquet(_get_table_path(data_dir, name))


def _read_catalog_table(spark: SparkSession, table: str, name: str) -> DataFrame:
    if not spark.catalog.tableExists(table):
        raise ValueError(f"The catalog has no table {table} to read {name} from")
    df = spark.table(table)
    actual_columns = {column.lower() for column in df.columns}
    if missing := [
        column for column in SCHEMAS[name].names if column not in actual_columns
    ]:
        raise SchemaMismatchError(
            f"{table} lacks these columns of {name}: {', '.join(missing)}"
        )
    return df


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    if df.schema.simpleString() == SCHEMAS[name].simpleString():
        return df
    return df.select(*(_cast_to_field_type(df, field) for field in SCHEMAS[name]))


def _cast_to_field_type(df: DataFrame, field: StructField) -> Column:
    column = F.col(field.name)
    source_type = {source.name.lower(): source.dataType for source in df.schema}.get(
        field.name
    )
    if source_type == field.dataType:
        return column
    if source_type == TimestampType():
        # A plain cast would use the session time zone instead of UTC.
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        column = F.timestamp_add("MICROSECOND", F.unix_micros(column), epoch)
    return column.cast(field.dataType).alias(field.name)


def _is_file_scan(df: DataFrame) -> bool:
    """Check for a plain file scan, as opposed to a view or a format with its own data skipping."""
    try:
        df.select(df.metadataColumn("_metadata").file_modification_time)
    except AnalysisException:
        return False
    return True


def _get_catalog_table_name(data_dir: str, name: str) -> str | None:
    if not is_catalog(data_dir):
        return None
    database, *overrides = data_dir.removeprefix(CATALOG_PREFIX).split(",")
    tables = dict(entry.partition("=")[::2] for entry in overrides)
    if invalid := [
        input_name
        for input_name, table in tables.items()
        if input_name not in SCHEMAS or not table
    ]:
        raise ValueError(
            f"Expected <name>=<table> with a name among {list(SCHEMAS)}: {invalid}"
        )
    return tables.get(name, f"{database}.{name}" if database else name)


def _get_table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")
