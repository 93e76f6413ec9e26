"""Read and write spreadsheet-compatible UTF-8 CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
}


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write one CSV file per partition to a new directory.

    Nulls are written as empty fields, empty strings as ``""``, and nested columns as JSON.
    """
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.endswith(">")
    }
    output_df = df.withColumns(json_columns).withColumnsRenamed(dict(headers or {}))
    output_df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output, matching columns to the schema by position."""
    return _build_csv_reader(spark).schema(schema).csv(path)


def read_csv_as_map(spark: SparkSession, path: str) -> DataFrame:
    """Read :func:`write_csv` output into ``cells``, a map from column header to string value."""
    df = _build_csv_reader(spark).csv(path)
    return df.select(F.map_from_arrays(F.lit(df.columns), F.array("*")).alias("cells"))


def _build_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark also reads "" as null unless nullValue is set to a different string.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )
