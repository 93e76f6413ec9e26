"""Helpers for querying the input tables in DuckDB and comparing job output with the results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa

from listinglens import sql_definitions
from listinglens.sources.schemas import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        file_glob = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_glob)).create_view(table)
    return connection


def fetch_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a query, which may reference the SQL definitions' common CTEs."""
    with connect(data_dir) as connection:
        return connection.sql(sql_definitions.with_common_ctes(query)).fetchall()


def assert_matches_definition(actual: pa.Table, name: str, data_dir: str) -> None:
    """Assert that the schema and rows, including duplicates, match the named SQL definition.

    Row order is ignored. Doubles are compared to eight decimal places.
    """
    with connect(data_dir) as connection:
        connection.execute(
            f"CREATE TABLE expected AS {sql_definitions.definition(name)}"
        )
        connection.register("actual", actual)
        relations = [connection.table("expected"), connection.view("actual")]
        expected_schema, actual_schema = (
            list(zip(rel.columns, map(str, rel.types))) for rel in relations
        )
        assert actual_schema == expected_schema

        # The 0.123 offset keeps exact halves, which are common in ratios of small counts,
        # away from the rounding boundary.
        select_list = ", ".join(
            f'floor("{column}" * 1e8 + 0.123)' if dtype == "DOUBLE" else f'"{column}"'
            for column, dtype in expected_schema
        )
        diff_query = f"SELECT {select_list} FROM {{}} EXCEPT ALL SELECT {select_list} FROM {{}} LIMIT 3"
        missing = connection.sql(diff_query.format("expected", "actual")).fetchall()
        unexpected = connection.sql(diff_query.format("actual", "expected")).fetchall()
    assert not missing and not unexpected, f"missing {missing}, unexpected {unexpected}"
