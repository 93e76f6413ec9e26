"""Publish full-refresh tables to the session catalog."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from listinglens.sources.filesystem import join
from listinglens.sources.stored import VersionedOutput


@dataclass(frozen=True)
class CatalogDatabase:
    """A catalog database of external tables stored in versioned directories under ``path``."""

    spark: SparkSession
    name: str
    path: str

    def publish(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the table read from the catalog.

        Data is written to a new directory and old files are retained. An unpartitioned table with
        an unchanged schema, such as a report, has its location updated atomically, so it stays
        available to readers.

        Otherwise, a staging table is created and swapped in with two renames. If the second fails,
        the first is rolled back. If the process dies between them, the previous table remains
        intact as ``<table>__old`` and the next run restores it first.

        Managed tables and views are never replaced, since dropping them would destroy them.
        """
        target, staging, backup = (
            self.qualified(table + suffix) for suffix in ("", "__new", "__old")
        )
        catalog, sql = self.spark.catalog, self.spark.sql
        for name in (target, staging, backup):
            if (
                catalog.tableExists(name)
                and catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise ValueError(
                    f"{name} exists and is not an external table; choose another name"
                )
        self._restore(target, backup)
        location = VersionedOutput(self.spark, join(self.path, table)).next_path()
        df.write.partitionBy(*partition_by).parquet(location)

        sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_text(self.path)}")
        for stale_table in (staging, backup):
            sql(f"DROP TABLE IF EXISTS {stale_table}")
        if not partition_by and self._is_flat_table_of(target, df):
            sql(f"ALTER TABLE {target} SET LOCATION {_text(location)}")
            return self.spark.table(target)

        columns_ddl = ", ".join(
            f"`{column}` {data_type}" for column, data_type in df.dtypes
        )
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        sql(
            f"CREATE TABLE {staging} ({columns_ddl}) USING parquet {partition_ddl} LOCATION {_text(location)}"
        )
        if partition_by:
            catalog.recoverPartitions(staging)

        try:
            if catalog.tableExists(target):
                self._rename(target, backup)
            self._rename(staging, target)
        finally:
            self._restore(target, backup)
        sql(f"DROP TABLE IF EXISTS {backup}")
        return self.spark.table(target)

    def qualified(self, table: str) -> str:
        for identifier in (self.name, table):
            if not re.fullmatch(r"\w+", identifier, re.ASCII):
                raise ValueError(
                    f"The name {identifier!r} may only have letters, digits and underscores"
                )
        return f"`{self.name}`.`{table}`"

    def _is_flat_table_of(self, name: str, df: DataFrame) -> bool:
        """Check for an unpartitioned, unbucketed Parquet table with the same schema as ``df``."""
        catalog = self.spark.catalog
        if not catalog.tableExists(name) or self.spark.table(name).dtypes != df.dtypes:
            return False
        if any(
            column.isPartition or column.isBucket
            for column in catalog.listColumns(name)
        ):
            return False
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        return any(row[:2] == ("Provider", "parquet") for row in details)

    def _restore(self, target: str, backup: str) -> None:
        if not self.spark.catalog.tableExists(
            target
        ) and self.spark.catalog.tableExists(backup):
            self._rename(backup, target)

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
