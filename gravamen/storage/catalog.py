"""Register published tables in the session catalog for use by other sessions and tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gravamen.functions.sql import identifier, literal
from gravamen.storage.files import Folder
from gravamen.storage.table import Table


class CatalogSchema:
    """A schema of external tables, each pointing to the current version of a :class:`Table`.

    The catalog doesn't manage the data files, so nothing here deletes them. Entries last as long as
    the catalog: until the application exits by default, or permanently with a metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.name = name
        # Discover partitions from the files, so that a single statement repoints the whole table.
        self._session = spark.newSession()
        self._session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        location_sql = literal(Folder(spark, location).qualified_path())
        self._session.sql(
            f"CREATE SCHEMA IF NOT EXISTS {identifier(name)} LOCATION {location_sql}"
        )

    def qualified(self, name: str) -> str:
        return f"{identifier(self.name)}.{identifier(name)}"

    def point_to(
        self, name: str, table: Table, comment: str, column_comments: Mapping[str, str]
    ) -> None:
        """Point ``name`` to the latest version of ``table``, with table and column comments.

        The update is atomic unless the columns or comments have changed.
        """
        sql = self._session.sql
        catalog = self._session.catalog
        target = self.qualified(name)
        schema = StructType.fromJson(table.version().schema)
        location_sql = literal(Folder(table.spark, table.location()).qualified_path())
        expected_columns = {
            (field.name, field.dataType, column_comments[field.name])
            for field in schema
        }
        if not catalog.tableExists(target):
            self._create(
                target,
                schema,
                table.partition_by,
                location_sql,
                comment,
                column_comments,
            )
        elif catalog.getTable(target).description == comment and expected_columns == {
            (field.name, field.dataType, field.metadata.get("comment"))
            for field in self._session.table(target).schema
        }:
            sql(f"ALTER TABLE {target} SET LOCATION {location_sql}")
        else:
            staging_table = self.qualified(f"{name}_v{table.version().number}")
            self._create(
                staging_table,
                schema,
                table.partition_by,
                location_sql,
                comment,
                column_comments,
            )
            if catalog.getTable(target).tableType == "EXTERNAL":
                sql(f"DROP TABLE {target}")
            sql(f"ALTER TABLE {staging_table} RENAME TO {target}")
        table.spark.catalog.refreshTable(target)

    def _create(
        self,
        target: str,
        schema: StructType,
        partition_by: str | None,
        location_sql: str,
        comment: str,
        column_comments: Mapping[str, str],
    ) -> None:
        column_defs = ", ".join(
            f"{identifier(field.name)} {field.dataType.simpleString()} "
            f"COMMENT {literal(column_comments[field.name])}"
            for field in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
        )
        self._session.sql(
            f"CREATE TABLE {target} ({column_defs}) USING parquet {partition_clause} "
            f"COMMENT {literal(comment)} LOCATION {location_sql}"
        )
