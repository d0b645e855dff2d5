"""Registration of a namespace's tables in the Spark SQL catalog."""

from __future__ import annotations

from landloom.functions.literals import text
from landloom.sources import files, tables
from landloom.sources.namespace import Namespace


def register_external_tables(namespace: Namespace, database: str) -> list[str]:
    """Register the namespace's tables as external tables in ``database`` and return their names.

    The database is created if missing. No data is copied, and dropping the tables or database does not delete files.
    """
    spark = namespace.spark
    quoted_db = "`" + database.replace("`", "``") + "`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    existing_tables = [
        table
        for table in vars(tables).values()
        if isinstance(table, tables.Table) and namespace.has(table)
    ]
    for table in existing_tables:
        location = files.qualify_path(spark, namespace.path(table))
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {quoted_db}.{table.name} ({table.schema})
            USING parquet OPTIONS (recursiveFileLookup true) LOCATION {text(location)}"""
        )
        spark.catalog.refreshTable(f"{quoted_db}.{table.name}")
    return [table.name for table in existing_tables]
