"""Register the location table in the Spark catalog for SQL access."""

from placewright.schemas import LOCATION_SCHEMA
from placewright.sources.stored_table import StoredTable


def register_snapshot(table: StoredTable, table_name: str) -> None:
    """Register the latest full snapshot as an external table with the 45 location columns and the table comment.

    An existing table of the same name is replaced only if it is external, so dropping it deletes no data files.
    """
    spark = table.folder.spark
    manifest = table.open().manifest
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} is in the catalog and is not an external table"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    path = table.version_folder(manifest.copy).uri()
    spark.catalog.createTable(
        table_name, path, "parquet", LOCATION_SCHEMA, description=manifest.comment
    )
