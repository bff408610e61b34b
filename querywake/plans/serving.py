"""Publish the marts to a serving database for tools that cannot read the warehouse files."""

from collections.abc import Collection

from querywake.plans import specs
from querywake.sources.database import Database, replace_table
from querywake.sources.layout import TableSpec
from querywake.sources.warehouse import Warehouse

SERVED_TABLES = (
    specs.DAILY_SUMMARY,
    specs.TOP_QUERIES,
    specs.DEVICE_BREAKDOWN,
    specs.RUN_LOG,
)


def publish_marts(
    warehouse: Warehouse,
    database: Database,
    tables: Collection[TableSpec] = SERVED_TABLES,
) -> None:
    """Overwrite each database table with the warehouse table of the same name.

    Raises ``FileNotFoundError`` before writing if any table is missing, so a wrong path cannot empty the database.
    """
    if missing_tables := [
        spec.name for spec in tables if not warehouse.table(spec).exists()
    ]:
        raise FileNotFoundError(
            f"The warehouse at {warehouse.root} has no {', '.join(missing_tables)}"
        )
    for spec in tables:
        replace_table(database, spec.name, warehouse.table(spec).read())
