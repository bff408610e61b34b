"""Materialized views that remain readable during a refresh."""

from pyspark.sql import DataFrame, SparkSession

from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.layout import TableSpec
from querywake.sources.tables import Table, validate_keys

_SLOTS = ("blue", "green")


class MaterializedView:
    """A precomputed result stored in blue/green slots, with a pointer file that names the active slot.

    A refresh writes to the inactive slot, validates its keys and only then switches the pointer. Readers never
    see a partial or invalid result, and a query that started before the refresh can finish after it.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self._spark = spark
        self._path = path
        self._spec = spec
        self._files = FileSystem(spark)
        self._pointer = join_path(path, "_current")

    def exists(self) -> bool:
        return self._files.exists(self._pointer)

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"The view {self._spec.name} has not been created at {self._path}"
            )
        return self._table(self._files.first_line(self._pointer)).read()

    def create_if_absent(self, df: DataFrame) -> None:
        if not self.exists():
            self.refresh(df)

    def refresh(self, df: DataFrame) -> None:
        """Replace the contents of the view with ``df``."""
        active_slot = self._files.first_line(self._pointer) if self.exists() else None
        inactive_slot = next(slot for slot in _SLOTS if slot != active_slot)
        table = self._table(inactive_slot)
        table.replace(df)
        if self._spec.keys:
            validate_keys(table.read(), self._spec.keys, self._spec.name)
        self._files.write_line(self._pointer, inactive_slot)

    def _table(self, slot: str) -> Table:
        return Table(self._spark, join_path(self._path, slot), self._spec)
