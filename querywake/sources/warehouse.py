"""The root folder in which jobs store their tables, quarantined rows, models and checkpoints."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from querywake.sources.batch_log import BatchLog, get_batch_folder_name
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.inputs import Tables, read_tables, table_path
from querywake.sources.layout import TableSpec
from querywake.sources.replacement import replace_folder, signed_writer
from querywake.sources.tables import Table
from querywake.sources.views import MaterializedView


@dataclass(frozen=True)
class Warehouse:
    """Tables under one root, named like input tables so that a loaded warehouse can also be used as a source."""

    spark: SparkSession
    root: str

    def table_path(self, name: str) -> str:
        return table_path(self.root, name)

    def progress_path(self, job_name: str) -> str:
        """Return a job's checkpoint path. It is under the warehouse root so that it shares the tables' lifecycle."""
        return join_path(self.root, "progress", job_name)

    def model_path(self, name: str) -> str:
        return join_path(self.root, "models", name)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.table_path(spec.name), spec)

    def batch_log(self, spec: TableSpec) -> BatchLog:
        return BatchLog(self.spark, self.table_path(spec.name), spec)

    def view(self, spec: TableSpec) -> MaterializedView:
        return MaterializedView(
            self.spark, join_path(self.root, "views", spec.name), spec
        )

    def as_source(self) -> Tables:
        """Return the loaded log tables as input for downstream jobs."""
        return read_tables(self.spark, self.root)

    def quarantine(
        self, name: str, rejected_df: DataFrame, batch_id: int | str | None = None
    ) -> None:
        """Quarantine rejected rows for inspection, overwriting those from a previous run or from the same batch."""
        path = self._quarantine_path(name)
        if batch_id is not None:
            path = join_path(path, get_batch_folder_name(batch_id))
        # Rejected rows are usually sparse, so rebalance to avoid writing one small file per task.
        replace_folder(
            self.spark, path, signed_writer(rejected_df.hint("rebalance")).parquet
        )

    def quarantine_part(
        self, name: str, rejected_df: DataFrame, replace_where: Column
    ) -> None:
        """Like :meth:`quarantine`, for a job that only validated rows matching ``replace_where``. Others are kept."""
        if FileSystem(self.spark).names_in(self._quarantine_path(name), "part-*"):
            rejected_df = rejected_df.unionByName(
                self.quarantined(name).filter(~replace_where)
            )
        self.quarantine(name, rejected_df)

    def quarantined(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._quarantine_path(name))

    def _quarantine_path(self, name: str) -> str:
        return table_path(join_path(self.root, "quarantine"), name)
