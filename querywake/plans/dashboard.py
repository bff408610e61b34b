"""Export the dashboard datasets as CSV files and read them back as the dashboard page does."""

from collections.abc import Callable, Collection
from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.concurrency import run_concurrently
from querywake.operators import dashboard
from querywake.operators.clicks import deduplicate_clicks, mark_deduplicated
from querywake.sources.csv_files import read_csv, write_csv_file
from querywake.sources.filesystem import FileSystem, join_path
from querywake.sources.inputs import Tables
from querywake.sources.scratch import temporary_table

DATASETS: dict[str, Callable[[Tables, datetime], DataFrame]] = {
    "top_queries": lambda log, _: dashboard.top_queries(log.queries, log.click_events),
    "daily": lambda log, as_of: dashboard.daily_search_metrics(log.queries, as_of),
    "position_bias": lambda log, _: dashboard.ctr_by_position(
        log.search_results, log.click_events
    ),
    "dwell": lambda log, _: dashboard.dwell_time_histogram(log.click_events),
    "depth": lambda log, _: dashboard.session_depth_histogram(log.queries),
    "devices": lambda log, _: dashboard.searches_by_device(log.queries, log.users),
    "kpis": lambda log, _: dashboard.headline_kpis(log.queries, log.click_events),
}

# Datasets that require deduplicated clicks. They share a single deduplication pass.
_CLICK_COUNT_DATASETS = {"top_queries", "position_bias", "kpis"}

# Columns with user- or client-supplied values. Always read as strings, even if every value looks numeric.
_FREE_TEXT_COLUMNS = ("query_text_normalized", "query_category", "device_type")


def get_dataset_file_name(dataset: str) -> str:
    return f"data_{dataset}.csv"


def export_dashboard(
    log: Tables,
    folder: str,
    as_of: datetime,
    datasets: Collection[str] = tuple(DATASETS),
) -> None:
    """Write one CSV file per dataset to ``folder``, replacing each file only after the new one is fully written."""
    with ExitStack() as stack:
        if len(_CLICK_COUNT_DATASETS.intersection(datasets)) > 1:
            clicks = deduplicate_clicks(
                log.click_events.select(
                    "click_id", "query_id", "result_id", "dwell_time_ms"
                )
            )
            log = log.replacing(
                click_events=mark_deduplicated(
                    stack.enter_context(temporary_table(clicks))
                )
            )
        dataset_dfs = {name: DATASETS[name](log, as_of) for name in datasets}
        run_concurrently(
            partial(
                write_csv_file,
                dataset_dfs[name],
                join_path(folder, get_dataset_file_name(name)),
            )
            for name in datasets
        )


def read_dataset(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Read an exported dataset with schema inference. Raises ``FileNotFoundError`` if the file is missing."""
    return read_csv(
        spark,
        join_path(folder, get_dataset_file_name(dataset)),
        text_columns=_FREE_TEXT_COLUMNS,
    )


def build_export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exported file, with its header line and record count."""
    fs = FileSystem(spark)

    def build_manifest_entry(dataset: str) -> DataFrame:
        return read_dataset(spark, folder, dataset).agg(
            F.lit(get_dataset_file_name(dataset)).alias("file_name"),
            F.lit(
                fs.first_line(join_path(folder, get_dataset_file_name(dataset)))
            ).alias("header"),
            F.count("*").alias("data_rows"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            partial(build_manifest_entry, dataset) for dataset in DATASETS
        ),
    )
