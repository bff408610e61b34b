"""Ingest search term data from external services: top terms per market and interest over time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from querywake.operators.cleaning import filter_rejected_rows, filter_valid_rows
from querywake.operators.terms import (
    get_latest_top_terms,
    validate_top_terms,
    term_profiles,
)
from querywake.plans.cleaning import write_with_quarantine
from querywake.plans.specs import MARKET_TERMS, TERM_SCORES
from querywake.sources.downloads import read_interest_downloads
from querywake.sources.warehouse import Warehouse


def ingest_top_terms(
    source_df: DataFrame,
    warehouse: Warehouse,
    column_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the market terms table with the latest source record for each market, term and week.

    Rows without a week or a term are quarantined. Returns the stored table.
    """
    validated_df = validate_top_terms(source_df, column_map)
    write_with_quarantine(
        warehouse,
        MARKET_TERMS,
        get_latest_top_terms(filter_valid_rows(validated_df)),
        filter_rejected_rows(validated_df),
    )
    return warehouse.table(MARKET_TERMS).read()


def ingest_term_scores(
    downloads_path: str, tracked_terms: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Store and return the tracked terms' scores, from the CSV files (one column per term) at ``downloads_path``."""
    table = warehouse.table(TERM_SCORES)
    table.replace(
        term_profiles(
            tracked_terms, read_interest_downloads(warehouse.spark, downloads_path)
        )
    )
    return table.read()
