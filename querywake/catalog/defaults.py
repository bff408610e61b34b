"""Default arguments for the catalog functions.

Dates are hard-coded rather than read from the system clock so that results are reproducible.
"""

from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from querywake.sources.scratch import create_scratch_folder
from querywake.sources.warehouse import Warehouse

# Reference timestamp for reports, and the nightly run date.
AS_OF = datetime(2025, 3, 1, 12, tzinfo=UTC)
RUN_DATE = AS_OF.date()

# Previous run timestamp for jobs that demonstrate incremental catch-up.
PREVIOUS_RUN_AT = datetime(2025, 2, 26, tzinfo=UTC)

# First date rebuilt by an incremental nightly run.
REBUILD_FROM = date(2025, 2, 26)

# Past run date whose top queries are recomputed to include late-arriving rows.
RERUN_DATE = date(2025, 2, 8)

# Arrival time at which the second feed batch starts.
SECOND_BATCH_AT = datetime(2025, 2, 1, tzinfo=UTC)

# Arrival time at which the input for the second of two nightly runs starts.
SECOND_DELIVERY_AT = datetime(2025, 2, 15, tzinfo=UTC)

# Models train on searches before TRAIN_UNTIL; forecasts start on FORECAST_FROM.
TRAIN_UNTIL = datetime(2025, 2, 15, tzinfo=UTC)
FORECAST_FROM = date(2025, 2, 22)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch directory scoped to the application's lifetime."""
    return output or create_scratch_folder(spark, "output")


def create_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, resolve_output_dir(spark, output))
