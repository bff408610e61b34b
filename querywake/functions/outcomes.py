"""Definitions of search and click outcomes, shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from querywake.functions.columns import first_match

# A click with a dwell time below this threshold counts as a bounce.
BOUNCE_THRESHOLD_MS = 5_000

# Exclusive upper bounds of the dwell buckets in milliseconds; a final open-ended bucket follows the last bound.
DWELL_BOUNDS_MS = (BOUNCE_THRESHOLD_MS, 30_000, 120_000, 600_000)

# Dwell bucket labels for reports and the dashboard: "no return" first, then each range in order.
REPORT_DWELL_LABELS = (
    "no_return",
    "<5s (bounce)",
    "5–30s",
    "30s–2min",
    "2–10min",
    ">10min (deep read)",
)
DASHBOARD_DWELL_LABELS = (
    "No return",
    "Under 5s",
    "5-30s",
    "30s-2min",
    "2-10min",
    "Over 10min",
)


def has_zero_results() -> Column:
    """Check whether the search returned no results. A null or negative count is an error, not an empty result."""
    return F.col("result_count") == 0


def has_results() -> Column:
    return F.col("result_count") > 0


def dwell_bucket() -> Column:
    """Return the index of a click's dwell bucket. Bucket 0 means the user never returned to the results."""
    dwell_ms = F.col("dwell_time_ms")
    conditions = [dwell_ms.isNull(), *(dwell_ms < bound for bound in DWELL_BOUNDS_MS)]
    return first_match(enumerate(conditions), otherwise=len(conditions))
