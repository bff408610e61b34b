"""Replay of historical data through a streaming job, to backfill a new job or to test restarts."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from querywake.sources.filesystem import FileSystem
from querywake.sources.warehouse import Warehouse
from querywake.streaming.runner import get_inbox_folder, read_inbox_stream


def split_by_arrival(df: DataFrame, parts: int) -> list[DataFrame]:
    """Split ``df`` into ``parts`` chunks of similar size, in order of ``received_at``."""
    arrival_micros = F.unix_micros("received_at")
    fractions = [i / parts for i in range(parts + 1)]
    (quantiles,) = df.agg(F.percentile_approx(arrival_micros, fractions, 1000)).first()
    boundaries = (quantiles or [0] * len(fractions))[1:-1]
    boundary_filters = [
        F.lit(True),
        *(
            F.col("received_at") >= F.timestamp_micros(F.lit(boundary))
            for boundary in boundaries
        ),
        F.lit(False),
    ]
    return [
        df.filter(reaches_lower & ~reaches_upper)
        for reaches_lower, reaches_upper in pairwise(boundary_filters)
    ]


def replay(
    start_fn: Callable[..., StreamingQuery],
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    parts: int = 3,
) -> None:
    """Write ``tables`` to the warehouse's inboxes in ``parts`` chunks, running the job to completion after each.

    ``start_fn`` is called with one stream per table, followed by the warehouse. The job stops between chunks and
    resumes from its checkpoint, so it can later continue with live files in the same inboxes.
    """
    inboxes = {name: get_inbox_folder(warehouse, name) for name in tables}
    if non_empty_inboxes := [
        folder
        for folder in inboxes.values()
        if FileSystem(warehouse.spark).names_in(folder)
    ]:
        raise FileExistsError(
            f"Replaying into {', '.join(non_empty_inboxes)} again would deliver every row twice"
        )

    chunks_by_table = {name: split_by_arrival(df, parts) for name, df in tables.items()}
    for chunk_index in range(parts):
        for name, folder in inboxes.items():
            chunks_by_table[name][chunk_index].write.mode("append").parquet(folder)
        streams = (
            read_inbox_stream(warehouse.spark, folder, name)
            for name, folder in inboxes.items()
        )
        start_fn(*streams, warehouse).awaitTermination()
