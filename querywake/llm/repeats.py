"""Exact substring deduplication, using a suffix array that is built one bucket at a time.

A suffix array over the whole corpus is several times the corpus size and needs random access to all the text. Instead:

1. Suffixes are bucketed by the anchor of their first ``min_bytes`` (see ``anchors``), so suffixes with the same prefix
   share a bucket. Adjacent suffixes are shuffled together as one *context*: the bytes that their windows cover.
2. Anchors are counted first. Suffixes whose anchor occurs only once cannot repeat, so their bytes are never shuffled.
3. Oversized buckets are split again by longer anchors, and finally by whole windows. Their contexts are deduplicated
   before each shuffle, so frequent passages do not cause skew.
4. Each task sorts its buckets' suffixes one block at a time, breaking ties on long common prefixes by the ranks of a
   difference-cover sample (see ``suffix_sort``), and compares adjacent suffixes. Identical contexts are sorted once.

Hashes are used only for partitioning: repeats are always confirmed by comparing bytes. Each step emits the *unique*
windows, which belong to exactly one document, so results never have to be joined back to the many copies of a passage.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.llm.anchors import compute_anchor_runs
from querywake.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    gather_slices,
    dictionary_encode,
    ragged_arange,
    run_start_mask,
)
from querywake.llm.suffix_sort import find_repeated_starts
from querywake.llm.tasks import (
    Columns,
    RecordBatches,
    map_partitions,
    map_batches,
    checkpoint_and_cleanup,
    text_version,
    align_batches_to_groups,
)
from querywake.operators.generic.joins import lookup_join

_DOCUMENT_KEY = ["doc_id", "version"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "start"]
_WINDOWS_SCHEMA = "doc_id long, version long, start long, stop long"
_CONTEXT_SCHEMA = f"{_WINDOWS_SCHEMA}, anchor long, data binary, copied boolean"


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, max_bucket: int = 1024
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once across all ``text`` values.

    For each row, returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as ``start`` and ``stop`` offsets, and
    the ``kept`` bytes, which may begin or end inside a multi-byte character. All occurrences are removed, including
    overlapping ones and those within the same document. Matches never cross document boundaries. A bucket with more
    than ``max_bucket`` contexts is split; this setting does not affect the result.

    A null text is treated as empty. Every row counts as a document, even if its id is null or duplicated, so duplicate
    rows count as repeats of each other. Other columns are dropped, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        text_version(),
        F.col("text").cast("binary").alias("data"),
    )
    unique_ranges_df = (
        _find_unique_windows(texts_df, min_bytes, max_bucket)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("unique"))
    )
    joined_df = lookup_join(texts_df, unique_ranges_df, _DOCUMENT_KEY, "left").select(
        "doc_id", "data", "unique.start", "unique.stop"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return map_batches(
        joined_df, partial(_remove_repeated_bytes, min_bytes=min_bytes), schema
    )


def _find_unique_windows(
    texts_df: DataFrame, min_bytes: int, max_bucket: int
) -> DataFrame:
    """Return the ranges of start offsets whose ``min_bytes``-byte window occurs exactly once in the corpus."""
    chunks_df = texts_df.withColumns(
        {"start": F.lit(0).cast("long"), "copied": F.lit(False)}
    )
    unique_dfs, bucket_dfs = [], []
    for anchor_bytes in sorted(
        {max(min_bytes * percent // 100, 1) for percent in (16, 80, 100)}
    ):
        extracted_df = checkpoint_and_cleanup(
            _extract_contexts(chunks_df, min_bytes, anchor_bytes)
        )
        unique_dfs.append(
            extracted_df.filter(F.col("anchor").isNull()).select(*_CHUNK_KEY, "stop")
        )
        contexts_df = extracted_df.filter(F.col("anchor").isNotNull()).drop("stop")
        if anchor_bytes == min_bytes:
            # Each bucket now holds copies of a single window, so only deduplication remains.
            bucket_dfs.append(_deduplicate_contexts(contexts_df))
            break
        hot_anchors_df = checkpoint_and_cleanup(
            contexts_df.groupBy("anchor")
            .count()
            .filter(F.col("count") > max_bucket)
            .select("anchor")
        )
        bucket_dfs.append(
            lookup_join(contexts_df, hot_anchors_df, "anchor", "left_anti")
        )
        if hot_anchors_df.isEmpty():
            break
        chunks_df = checkpoint_and_cleanup(
            _deduplicate_contexts(
                lookup_join(contexts_df, hot_anchors_df, "anchor", "left_semi")
            )
        )

    def find_unique_in_partition(batches: RecordBatches) -> Iterator[Columns]:
        blocks = align_batches_to_groups(
            batches, lambda rows: run_start_mask(rows["anchor"].to_numpy())
        )
        return (_find_unique_windows_in_block(block, min_bytes) for block in blocks)

    partitioned_df = (
        reduce(DataFrame.unionByName, bucket_dfs)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return reduce(
        DataFrame.unionByName,
        unique_dfs,
        map_partitions(partitioned_df, find_unique_in_partition, _WINDOWS_SCHEMA),
    )


def _extract_contexts(
    chunks_df: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return the contexts of repeated anchors, and all other windows as ranges with null ``anchor`` and ``data``."""
    chunks_df = chunks_df.select(*_CHUNK_KEY, "data", "copied")

    def emit_anchors(rows: pa.RecordBatch) -> Columns:
        runs = compute_anchor_runs(
            RaggedArray.from_binary(rows["data"]), min_bytes, anchor_bytes
        )
        has_duplicate = rows["copied"].to_numpy(zero_copy_only=False)
        chunk_keys = {name: rows[name].take(runs.row) for name in _CHUNK_KEY}
        return chunk_keys | {
            "anchor": runs.anchor,
            "occurrences": runs.occurrences + has_duplicate[runs.row],
        }

    def emit_contexts(batches: RecordBatches) -> Iterator[Columns]:
        for rows in batches:
            chunks = RaggedArray.from_binary(rows["data"])
            runs = compute_anchor_runs(chunks, min_bytes, anchor_bytes)
            is_unique = np.isin(
                runs.anchor, RaggedArray.from_lists(rows["lone"]).values
            )
            unique_ranges = _merge_window_ranges(
                rows,
                runs.row[is_unique],
                runs.start[is_unique],
                runs.windows[is_unique],
            )
            yield unique_ranges | dict.fromkeys(
                ["anchor", "data", "copied"], pa.nulls(len(unique_ranges["start"]))
            )

            for run_indices in np.array_split(
                np.flatnonzero(~is_unique), 1 + (len(is_unique) >> 14)
            ):
                row_indices = runs.row[run_indices]
                starts = runs.start[run_indices]
                window_counts = runs.windows[run_indices]
                contexts = gather_slices(
                    chunks.values,
                    chunks.bounds[row_indices] + starts,
                    window_counts + min_bytes - 1,
                ).to_binary()
                distinct_contexts, first_rows, has_duplicate = (
                    _deduplicate_contexts_locally(
                        contexts, rows["copied"].take(row_indices)
                    )
                )
                locations = _to_document_offsets(
                    rows,
                    row_indices[first_rows],
                    starts[first_rows],
                    (starts + window_counts)[first_rows],
                )
                yield locations | {
                    "anchor": runs.anchor[run_indices][first_rows],
                    "data": distinct_contexts,
                    "copied": has_duplicate,
                }

    unique_anchors_df = (
        map_batches(
            chunks_df,
            emit_anchors,
            "doc_id long, version long, start long, anchor long, occurrences int",
        )
        .groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            *(F.min(name).alias(name) for name in _CHUNK_KEY),
        )
        .filter(F.col("occurrences") == 1)
        .groupBy(*_CHUNK_KEY)
        .agg(F.collect_list("anchor").alias("lone"))
    )
    return map_partitions(
        lookup_join(chunks_df, unique_anchors_df, _CHUNK_KEY, "left"),
        emit_contexts,
        _CONTEXT_SCHEMA,
    )


def _deduplicate_contexts(contexts_df: DataFrame) -> DataFrame:
    """Return one row per distinct context. Its location matters only if ``copied`` is false, when it is unambiguous."""
    has_duplicate = (F.count("*") > 1) | F.bool_or("copied")
    return contexts_df.groupBy("anchor", "data").agg(
        has_duplicate.alias("copied"), *(F.min(name).alias(name) for name in _CHUNK_KEY)
    )


def _deduplicate_contexts_locally(
    contexts: pa.Array, has_duplicate: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deduplicate contexts within a task, like :func:`_deduplicate_contexts`.

    Returns the distinct contexts, the index of each one's first row, and whether each has a duplicate.
    """
    codes, distinct_contexts = dictionary_encode(contexts)
    first_rows = np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))
    return (
        distinct_contexts,
        first_rows,
        np.bincount(codes, 1 + has_duplicate.to_numpy(zero_copy_only=False)) > 1,
    )


def _find_unique_windows_in_block(rows: pa.RecordBatch, min_bytes: int) -> Columns:
    """Return the unique window ranges in a batch of complete buckets."""
    distinct_contexts, first_rows, has_duplicate = _deduplicate_contexts_locally(
        rows["data"], rows["copied"]
    )
    occurs_once = ~has_duplicate
    # Skip buckets in which every context has a duplicate, since they cannot contain a unique window.
    bucket_ids = np.cumsum(run_start_mask(rows["anchor"].to_numpy()))[first_rows]
    candidates = np.flatnonzero(np.bincount(bucket_ids, occurs_once)[bucket_ids])

    contexts = RaggedArray.from_binary(distinct_contexts.take(candidates))
    starts = ragged_arange(contexts.bounds[:-1], contexts.lengths - min_bytes + 1)
    unique_starts = starts.keep(
        ~find_repeated_starts(contexts.values, starts.values, min_bytes)
        & occurs_once[candidates][starts.owners]
    )
    context_indices = unique_starts.owners
    return _merge_window_ranges(
        rows,
        first_rows[candidates][context_indices],
        unique_starts.values - contexts.bounds[context_indices],
        1,
    )


def _merge_window_ranges(
    rows: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray | int,
) -> dict:
    """Merge adjacent window ranges, given in ascending order, and return them as document offsets."""
    stops = starts + window_counts
    is_range_start = run_start_mask(row_indices) | (starts != np.roll(stops, 1))
    return _to_document_offsets(
        rows,
        row_indices[is_range_start],
        starts[is_range_start],
        stops[np.roll(is_range_start, -1)],
    )


def _to_document_offsets(
    rows: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert chunk-relative offsets to document-relative offsets."""
    chunk_offsets = rows["start"].to_numpy()[row_indices]
    return {name: rows[name].take(row_indices) for name in _DOCUMENT_KEY} | {
        "start": chunk_offsets + starts,
        "stop": chunk_offsets + stops,
    }


def _remove_repeated_bytes(rows: pa.RecordBatch, min_bytes: int) -> Columns:
    """Remove the bytes covered by any window that starts outside the document's unique ranges."""
    texts, unique_starts, unique_stops = RaggedArray.from_binary(rows["data"]), *map(
        RaggedArray.from_lists, (rows["start"], rows["stop"])
    )
    gap_starts = np.insert(unique_stops.values, unique_stops.bounds[:-1], 0)
    gap_stops = np.insert(
        unique_starts.values, unique_starts.bounds[1:], texts.lengths - min_bytes + 1
    )
    is_nonempty = gap_starts < gap_stops
    row_indices = np.repeat(np.arange(len(texts)), unique_starts.lengths + 1)[
        is_nonempty
    ]
    span_starts = gap_starts[is_nonempty]
    span_stops = gap_stops[is_nonempty] + min_bytes - 1

    is_span_start = run_start_mask(row_indices) | (span_starts > np.roll(span_stops, 1))
    row_indices = row_indices[is_span_start]
    span_starts = span_starts[is_span_start]
    span_stops = span_stops[np.roll(is_span_start, -1)]
    span_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    kept_starts = np.insert(
        texts.bounds[row_indices] + span_stops, span_offsets[:-1], texts.bounds[:-1]
    )
    kept_stops = np.insert(
        texts.bounds[row_indices] + span_starts, span_offsets[1:], texts.bounds[1:]
    )
    kept_slices = gather_slices(texts.values, kept_starts, kept_stops - kept_starts)
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": texts.lengths,
        "removed": pa.ListArray.from_arrays(
            span_offsets,
            pa.StructArray.from_arrays([span_starts, span_stops], ["start", "stop"]),
        ),
        "kept": RaggedArray(
            kept_slices.values,
            kept_slices.bounds[span_offsets + np.arange(len(span_offsets))],
        ).to_binary(),
    }
