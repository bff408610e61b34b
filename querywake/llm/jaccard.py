"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe (see ``segments``).

1. **Prefilter.** Count all segment signatures. A document with more unique segments than its maximum allowed set
   difference cannot have a match. This prunes most of a corpus, and the remaining texts are deduplicated.
2. **Index.** Build an inverted index of each segment's subset and its one-deletion neighbourhood.
3. **Allocate.** An exact probe of a segment rules out one difference, and also probing its neighbourhood rules out two.
   A set needs one more probe unit than its maximum difference, and picks the units with the shortest posting lists.
4. **Verify.** Sets that share a posting list are compared on their actual shingles, in tiles of bounded size.

Candidate pairs are never materialized as rows. When building groups, a tile skips pairs that are already connected.
A posting list that exceeds one tile is first compared with a subset of itself, after which only sets outside its main
component are compared with all the others.

Text is split into words on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of
distinct shingles; a text with too few words forms a single shingle. Rows with a null ``doc_id``, a null text or no
words never match. Rows that share an id form one node, with the edges of all their texts. Other columns are ignored,
and empty input produces empty output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querywake.llm import tiles
from querywake.llm.arrays import RaggedArray
from querywake.llm.segments import DELETED, SegmentScheme
from querywake.llm.tasks import (
    Columns,
    RecordBatches,
    map_partitions,
    map_batches,
    checkpoint_and_cleanup,
    text_version,
)
from querywake.llm.words import compute_shingle_hashes
from querywake.operators.generic.graphs import connected_components
from querywake.operators.generic.joins import lookup_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    The threshold is interpreted as an exact decimal with up to four decimal places.
    ``slice_shingles`` is the approximate number of shingles on each side of a tile; it does not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    slice_shingles: int = 250_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.1 <= self.threshold <= 1
            or self.fraction.denominator > 10_000
        ):
            raise ValueError(
                "Shingles need a word, and the threshold must be from 0.1 to 1, with up to four places"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(str(self.threshold))


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the document's connected component, or its own id if it has no matches.
    """
    prefiltered_df = _prefilter_documents(docs, similarity)
    components_df = _find_components(prefiltered_df, similarity).toDF(
        "doc_id", "component"
    )
    component_id = F.coalesce("component", "doc_id").alias("component_id")
    return lookup_join(prefiltered_df, components_df, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each group and preserving all columns.

    If rows share an id, the one whose text sorts first is kept. Rows with a null id are deduplicated by exact text.
    """
    duplicates_df = _find_components(_prefilter_documents(docs, similarity), similarity)
    dedup_key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    keyed_df = docs.select(dedup_key.alias("slot"), F.struct("*").alias("row"))
    retained_df = keyed_df.join(
        duplicates_df,
        (F.col("slot") == F.col("node")) & F.col("row.doc_id").isNotNull(),
        "left_anti",
    )
    row_number = F.row_number().over(
        Window.partitionBy("slot", "row.doc_id").orderBy("row.text", F.to_json("row"))
    )
    return (
        retained_df.withColumn("place", row_number)
        .filter(F.col("place") == 1)
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return matching pairs ``a`` < ``b`` with their ``jaccard`` similarity, except those implied by exact duplicates.

    Each distinct text is represented by its smallest id, and its exact duplicates are paired only with that id. The
    output is quadratic in the size of a near-duplicate group, which :func:`near_duplicate_groups` avoids.
    """
    sets_df, duplicate_edges_df = _deduplicate_texts(
        _prefilter_documents(docs, similarity)
    )
    memberships_df = _build_hub_memberships(sets_df, similarity)
    pairs_df = tiles.find_all_edges(
        memberships_df,
        sets_df,
        similarity.shingle_words,
        similarity.fraction,
        similarity.slice_shingles,
    )
    edges_df = pairs_df.unionByName(
        duplicate_edges_df.withColumn("jaccard", F.lit(1.0))
    ).filter(F.col("a") != F.col("b"))
    pair_key = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges_df.groupBy(*pair_key).agg(F.max("jaccard").alias("jaccard"))


def _find_components(
    prefiltered_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each document connected, directly or transitively, to a smaller id."""
    sets_df, duplicate_edges_df = _deduplicate_texts(prefiltered_df)
    memberships_df = _build_hub_memberships(sets_df, similarity)
    edges_df = tiles.find_spanning_edges(
        memberships_df,
        sets_df,
        similarity.shingle_words,
        similarity.fraction,
        similarity.slice_shingles,
    )
    return connected_components(edges_df.unionByName(duplicate_edges_df))


def _prefilter_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``text``, with ``text`` set to null if the document cannot have a match."""
    scheme = SegmentScheme(similarity.fraction)
    shingle_words = similarity.shingle_words
    texts_df = docs.select(F.col("doc_id").cast("long"), text_version(), "text")
    document_key = ["doc_id", "version"]

    def emit_signatures(batches: RecordBatches) -> Iterator[Columns]:
        for batch in batches:
            for row_indices, shingle_sets, bands in _iter_band_members(
                compute_shingle_hashes(batch["text"], shingle_words), scheme
            ):
                exact, _ = scheme.signatures(shingle_sets, bands)
                source_rows = row_indices[exact.row[exact.filled]]
                yield {name: batch[name].take(source_rows) for name in document_key} | {
                    "signature": exact.value[exact.filled]
                }

    def mask_non_candidates(batch: pa.RecordBatch) -> Columns:
        set_sizes = compute_shingle_hashes(batch["text"], shingle_words).lengths
        even_counts, odd_counts = (
            batch[name].fill_null(0).to_numpy() for name in ("even", "odd")
        )

        def can_match(bands: np.ndarray) -> np.ndarray:
            return np.where(
                bands & 1, odd_counts, even_counts
            ) <= scheme.max_difference(set_sizes, scheme.tops[bands])

        own_band = scheme.own_band(set_sizes)
        is_candidate = (set_sizes > 0) & (
            can_match(own_band) | (scheme.visits(set_sizes) & can_match(own_band + 1))
        )
        candidate_texts = batch["text"].take(
            pa.array(np.arange(len(batch)), mask=~is_candidate)
        )
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": set_sizes,
            "text": candidate_texts,
        }

    in_odd_band = F.col("signature").bitwiseAND(1) == 1
    unique_counts_df = (
        map_partitions(
            texts_df, emit_signatures, "doc_id long, version long, signature long"
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in document_key),
        )
        .filter(F.col("holders") == 1)
        .groupBy(*document_key)
        .agg(
            F.count_if(~in_odd_band).alias("even"), F.count_if(in_odd_band).alias("odd")
        )
    )
    joined_df = lookup_join(texts_df, unique_counts_df, document_key, "left")
    return checkpoint_and_cleanup(
        map_batches(
            joined_df, mask_non_candidates, "doc_id long, n_shingles long, text string"
        )
    )


def _deduplicate_texts(prefiltered_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct candidate texts with a ``set_id``, and edges from each copy to its text's smallest id."""
    candidates_df = prefiltered_df.dropna(subset=["doc_id", "text"]).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    distinct_df = candidates_df.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("text").alias("text")
    )
    sets_df = checkpoint_and_cleanup(
        distinct_df.withColumn("set_id", F.monotonically_increasing_id())
    )
    edges_df = lookup_join(
        candidates_df.select("digest", "doc_id"),
        sets_df.select("digest", F.col("doc_id").alias("b")),
        "digest",
    )
    return sets_df, edges_df.select(F.col("doc_id").alias("a"), "b")


def _build_inverted_index(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the postings of each signature that can yield a candidate pair, with its two posting list lengths."""
    scheme = SegmentScheme(similarity.fraction)
    shingle_words = similarity.shingle_words

    def emit_postings(batches: RecordBatches) -> Iterator[Columns]:
        for batch in batches:
            for row_indices, shingle_sets, bands in _iter_band_members(
                compute_shingle_hashes(batch["text"], shingle_words), scheme
            ):
                # The larger set of a pair does the probing, so sets outside their own band are indexed but never probe.
                set_sizes = shingle_sets.lengths
                slack = (
                    2 * scheme.segment_count(bands)
                    - scheme.max_difference(set_sizes, set_sizes)
                    - 1
                )
                spare_units = pa.array(slack, mask=bands != scheme.own_band(set_sizes))
                for is_deletion, signatures in zip(
                    (False, True), scheme.signatures(shingle_sets, bands), strict=True
                ):
                    yield {
                        "signature": signatures.value,
                        "set_id": batch["set_id"].take(row_indices[signatures.row]),
                        "spare_units": spare_units.take(signatures.row),
                        "deleted": np.full(len(signatures.row), is_deletion),
                        "segment": signatures.segment,
                    }

    schema = (
        "signature long, set_id long, spare_units long, deleted boolean, segment int"
    )
    postings_df = map_partitions(
        sets_df.select("set_id", "text"), emit_postings, schema
    )
    list_lengths_df = (
        postings_df.groupBy("signature")
        .agg(
            F.count_if(~F.col("deleted")).alias("wholes"),
            F.count_if("deleted").alias("deletions"),
        )
        .filter((F.col("wholes") > 0) & (F.col("wholes") + F.col("deletions") > 1))
    )
    return checkpoint_and_cleanup(
        lookup_join(postings_df, list_lengths_df, "signature")
    )


def _select_probe_lists(index_df: DataFrame) -> DataFrame:
    """Select the posting lists that each set probes, skipping its ``spare_units`` most expensive probe units."""
    is_deletion = F.col("deleted")
    exact_count = F.col("wholes")
    deletion_count = F.col("deletions")
    exact_list_id = F.when(~is_deletion & (exact_count > 1), F.col("signature"))
    near_list_id = F.when(is_deletion, F.col("signature")).when(
        deletion_count > 0, F.col("signature").bitwiseOR(DELETED)
    )
    segment_costs_df = (
        index_df.dropna(subset="spare_units")
        .repartition("set_id")
        .groupBy("set_id", "spare_units", "segment")
        .agg(
            F.sum(F.when(is_deletion, 0).otherwise(exact_count - 1)).alias(
                "exact_cost"
            ),
            F.sum(F.when(is_deletion, exact_count).otherwise(deletion_count)).alias(
                "near_cost"
            ),
            F.collect_list(exact_list_id).alias("exact_lists"),
            F.collect_list(near_list_id).alias("near_lists"),
        )
    )
    # A segment's neighbourhood probe is only useful together with its exact probe, so it must never rank as cheaper.
    exact_unit = [F.lit(1), "exact_cost", "exact_lists"]
    near_unit = [F.lit(2), F.greatest("exact_cost", "near_cost"), "near_lists"]
    probe_units = F.stack(F.lit(2), *exact_unit, *near_unit).alias(
        "unit", "cost", "lists"
    )
    cost_desc_window = Window.partitionBy("set_id").orderBy(
        F.desc("cost"), F.desc("unit"), "segment"
    )
    return (
        segment_costs_df.select("set_id", "spare_units", "segment", probe_units)
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter(F.col("place") > F.col("spare_units"))
        .select("set_id", F.explode("lists").alias("list_id"))
    )


def _build_hub_memberships(
    sets_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each ``hub`` and ``set_id``, collect the posting lists that the set ``probed`` and those it is ``posted`` in.

    A list's hub is the smallest ``set_id`` that probes it. Near duplicates share many lists but few hubs, so grouping
    by hub co-locates them in the shuffle.
    """
    index_df = _build_inverted_index(sets_df, similarity)
    probes_df = checkpoint_and_cleanup(_select_probe_lists(index_df))
    hubs_df = probes_df.groupBy("list_id").agg(F.min("set_id").alias("hub"))
    list_id = (
        F.col("signature")
        .bitwiseOR(F.when(F.col("deleted"), DELETED).otherwise(0))
        .alias("list_id")
    )
    postings_df = index_df.select("set_id", list_id, F.lit(False).alias("probing"))
    return (
        lookup_join(
            postings_df.unionByName(probes_df.withColumn("probing", F.lit(True))),
            hubs_df,
            "list_id",
        )
        .groupBy("hub", "set_id")
        .agg(
            F.collect_list(F.when(F.col("probing"), F.col("list_id"))).alias("probed"),
            F.collect_list(F.when(~F.col("probing"), F.col("list_id"))).alias("posted"),
        )
    )


def _iter_band_members(
    shingle_sets: RaggedArray, scheme: SegmentScheme
) -> Iterator[tuple[np.ndarray, RaggedArray, np.ndarray]]:
    """Yield row indices, sets and bands for non-empty sets in their own band, then for those also in the next band."""
    set_sizes = shingle_sets.lengths
    for band_offset, in_band in enumerate((set_sizes > 0, scheme.visits(set_sizes))):
        row_indices = np.flatnonzero(in_band)
        yield row_indices, shingle_sets.take(row_indices), scheme.own_band(
            set_sizes[row_indices]
        ) + band_offset
