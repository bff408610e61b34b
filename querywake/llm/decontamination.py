"""Detect benchmark contamination in documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so every match contains at least one piece exactly. A
single Aho-Corasick pass finds all pieces. Each hit is verified with Myers' edit distance (see ``edit_distance``): first
against its group of adjacent pieces, since at least one group must have fewer edits than pieces, and then against the
whole item. There are no false negatives. Short items must match exactly, and on word boundaries in scripts that
separate words with spaces.

Texts and items are case-folded and runs of whitespace are collapsed before comparison. Null texts and null or blank
items never match. Every row is checked, even if its id is null or duplicated; items that share an id count as one.
With an empty benchmark all documents are clean, and empty input produces empty output.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, islice

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querywake.llm.arrays import (
    RaggedArray,
    to_python_list,
    lengths_to_offsets,
    split_by_size,
)
from querywake.llm.edit_distance import (
    WORD_BITS,
    substring_distance,
    batch_substring_distances,
)
from querywake.llm.tasks import (
    Columns,
    RecordBatches,
    map_partitions,
    checkpoint_and_cleanup,
    text_version,
)
from querywake.operators.generic.joins import lookup_join

BenchmarkItems = Sequence[tuple[int | None, str]]

_DOCUMENT_KEY = ["doc_id", "version"]
_MATCH_SCHEMA = "doc_id long, version long, item_id long, distance int"
_PIECES_PER_GROUP = 4
_HIT_BATCH_SIZE = 1 << 14
# The group prefilter compares code points modulo this value. Collisions only add candidates for full verification.
_NUM_CHAR_CLASSES = 128
# Unicode character name prefixes of scripts that do not separate words with spaces.
_UNSPACED_SCRIPTS = (
    *(
        "CJK",
        "IDEOGRAPHIC",
        "HIRAGANA",
        "KATAKANA",
        "HALFWIDTH KATAKANA",
        "BOPOMOFO",
        "YI ",
    ),
    *(
        "THAI",
        "LAO",
        "KHMER",
        "MYANMAR",
        "TIBETAN",
        "TAI ",
        "NEW TAI LUE",
        "JAVANESE",
        "BALINESE",
    ),
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. An item's maximum edit distance is ``error_percent`` percent of its length, rounded down.

    Items shorter than ``min_chars`` must match exactly and on word boundaries, to avoid chance matches inside words.
    The corpus is scanned once per ``block_chars`` characters of items, which limits the broadcast size and does not
    affect the result.
    """

    error_percent: int = 10
    min_chars: int = 20
    block_chars: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 100 or self.min_chars < 1:
            raise ValueError(
                "error_percent must be from 0 to 99, and min_chars positive"
            )


DEFAULT_MATCH_CONFIG = MatchConfig()


def find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair whose ``text`` columns match, with the minimum edit ``distance``."""
    matches_df = _match_documents(docs, benchmark, matching)
    return matches_df.groupBy("doc_id", "item_id").agg(
        F.min("distance").alias("distance")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` matched, ``closest_item`` and its ``distance`` for each row.

    Ties are broken by the lowest item id. ``closest_item`` and ``distance`` are null for clean documents.
    """
    doc_matches = _match_documents(docs, benchmark, matching).groupBy(*_DOCUMENT_KEY)
    doc_matches = doc_matches.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    return lookup_join(
        docs.select("doc_id", text_version()), doc_matches, _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        F.col("closest").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        F.col("closest.item_id").alias("closest_item"),
        "closest.distance",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Return the rows of ``docs`` that match no benchmark item, preserving all columns."""
    keyed_df = docs.select("doc_id", text_version(), F.struct("*").alias("row"))
    contaminated_df = (
        _match_documents(docs, benchmark, matching).select(*_DOCUMENT_KEY).distinct()
    )
    return lookup_join(keyed_df, contaminated_df, _DOCUMENT_KEY, "left_anti").select(
        "row.*"
    )


def normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


class FuzzyMatchIndex:
    """Aho-Corasick index over the pieces of normalized items, for approximate matching."""

    def __init__(self, items: Sequence[str], error_percent: int) -> None:
        self._items = items
        self._budgets = [len(item) * error_percent // 100 for item in items]
        pieces = []
        groups = []
        masks = []
        piece_ids_by_text = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(
            zip(items, self._budgets, strict=True)
        ):
            offsets = np.arange(max_edits + 2) * len(item) // (max_edits + 1)
            for group_pieces in np.array_split(
                np.arange(max_edits + 1), max_edits // _PIECES_PER_GROUP + 1
            ):
                start = offsets[group_pieces[0]]
                pattern = item[start : offsets[group_pieces[-1] + 1]][:WORD_BITS]
                for piece_idx in group_pieces:
                    piece_ids_by_text[
                        item[offsets[piece_idx] : offsets[piece_idx + 1]]
                    ].append(len(pieces))
                    pieces.append((len(groups), offsets[piece_idx] - start))
                groups.append((item_idx, start, len(pattern), len(group_pieces) - 1))
                masks.append(_build_pattern_bitmasks(pattern))

        self._piece_group, self._piece_offset = np.array(pieces).T
        self._group_item, self._group_start, self._group_length, self._group_budget = (
            np.array(groups).T
        )
        self._masks = np.concatenate(masks)
        self._spelled_by = RaggedArray.from_rows(piece_ids_by_text.values(), np.int64)
        self._spelling_length = np.array(
            [len(piece_text) for piece_text in piece_ids_by_text]
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for keyword_id, piece_text in enumerate(piece_ids_by_text):
            self._automaton.add_word(piece_text, keyword_id)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, edit distance) for each match in the normalized ``texts``."""
        joined = "\n".join(texts)
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        char_classes = _to_char_classes(joined)
        candidate_starts = defaultdict(set)
        for pieces, positions in self._piece_hits(joined):
            groups, starts = (
                self._piece_group[pieces],
                positions - self._piece_offset[pieces],
            )
            passed = self._group_fits(char_classes, groups, starts)
            groups = groups[passed]
            rows = np.searchsorted(offsets, positions[passed], side="right") - 1
            item_starts = starts[passed] - self._group_start[groups] - offsets[rows]
            for row_idx, item_idx, start in np.stack(
                [rows, self._group_item[groups], item_starts], axis=1
            ).tolist():
                candidate_starts[row_idx, item_idx].add(start)

        for (row_idx, item_idx), starts in candidate_starts.items():
            pattern, max_edits = self._items[item_idx], self._budgets[item_idx]
            intervals = _merge(
                [
                    (max(start - max_edits, 0), start + len(pattern) + max_edits)
                    for start in starts
                ]
            )
            distance = min(
                substring_distance(pattern, texts[row_idx][start:stop])
                for start, stop in intervals
            )
            if distance <= max_edits:
                yield row_idx, item_idx, distance

    def _piece_hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and start positions of the pieces found in ``text``, in batches of bounded size."""
        hits = chain.from_iterable(self._automaton.iter(text))
        while len(batch := np.fromiter(islice(hits, 2 * _HIT_BATCH_SIZE), np.int64)):
            ends, keyword_ids = batch[0::2], batch[1::2]
            for chunk in split_by_size(
                self._spelled_by.lengths[keyword_ids], _HIT_BATCH_SIZE
            ):
                pieces = self._spelled_by.take(keyword_ids[chunk])
                yield pieces.values, (
                    ends[chunk] + 1 - self._spelling_length[keyword_ids[chunk]]
                )[pieces.owners]

    def _group_fits(
        self, char_classes: np.ndarray, groups: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self._group_length[groups]
        max_edits = self._group_budget[groups]
        mask_offsets = groups * _NUM_CHAR_CLASSES
        steps = range(-max_edits.max(), (lengths + max_edits).max())
        match_masks = (
            self._masks[mask_offsets + char_classes.take(starts + step, mode="clip")]
            for step in steps
        )
        return batch_substring_distances(lengths, match_masks) <= max_edits


class ExactMatchIndex:
    """Aho-Corasick index over normalized items, for exact whole-word matching."""

    def __init__(self, items: Sequence[str]) -> None:
        self._places = defaultdict(list)
        self._automaton = ahocorasick.Automaton()
        for item_idx, item in enumerate(items):
            self._places[item].append(item_idx)
            self._automaton.add_word(item, item)
        self._automaton.make_automaton()

    def search(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield matches in the same format as :meth:`FuzzyMatchIndex.search`; the distance is always 0."""
        for row_idx, text in enumerate(texts):
            seen = set()
            for end, item in self._automaton.iter(text):
                if not (
                    item in seen
                    or _is_inside_word(text, end + 1 - len(item))
                    or _is_inside_word(text, end + 1)
                ):
                    seen.add(item)
                    yield from (
                        (row_idx, item_idx, 0) for item_idx in self._places[item]
                    )


def _match_documents(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", text_version(), F.col("text").cast("binary"))
    matches_df = spark.range(0).selectExpr(
        *(f"id AS {name}" for name in [*_DOCUMENT_KEY, "item_id"]), "0 AS distance"
    )
    for block in _iter_item_blocks(benchmark, matching):
        broadcast_items = spark.sparkContext.broadcast(block)
        search_fn = partial(_search_partition, items=broadcast_items, matching=matching)
        matches_df = matches_df.unionByName(
            checkpoint_and_cleanup(map_partitions(texts_df, search_fn, _MATCH_SCHEMA))
        )
        broadcast_items.unpersist()
    return matches_df


def _iter_item_blocks(
    benchmark: DataFrame, matching: MatchConfig
) -> Iterator[BenchmarkItems]:
    """Yield normalized, non-blank items in blocks of at most ``block_chars`` characters, or of one oversized item.

    Items are collected in hash buckets of about that size, and each block is searched before the next one is built.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items_df = items_df.dropna(subset="text")
    num_buckets = -(
        -(items_df.agg(F.sum(F.length("text"))).first()[0] or 0) // matching.block_chars
    )
    block, num_chars = [], 0
    for bucket in range(num_buckets):
        in_bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_buckets)) == bucket
        for item_id, raw_text in items_df.filter(in_bucket).distinct().collect():
            if not (text := normalize_text(raw_text)):
                continue
            if block and num_chars + len(text) > matching.block_chars:
                yield block
                block, num_chars = [], 0
            block.append((item_id, text))
            num_chars += len(text)
    if block:
        yield block


def _search_partition(
    slices: RecordBatches, items: Broadcast, matching: MatchConfig
) -> Iterator[Columns]:
    indexes = None
    for batch in slices:
        indexes = indexes or list(_build_indexes(items.value, matching))
        texts = [
            normalize_text(text.decode(errors="replace"))
            for text in to_python_list(batch["text"].fill_null(b""))
        ]
        for indexed_items, index in indexes:
            row_indices, item_indices, distances = (
                np.array(list(index.search(texts)), np.int64).reshape(-1, 3).T
            )
            match_columns = {
                "item_id": [indexed_items[i][0] for i in item_indices],
                "distance": distances,
            }
            yield {
                name: batch[name].take(row_indices) for name in _DOCUMENT_KEY
            } | match_columns


def _build_indexes(
    items: BenchmarkItems, matching: MatchConfig
) -> Iterator[tuple[BenchmarkItems, FuzzyMatchIndex | ExactMatchIndex]]:
    if long_items := [item for item in items if len(item[1]) >= matching.min_chars]:
        yield long_items, FuzzyMatchIndex(
            [text for _, text in long_items], matching.error_percent
        )
    if short_items := [item for item in items if len(item[1]) < matching.min_chars]:
        yield short_items, ExactMatchIndex([text for _, text in short_items])


def _is_inside_word(text: str, pos: int) -> bool:
    return (
        0 < pos < len(text)
        and _is_word_char(text[pos - 1])
        and _is_word_char(text[pos])
    )


@lru_cache(maxsize=1 << 14)
def _is_word_char(character: str) -> bool:
    """Return whether ``character`` is a letter, mark or digit in a script that separates words with spaces."""
    name = unicodedata.name(character, "")
    return unicodedata.category(character)[0] in "LMN" and not name.startswith(
        (*_UNSPACED_SCRIPTS, "VARIATION")
    )


def _to_char_classes(text: str) -> np.ndarray:
    return (
        np.frombuffer(text.encode("utf-32-le"), "<u4") & (_NUM_CHAR_CLASSES - 1)
    ).astype(np.uint8)


def _build_pattern_bitmasks(pattern: str) -> np.ndarray:
    """Return one bitmask per character class, marking the positions where that class occurs in ``pattern``."""
    masks = np.zeros(_NUM_CHAR_CLASSES, np.uint64)
    np.bitwise_or.at(
        masks,
        _to_char_classes(pattern),
        np.uint64(1) << np.arange(len(pattern), dtype=np.uint64),
    )
    return masks


def _merge(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(intervals):
        if merged and start <= merged[-1][1]:
            start = merged.pop()[0]
        merged.append((start, stop))
    return merged
