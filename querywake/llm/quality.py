"""Document quality filtering based on tokenizer fertility: how many tokens a public vocabulary needs to encode a text.

Symbol spam, tables, identifiers and corrupted encodings need more tokens per character than prose, trigger byte
fallback, or use few distinct tokens. Each document is checked against three sets of thresholds:

- fixed, permissive thresholds for its script, which do not depend on other documents;
- fixed lower bounds for its length, if its language or script has been calibrated, also independent of other documents;
- lower outlier fences computed from its peer group: documents with the same language, script and length class. If that
  group is too small, the nearest length class with enough documents is used, then the whole language, then the script.

Fences are computed after removing exact and near duplicates and texts below a lower bound, so that frequent low-quality
text does not skew the distribution.

Text is split into words on ASCII whitespace, and each word is encoded separately. A null text has no words and is
rejected. A null language is treated as a separate language. Every row is evaluated, including rows with null or
duplicate ids, and empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.llm.arrays import RaggedArray, dictionary_encode, run_start_mask
from querywake.llm.residents import resident
from querywake.llm.tasks import Columns, map_batches, checkpoint_and_cleanup
from querywake.llm.vocabularies import ENCODER_SLICE_BYTES, TOKEN_ID_DTYPE, WordEncoder
from querywake.llm.words import assign_window_ids, split_words, window_starts
from querywake.operators.generic.joins import lookup_join


@dataclass(frozen=True)
class ScriptThresholds:
    """Accepted metric ranges for prose in one script. Token entropy is measured per document, in bits."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_token_entropy: float = 3.0


# Tuned for vocabularies of about 32,000 tokens trained mostly on English.
SCRIPT_THRESHOLDS = {
    "latin": ScriptThresholds(1.3, 8.0, 0.2),
    "cyrillic": ScriptThresholds(1.2, 8.0, 0.2),
    "greek": ScriptThresholds(0.7, 8.0, 0.5),
    "hebrew": ScriptThresholds(0.7, 8.0, 0.5),
    "arabic": ScriptThresholds(0.7, 8.0, 0.5),
    "cjk": ScriptThresholds(0.4, 8.0, 0.8),
    "other": ScriptThresholds(0.3, 8.0, 1.0),
}


@dataclass(frozen=True)
class LowerBounds:
    """Minimum metric values for prose, by length class.

    The first value applies below 63 tokens, and each subsequent value to the next doubling in length. The last value
    also applies to all longer documents.
    """

    chars_per_token: Sequence[float] = (0.0,)
    token_entropy: Sequence[float] = (0.0,)


# Keyed by (script, language); None matches every language in the script. Calibrated on the sample corpus with
# piece_bpe_32k: characters per token follow each language's fences on that corpus, and entropy is 0.1 bits below the
# minimum among texts labelled good. There are few samples under 127 tokens, so their bounds are more permissive.
LOWER_BOUNDS = {
    ("latin", None): LowerBounds(
        token_entropy=(4.25, 4.75, 5.45, 5.82, 6.07, 6.31, 6.44, 6.52)
    ),
    ("latin", "de"): LowerBounds(chars_per_token=(2.1, 2.2, 2.27, 2.38, 2.41)),
    ("latin", "en"): LowerBounds(chars_per_token=(2.1, 2.2, 2.28, 2.35, 2.42)),
    ("latin", "es"): LowerBounds(chars_per_token=(1.8, 1.9, 2.02, 2.08, 2.1)),
    ("latin", "fr"): LowerBounds(chars_per_token=(1.8, 1.9, 1.91, 2.1, 2.15, 2.17)),
}
_MIN_LENGTH_CLASS = 5

# UTF-8 lead bytes of each script's letters. A document is assigned the script with the highest letter count.
_SCRIPT_LEAD_BYTES = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": range(0xCE, 0xD0),
    "cyrillic": range(0xD0, 0xD4),
    "hebrew": [0xD7],
    "arabic": range(0xD8, 0xDC),
    "cjk": range(0xE3, 0xEE),
    "other": [0xD4, 0xD5, 0xD6, 0xE0, 0xE1],
}
_SYMBOLS = b"#*$%&|<>"
_WORD_CHAR_LEAD_BYTES = sorted(
    set(range(0x100)) - set(b" \t\n\v\f\r") - set(range(0x80, 0xC0))
)

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_FERTILITY_COLUMNS = ["chars_per_token", "fallback_share", "token_entropy"]
_OUTLIER_METRICS = ["chars_per_token", "token_entropy"]
_PEER_GROUP_KEY = ["lang", "script", "length_class"]
# Odd multipliers, each defining a different permutation of the shingle hashes.
_MINHASH_SEEDS = {
    "min_hash_1": 0x9E3779B97F4A7C15,
    "min_hash_2": 0xBF58476D1CE4E5B9,
    "min_hash_3": 0x94D049BB133111EB,
}
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality checks.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent of them in repeated
    word trigrams. An outlier fence is the peer group's first quartile minus a margin of ``fence_width`` interquartile
    ranges, or ``min_fence_margin`` times that quartile if larger. A group with fewer than ``min_peers`` documents that
    pass the other rules falls back to a broader group's fences. The ``floors`` apply regardless of the fences.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    script_bands: Mapping[str, ScriptThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    fence_width: float = 3.0
    min_fence_margin: float = 0.08
    min_peers: int = 30
    floors: Mapping[tuple[str, str | None], LowerBounds] = field(
        default_factory=LOWER_BOUNDS.copy
    )


DEFAULT_RULES = QualityRules()


def evaluate_quality(
    docs: DataFrame, vocabulary_file: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Compute quality metrics for each ``text`` and check them against the thresholds for its script and ``lang``.

    ``vocabulary_file`` must be a SentencePiece model with byte fallback.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``;
    ``base_failed``, ``kept`` and the first rejection ``reason``; ``script``; and the token metrics ``n_tokens``,
    ``chars_per_token`` (counting one space per word), ``fallback_share`` and ``token_entropy``, which are 0 for a text
    with no words.
    """
    columns = [
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "reason",
        "script",
        "n_tokens",
        *_FERTILITY_COLUMNS,
    ]
    return _apply_quality_rules(docs, vocabulary_file, rules).select("doc_id", *columns)


def filter_by_quality(
    docs: DataFrame, vocabulary_file: str, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, preserving all columns."""
    rejected_df = (
        _apply_quality_rules(docs, vocabulary_file, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "version")
        .distinct()
    )
    keyed_df = docs.select("doc_id", _version_hash(), F.struct("*").alias("row"))
    return lookup_join(
        keyed_df, rejected_df, ["doc_id", "version"], "left_anti"
    ).select("row.*")


def _apply_quality_rules(
    docs: DataFrame, vocabulary_file: str, rules: QualityRules
) -> DataFrame:
    metric_fields = [
        f"{name} long" for name in [*_COUNT_COLUMNS, "n_tokens", *_MINHASH_SEEDS]
    ]
    metric_fields += [f"{name} double" for name in _FERTILITY_COLUMNS]
    schema = ", ".join(
        ["doc_id long, version long, lang string, script string", *metric_fields]
    )
    texts_df = docs.select("doc_id", _version_hash(), "lang", "text")
    compute_metrics = partial(_compute_metrics, file=vocabulary_file)
    metrics_df = checkpoint_and_cleanup(
        map_batches(texts_df, compute_metrics, schema, ENCODER_SLICE_BYTES)
    )

    def get_script_threshold(name: str) -> Column:
        pairs = (
            (script, float(getattr(thresholds, name)))
            for script, thresholds in rules.script_bands.items()
        )
        return F.try_element_at(
            F.create_map(*(F.lit(value) for pair in pairs for value in pair)), "script"
        )

    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    rejection_reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(
            F.col("fallback_share") > get_script_threshold("max_fallback_share"),
            "byte_fallback",
        )
        .when(
            F.col("chars_per_token") < get_script_threshold("min_chars_per_token"),
            "few_chars_per_token",
        )
        .when(
            F.col("chars_per_token") > get_script_threshold("max_chars_per_token"),
            "many_chars_per_token",
        )
        .when(
            F.col("token_entropy") < get_script_threshold("min_token_entropy"),
            "low_token_entropy",
        )
    )
    checked_df = metrics_df.withColumns(
        {"base_failed": is_too_short | is_repetitive, "reason": rejection_reason}
    )
    checked_df = checked_df.withColumn(
        "length_class", F.floor(F.log2(F.col("n_tokens") + 1))
    )
    checked_df = checked_df.withColumn(
        "reason", F.coalesce("reason", *_check_lower_bounds(rules))
    )
    fences_df = checkpoint_and_cleanup(
        _compute_outlier_fences(
            _deduplicate_by_minhash(checked_df.filter(F.col("reason").isNull())), rules
        )
    )
    outlier_reasons = [
        _check_lower_limit(name, F.col(f"{name}_fence")) for name in _OUTLIER_METRICS
    ]
    evaluated_df = lookup_join(
        checked_df, fences_df, _PEER_GROUP_KEY, "left"
    ).withColumn("reason", F.coalesce("reason", *outlier_reasons))
    return evaluated_df.withColumn("kept", F.col("reason").isNull())


def _check_lower_limit(metric: str, limit: Column) -> Column:
    return F.when(F.col(metric) < limit, f"{metric}_below_language")


def _check_lower_bounds(rules: QualityRules) -> list[Column]:
    def get_lower_bound(
        script: str, lang: str | None, values: Sequence[float]
    ) -> Column:
        applies = (F.col("script") == script) & (
            F.lit(True) if lang is None else F.col("lang") == lang
        )
        index = F.least(
            F.greatest(F.col("length_class") - _MIN_LENGTH_CLASS, F.lit(0)),
            F.lit(len(values) - 1),
        )
        return F.when(
            applies, F.get(F.lit([float(value) for value in values]), index.cast("int"))
        )

    return [
        _check_lower_limit(name, get_lower_bound(*key, getattr(bounds, name)))
        for name in _OUTLIER_METRICS
        for key, bounds in rules.floors.items()
    ]


def _deduplicate_by_minhash(peers_df: DataFrame) -> DataFrame:
    """Deduplicate texts of similar length that share a MinHash, keeping the one with the smallest ``version``.

    Exact duplicates share every MinHash. The probability that one MinHash misses a near duplicate is only the fraction
    of its shingles that were edited.
    """
    length_bucket = F.floor(16 * F.log2(F.col("n_tokens") + 1))
    record = F.struct("version", "n_tokens", *_OUTLIER_METRICS, *_MINHASH_SEEDS)
    for minhash_column in _MINHASH_SEEDS:
        grouped = peers_df.groupBy(
            *_PEER_GROUP_KEY, length_bucket, F.coalesce(minhash_column, "version")
        )
        peers_df = grouped.agg(F.min(record).alias("first")).select(
            *_PEER_GROUP_KEY, "first.*"
        )
    return peers_df


def _compute_outlier_fences(peers_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute fences for each language, script and length class, using the closest group with enough documents.

    The script-level group is the final fallback, regardless of its size.
    """
    quartiles_df = checkpoint_and_cleanup(_compute_quartiles(peers_df))
    peer_groups_df = quartiles_df.filter(
        ~F.col("all_langs") & ~F.col("all_lengths")
    ).select(*_PEER_GROUP_KEY)
    is_eligible = (F.col("peers") >= rules.min_peers) | (
        F.col("all_langs") & F.col("all_lengths")
    )
    eligible_df = quartiles_df.filter(is_eligible).drop("length_class")

    def join_candidate_groups(source_df: DataFrame, join_keys: list[str]) -> DataFrame:
        group_stats = F.struct(
            "all_langs", "all_lengths", "usual_class", *_OUTLIER_METRICS
        )
        stats_by_key_df = source_df.groupBy(*join_keys).agg(
            F.collect_list(group_stats).alias("groups")
        )
        return lookup_join(peer_groups_df, stats_by_key_df, join_keys).select(
            *_PEER_GROUP_KEY, F.inline("groups")
        )

    # Halving a text's length lowers its entropy by up to one bit and doubles the variance of its characters per token.
    length_halvings = F.greatest(F.col("usual_class") - F.col("length_class"), F.lit(0))

    def compute_margin(quartiles: Column) -> Column:
        return F.greatest(
            rules.fence_width * (quartiles[1] - quartiles[0]),
            rules.min_fence_margin * quartiles[0],
        )

    chars_quartiles = F.col("chars_per_token")
    entropy_quartiles = F.col("token_entropy")
    # Characters per token vary too much between languages for a cross-language fence to be meaningful.
    chars_fence = F.when(
        ~F.col("all_langs"),
        chars_quartiles[0]
        - compute_margin(chars_quartiles) * F.pow(F.lit(2), length_halvings / 2),
    )
    candidate = F.struct(
        "all_langs",
        "all_lengths",
        F.abs(F.col("usual_class") - F.col("length_class")).alias("distance"),
        "usual_class",
        chars_fence.alias("chars_per_token_fence"),
        (
            entropy_quartiles[0] - compute_margin(entropy_quartiles) - length_halvings
        ).alias("token_entropy_fence"),
    )
    same_language_df = join_candidate_groups(
        eligible_df.filter(~F.col("all_langs")), ["lang", "script"]
    )
    candidates_df = same_language_df.unionByName(
        join_candidate_groups(eligible_df.filter("all_langs"), ["script"])
    )
    closest_df = candidates_df.groupBy(*_PEER_GROUP_KEY).agg(
        F.min(candidate).alias("closest")
    )
    return closest_df.select(
        *_PEER_GROUP_KEY, *(f"closest.{name}_fence" for name in _OUTLIER_METRICS)
    )


def _compute_quartiles(peers_df: DataFrame) -> DataFrame:
    """Compute exact quartiles of values rounded to three decimals, so the aggregation state is a bounded histogram."""
    metrics_df = peers_df.select(
        *_PEER_GROUP_KEY, *_OUTLIER_METRICS, F.col("length_class").alias("own_class")
    )
    grouped = metrics_df.groupingSets(
        [_PEER_GROUP_KEY, ["lang", "script"], ["script", "length_class"], ["script"]],
        *_PEER_GROUP_KEY,
    )
    return grouped.agg(
        (F.grouping("lang") == 1).alias("all_langs"),
        (F.grouping("length_class") == 1).alias("all_lengths"),
        F.count("*").alias("peers"),
        F.median("own_class").alias("usual_class"),
        *(
            F.percentile(F.round(name, 3), [0.25, 0.75]).alias(name)
            for name in _OUTLIER_METRICS
        ),
    )


def _version_hash() -> Column:
    return F.xxhash64(F.isnull("lang"), "lang", "text").alias("version")


def _compute_metrics(rows: pa.RecordBatch, file: str) -> Columns:
    texts = RaggedArray.from_binary(rows["text"])
    words, distinct_words = split_words(rows["text"])
    byte_counts = np.array([np.bincount(text, minlength=256) for text in texts])
    letter_counts = [
        byte_counts[:, lead_bytes].sum(axis=1)
        for lead_bytes in _SCRIPT_LEAD_BYTES.values()
    ]
    word_chars = byte_counts[:, _WORD_CHAR_LEAD_BYTES].sum(axis=1)

    encoder, is_fallback = _load_vocabulary(file)
    tokens = encoder.encode(words, distinct_words)
    inverse_token_count = 1 / np.maximum(tokens.lengths, 1)
    return {name: rows[name] for name in ("doc_id", "version", "lang")} | {
        "script": pa.array(list(_SCRIPT_LEAD_BYTES)).take(
            np.argmax(letter_counts, axis=0)
        ),
        "n_words": words.lengths,
        "word_chars": word_chars,
        "n_symbols": byte_counts[:, list(_SYMBOLS)].sum(axis=1),
        "n_dup_lines": [_count_duplicate_lines(text.tobytes()) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        "n_tokens": tokens.lengths,
        "chars_per_token": (word_chars + words.lengths) * inverse_token_count,
        "fallback_share": tokens.keep(is_fallback[tokens.values]).lengths
        * inverse_token_count,
        "token_entropy": [_token_entropy(token_ids) for token_ids in tokens],
        **_compute_minhashes(tokens),
    }


def _compute_minhashes(tokens: RaggedArray) -> Columns:
    """Compute one MinHash per seed over each text's 16-token shingles. Texts with fewer tokens get null."""
    hashes = tokens.values.astype(np.uint64)
    for half_width in (1, 2, 4, 8):
        mixed = hashes[:-half_width] * _HASH_MULTIPLIER
        hashes = (mixed ^ mixed >> np.uint64(32)) + hashes[half_width:]
    shingle_starts = window_starts(tokens, 16)
    hashes, has_shingles = hashes[shingle_starts.values], shingle_starts.lengths > 0
    row_offsets = shingle_starts.bounds[:-1][has_shingles]

    def compute_minhash(multiplier: int) -> pa.Array:
        minhashes = np.zeros(len(has_shingles), np.int64)
        minhashes[has_shingles] = np.minimum.reduceat(
            (hashes * np.uint64(multiplier)).view(np.int64), row_offsets
        )
        return pa.array(minhashes, mask=~has_shingles)

    return {
        name: compute_minhash(multiplier) for name, multiplier in _MINHASH_SEEDS.items()
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray, ngram_size: int = 3) -> np.ndarray:
    ngrams = assign_window_ids(words, ngram_size)
    codes, _ = dictionary_encode(ngrams.owners << 32 | ngrams.values)
    repeated_starts = window_starts(words, ngram_size).values[
        np.bincount(codes)[codes] > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(ngram_size):
        is_repeated[repeated_starts + offset] = True
    return words.keep(is_repeated).lengths


def _token_entropy(token_ids: np.ndarray) -> float:
    if not len(token_ids):
        return 0.0
    counts = np.diff(
        np.flatnonzero(run_start_mask(np.sort(token_ids))), append=len(token_ids)
    )
    return float((counts * np.log2(len(token_ids) / counts)).sum() / len(token_ids))


@resident
def _load_vocabulary(file: str) -> tuple[WordEncoder, np.ndarray]:
    """Return a word encoder and a boolean mask, indexed by token id, that marks the byte-fallback tokens."""
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    encoder = WordEncoder(
        lambda words: RaggedArray.from_rows(
            model.encode(words, num_threads=1), TOKEN_ID_DTYPE
        )
    )
    return encoder, np.array(
        [model.is_byte(token_id) for token_id in range(len(model))]
    )
