"""URL filtering: allow or block pages using explicit rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. The host runs from the first
``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path from there to the next ``?`` or
``#``. Both are empty if the URL is null or has no ``://``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querywake.llm.arrays import (
    to_python_list,
    lengths_to_offsets,
    mix64,
    ragged_arange,
)
from querywake.llm.tasks import Columns, map_batches

ALLOW, BLOCK = "allow", "block"

# The number of weights is fixed regardless of training set size, so the model is safe to broadcast.
NUM_FEATURES = 1 << 18
# Longer URLs are scored in full, but are not used for training.
MAX_EXAMPLE_CHARS = 512

_NGRAM_LENGTHS = (3, 4, 5)
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def block_probability(
        self, hosts: Sequence[str], paths: Sequence[str]
    ) -> np.ndarray:
        return _FeatureMatrix(hosts, paths).predict(self.weights, self.bias)


def train_url_model(
    labelled_df: DataFrame,
    max_examples: int = 10_000,
    l2_penalty: float = 1e-5,
    num_steps: int = 200,
) -> UrlModel:
    """Fit the classifier on the ``url`` and boolean ``blocked`` columns, with balanced class weights.

    At most ``max_examples`` distinct rows are used, half from each class, sampled by hash. Rows with nulls are
    dropped. If either class has no examples, the returned model allows every URL.
    """
    valid_df = labelled_df.select("url", F.col("blocked").cast("boolean")).filter(
        F.length("url") <= MAX_EXAMPLE_CHARS
    )
    allowed, blocked = (
        valid_df.filter(F.col("blocked") == label)
        .distinct()
        .orderBy(F.xxhash64("url"), "url")
        .limit(max_examples // 2)
        .select(*extract_host_and_path("url"))
        .collect()
        for label in (False, True)
    )
    if not allowed or not blocked:
        return UrlModel(np.zeros(NUM_FEATURES, np.float32), -np.inf)

    features = _FeatureMatrix(*zip(*allowed, *blocked, strict=True))
    class_counts = [len(allowed), len(blocked)]
    labels = np.repeat([0, 1], class_counts)
    sample_weights = np.repeat(0.5 / np.array(class_counts), class_counts)
    # Gradient descent with Nesterov momentum. The last parameter is the bias.
    params = prev_params = np.zeros(NUM_FEATURES + 1)
    for step in range(num_steps):
        lookahead = params + step / (step + 3) * (params - prev_params)
        errors = (
            features.predict(lookahead[:-1], lookahead[-1]) - labels
        ) * sample_weights
        gradient = np.append(
            features.spread(errors) + l2_penalty * lookahead[:-1], errors.sum()
        )
        params, prev_params = lookahead - gradient, params
    return UrlModel(params[:-1].astype(np.float32), float(params[-1]))


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, and blocking rules win ties. If no rule matches, ``rule`` is null and
    the page is blocked if its probability exceeds ``threshold``. Rows are classified independently, without a shuffle,
    so null and duplicate ids are preserved. Other columns are dropped.
    """
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        probability = broadcast_model.value.block_probability(
            to_python_list(batch["host"]), to_python_list(batch["path"])
        )
        return {name: batch[name] for name in batch.schema.names} | {
            "block_probability": probability
        }

    parsed_df = pages_df.select("page_id", *extract_host_and_path("url"))
    scored_df = map_batches(
        parsed_df,
        score_batch,
        "page_id long, host string, path string, block_probability double",
        1 << 18,
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("fit", _longest_matching_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        "block_probability",
    )


def extract_host_and_path(url_col: str) -> list[Column]:
    """Return the ``host`` and ``path`` columns parsed from ``url_col``."""
    host, path = (
        F.regexp_extract(
            F.coalesce(F.make_valid_utf8(url_col), F.lit("")), _URL_PATTERN, n
        )
        for n in (1, 2)
    )
    return [
        F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
        path.alias("path"),
    ]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, rule_exprs = F.col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        rule_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


class _FeatureMatrix:
    """Sparse matrix of URL n-gram features, normalized so that host and path have equal weight at any length."""

    def __init__(self, hosts: Sequence[str], paths: Sequence[str]) -> None:
        self._count = len(hosts)
        field_features = [
            _hash_ngrams(texts, field_index)
            for field_index, texts in enumerate((hosts, paths))
        ]
        self._rows, self._columns, self._values = map(
            np.concatenate, zip(*field_features, strict=True)
        )

    def predict(self, weights: np.ndarray, bias: float) -> np.ndarray:
        margins = (
            np.bincount(self._rows, weights[self._columns] * self._values, self._count)
            + bias
        )
        return (1 + np.tanh(margins / 2)) / 2

    def spread(self, errors: np.ndarray) -> np.ndarray:
        """Return ``X.T @ errors``: for each feature, the sum of the row errors weighted by that feature's values."""
        return np.bincount(
            self._columns, errors[self._rows] * self._values, NUM_FEATURES
        )


def _hash_ngrams(
    texts: Sequence[str], field_index: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    padded_texts = [f"^{text}$" for text in texts]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    lengths = np.array([len(text) for text in padded_texts], np.int64)
    hashes = mix64(code_points + np.uint64(field_index << 32))
    rows = []
    columns = []
    for ngram_length in range(2, max(_NGRAM_LENGTHS) + 1):
        hashes = mix64(hashes[:-1] + code_points[ngram_length - 1 :])
        if ngram_length in _NGRAM_LENGTHS:
            starts = ragged_arange(
                lengths_to_offsets(lengths)[:-1],
                np.maximum(lengths - ngram_length + 1, 0),
            )
            rows.append(starts.owners)
            columns.append(
                (hashes[starts.values] % np.uint64(NUM_FEATURES)).astype(np.int64)
            )
    row_indices = np.concatenate(rows)
    return (
        row_indices,
        np.concatenate(columns),
        1 / np.sqrt(np.bincount(row_indices)[row_indices]),
    )
