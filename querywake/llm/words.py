"""Word tokenization and shingling for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from querywake.llm.arrays import (
    RaggedArray,
    to_python_list,
    lengths_to_offsets,
    mix64,
    dictionary_encode,
    ragged_arange,
)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's words as indices into the batch vocabulary, and the vocabulary as a binary array."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    words = tokens.flatten().cast(pa.large_binary())
    word_ids, vocabulary = dictionary_encode(words)
    encoded = RaggedArray(
        word_ids, lengths_to_offsets(tokens.value_lengths().to_numpy())
    )
    return encoded.keep(pc.binary_length(words).to_numpy() > 0), vocabulary


def window_starts(words: RaggedArray, width: int) -> RaggedArray:
    """Return the start offset of every sliding window of ``width`` words that fits within a single text."""
    return ragged_arange(words.bounds[:-1], np.maximum(words.lengths - width + 1, 0))


def assign_window_ids(words: RaggedArray, width: int) -> RaggedArray:
    """Assign an ID to each window from :func:`window_starts`. Within a batch, IDs match only for identical windows."""
    starts = window_starts(words, width)
    window_ids = words.values[starts.values]
    for offset in range(1, width):
        window_ids, _ = dictionary_encode(
            window_ids << 32 | words.values[starts.values + offset]
        )
    return RaggedArray(window_ids, starts.bounds)


def compute_shingle_ids(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's set of shingle IDs. IDs are collision-free but only comparable within the batch.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle, or none if it has no words.
    """
    words, _ = _tokenize_and_pad(texts, width)
    return assign_window_ids(words, width).as_sets()


def compute_shingle_hashes(texts: pa.Array, width: int) -> RaggedArray:
    """Return the shingle sets of :func:`compute_shingle_ids` as sorted 64-bit hashes that are stable across batches."""
    words, vocabulary = _tokenize_and_pad(texts, width)
    vocab_bytes = [*to_python_list(vocabulary), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )[words.values]
    hashes = word_hashes
    for offset in range(1, width):
        hashes = mix64(hashes[:-1]) + word_hashes[offset:]
    starts = window_starts(words, width)
    return RaggedArray(hashes[starts.values], starts.bounds).as_sets()


def _tokenize_and_pad(texts: pa.Array, width: int) -> tuple[RaggedArray, pa.Array]:
    """Lowercase and tokenize texts, padding short non-empty ones to ``width`` with an out-of-vocabulary ID."""
    words, vocabulary = split_words(pc.ascii_lower(texts))
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(
        words.values, np.repeat(words.bounds[1:], pad_lengths), len(vocabulary)
    )
    return (
        RaggedArray(padded, lengths_to_offsets(words.lengths + pad_lengths)),
        vocabulary,
    )
