"""Helpers for locating tokenizer files and encoding batches of text so that each distinct word is tokenized only once.

Token ids are passed between operators *packed*: as a binary column of little-endian unsigned 32-bit integers, the
format that a training data loader memory-maps. :func:`unpack_token_ids` converts such a column to an array.
"""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from querywake.llm.arrays import RaggedArray, to_python_list, dictionary_encode

TOKEN_ID_DTYPE = np.dtype("<u4")

# Each batch is checked against the entire word cache, so encoders use larger batches than other operations.
ENCODER_SLICE_BYTES = 4 << 20

_MEMORY_BYTES = 64 << 20
# Possible first bytes of a Unicode whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_col: str) -> Column:
    """Convert a binary column of packed token ids to an array of integers."""

    def decode_token_id(_: Column, index: Column) -> Column:
        hex_bytes = [
            F.hex(F.substring(packed_col, index * 4 + byte, 1)) for byte in (4, 3, 2, 1)
        ]
        return F.conv(F.concat(*hex_bytes), 16, 10).cast("long")

    return F.transform(
        F.array_repeat(F.lit(0), F.shiftright(F.length(packed_col), 2)), decode_token_id
    )


class WordEncoder:
    """Encodes texts word by word with ``encode_words``, caching up to 64 MB of words and their token ids."""

    def __init__(self, encode_words: Callable[[list[str]], RaggedArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.large_binary())
        self._ids = RaggedArray.from_rows([], TOKEN_ID_DTYPE)

    def encode(self, word_indices: RaggedArray, distinct: pa.Array) -> RaggedArray:
        """Return the token ids of dictionary-encoded texts, given as ``word_indices`` into the ``distinct`` words."""
        distinct_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(distinct_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[distinct_indices[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct.take(cache_misses)
        token_ids = self._ids.followed_by(
            self._encode_words(
                [word.decode(errors="replace") for word in to_python_list(new_words)]
            )
        )
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), token_ids

        # Frequent words tend to be cached first, so evict the newer half.
        while (
            self._words.nbytes + self._ids.values.nbytes + self._ids.bounds.nbytes
            > _MEMORY_BYTES
        ):
            self._words = self._words[: len(self._words) // 2]
            self._ids = self._ids.head(len(self._words))
        return token_ids.take(cache_indices).spell(word_indices)


def split_at_word_boundaries(
    texts: RaggedArray, special_tokens: Iterable[str]
) -> tuple[RaggedArray, pa.Array]:
    """Split texts losslessly where word-based tokenizers do, returning dictionary indices and the distinct pieces.

    Splits occur before a space that precedes a word, after a single newline between words, and between an ASCII letter
    and a period or comma. Whitespace runs and the space before a special token are left intact.
    """
    data = np.pad(texts.values, 1)
    prev_bytes = data[:-2]
    current_bytes = data[1:-1]
    next_bytes = data[2:]
    can_start_word = ~np.isin(
        np.arange(256),
        [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in special_tokens)],
    )
    spaces = np.flatnonzero(current_bytes == ord(" "))
    newlines = np.flatnonzero(current_bytes == ord("\n"))
    punctuation = np.flatnonzero(
        (current_bytes == ord(".")) | (current_bytes == ord(","))
    )

    is_boundary = np.zeros(len(current_bytes) + 1, bool)
    is_boundary[spaces[can_start_word[next_bytes[spaces]]]] = True
    is_boundary[
        newlines[
            _in_char_range(prev_bytes[newlines], "!", "~")
            & can_start_word[next_bytes[newlines]]
        ]
        + 1
    ] = True
    is_boundary[
        punctuation[
            _in_char_range(prev_bytes[punctuation], "a", "z")
            | _in_char_range(prev_bytes[punctuation], "A", "Z")
        ]
    ] = True
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices, distinct = dictionary_encode(
        RaggedArray(texts.values, boundaries).to_binary()
    )
    return (
        RaggedArray(word_indices, np.searchsorted(boundaries, texts.bounds)),
        distinct,
    )


def stays_whole(special_token: str) -> bool:
    """Return whether :func:`split_at_word_boundaries` is guaranteed never to split the token."""
    return not set(special_token) & set(" \n.,")


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
