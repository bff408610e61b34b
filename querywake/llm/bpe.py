"""Byte-level BPE encoding and decoding using a tokenization automaton, matching the ``tokenizers`` library's output.

Each worker compiles the vocabulary once (see ``automaton``). Rows are independent, so no shuffle is needed. Null text
is treated as empty, null and duplicate ids are passed through, and undocumented columns are dropped.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from querywake.llm.arrays import RaggedArray
from querywake.llm.automaton import TokenAutomaton
from querywake.llm.residents import resident
from querywake.llm.tasks import Columns, map_batches
from querywake.llm.vocabularies import (
    ENCODER_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    WordEncoder,
    split_at_word_boundaries,
    stays_whole,
)

# Vocabulary files map these bytes to the same code point, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)), start=0x100)
)


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokenize ``text`` and return ``doc_id`` and packed ``ids``. Special token strings are encoded as those tokens."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = load_codec(tokenizer_file).encode(RaggedArray.from_binary(batch["text"]))
        return {"doc_id": batch["doc_id"], "ids": ids.to_binary()}

    return map_batches(
        docs.select("doc_id", "text"),
        encode_batch,
        "doc_id long, ids binary",
        ENCODER_SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` and return ``doc_id`` and ``text``.

    Special tokens are decoded to their strings, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        texts = load_codec(tokenizer_file).decode(
            RaggedArray.from_binary(batch["ids"], TOKEN_ID_DTYPE)
        )
        return {"doc_id": batch["doc_id"], "text": texts}

    return map_batches(
        encoded_df.select("doc_id", "ids"), decode_batch, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text."""

    def round_trip_batch(batch: pa.RecordBatch) -> Columns:
        codec = load_codec(tokenizer_file)
        ids = codec.encode(RaggedArray.from_binary(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "ids": ids.to_binary(),
            "decoded": codec.decode(ids),
        }

    schema = "doc_id long, ids binary, decoded string"
    return map_batches(
        docs.select("doc_id", "text"), round_trip_batch, schema, ENCODER_SLICE_BYTES
    )


class ByteCodec:
    """Byte-level BPE encoder and decoder, loaded from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str) -> None:
        self._file = Path(tokenizer_file)
        config = json.loads(self._file.read_bytes())
        _validate_tokenizer_config(config)
        self.special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
            if token not in self.special_tokens
        }
        id_to_bytes |= {
            token_id: content.encode()
            for content, token_id in self.special_tokens.items()
        }
        self.size = max(id_to_bytes) + 1
        self._labels = RaggedArray.from_binary(
            pa.array([id_to_bytes.get(i, b"") for i in range(self.size + 1)])
        )

        longest_first = sorted(self.special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._words = WordEncoder(
            lambda words: RaggedArray.from_rows(
                map(self._encode_word, words), TOKEN_ID_DTYPE
            )
        )

    @cached_property
    def automaton(self) -> TokenAutomaton:
        model = json.loads(self._file.read_bytes())["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return TokenAutomaton(model["vocab"], merges)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        return self._words.encode(*split_at_word_boundaries(texts, self.special_tokens))

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of ``ids`` to text by concatenating the bytes of its tokens."""
        text_bytes = self._labels.spell(
            RaggedArray(ids.values.clip(max=self.size), ids.bounds)
        )
        return [text.tobytes().decode(errors="replace") for text in text_bytes]

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._special.split(word):
            if part in self.special_tokens:
                ids.append(self.special_tokens[part])
            else:
                for symbols, _ in self._pre_split(part):
                    ids += self.automaton.encode(symbols)
        return ids


@resident
def load_codec(tokenizer_file: str) -> ByteCodec:
    """Load the codec for a tokenizer file, caching it on the worker for later tasks."""
    return ByteCodec(tokenizer_file)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or not stays_whole(token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, word affixes or added prefix space"
        )
