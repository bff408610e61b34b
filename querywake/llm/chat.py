r"""Convert conversations to token ids and loss masks, applying the chat template to tokens rather than strings.

A turn is ``<turn>`` role ``<say>`` text ``</turn>``. The three markers are reserved ids outside the vocabulary,
inserted between separately encoded roles and texts, so no token spans a boundary and the mask is exact. A control
string inside a role or text is escaped with a backslash after its first character (``<\/turn>``), and backslashes are
doubled. Escaping is lossless and prevents content from injecting a turn into either the ids or the decoded text.

Rows are ordered by ``turn``, nulls last, then by role and text; duplicate rows are kept as separate turns. A null role
or text is treated as empty. Rows with a null ``conv_id`` form one conversation. Other columns are dropped.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querywake.llm.arrays import (
    RaggedArray,
    to_python_list,
    lengths_to_offsets,
    ragged_arange,
)
from querywake.llm.bpe import load_codec
from querywake.llm.tasks import (
    Columns,
    RecordBatches,
    map_partitions,
    map_batches,
    align_batches_to_groups,
)
from querywake.llm.vocabularies import ENCODER_SLICE_BYTES, TOKEN_ID_DTYPE

TURN_MARKERS = ("<turn>", "<say>", "</turn>")

_RECORD_KEY = ["conv_id", "section", "part"]
_RECORD_SCHEMA = "conv_id long, section long, part long"


@dataclass(frozen=True)
class ChatFormat:
    """Conversation encoding settings: the byte-level BPE tokenizer file and the roles included in the loss mask.

    With ``learn_turn_end`` the mask also covers the closing marker of those turns, which teaches the model to stop.
    A record holds at most ``record_turns`` turns, so long conversations can be distributed across tasks.
    """

    tokenizer_file: str
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    record_turns: int = 1024


def format_conversations(turns: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Build training records from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each record has ``conv_id``, packed ``ids``, and a ``loss_mask`` with one byte (0 or 1) per id. A conversation whose
    turns are numbered below ``record_turns`` produces one record. Longer conversations, and turns with a null number,
    continue in additional records, ordered by ``section`` and then ``part``.
    """
    max_turns = chat_format.record_turns
    section = F.coalesce(
        F.call_function("div", F.col("turn").cast("long"), F.lit(max_turns)),
        F.lit(2**63 - 1),
    )
    df = turns.select(
        "conv_id",
        section.alias("section"),
        "turn",
        _text_or_empty("role"),
        _text_or_empty("text"),
    )
    sort_cols = [F.asc_nulls_last("turn"), "role", "text"]
    position = (
        F.row_number().over(
            Window.partitionBy("conv_id", "section").orderBy(*sort_cols)
        )
        - 1
    )
    sorted_df = df.withColumn("place", position).sortWithinPartitions(
        "conv_id", "section", "place"
    )

    def is_record_start(batch: pa.RecordBatch) -> np.ndarray:
        return batch["place"].to_numpy() % max_turns == 0

    def build_records(batches: RecordBatches) -> Iterator[Columns]:
        for batch in align_batches_to_groups(batches, is_record_start):
            ids, mask = ChatCodec(chat_format).assemble(
                to_python_list(batch["role"]), to_python_list(batch["text"])
            )
            record_starts = np.flatnonzero(is_record_start(batch))
            offsets = ids.bounds[np.append(record_starts, len(batch))]
            yield {
                "conv_id": batch["conv_id"].take(record_starts),
                "section": batch["section"].take(record_starts),
                "part": batch["place"].to_numpy()[record_starts] // max_turns,
                "ids": RaggedArray(ids.values, offsets).to_binary(),
                "loss_mask": RaggedArray(mask, offsets).to_binary(),
            }

    return map_partitions(
        sorted_df,
        build_records,
        f"{_RECORD_SCHEMA}, ids binary, loss_mask binary",
        ENCODER_SLICE_BYTES,
    )


def decode_records(records: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode each record's ids into ``turns``, the ``loss_text`` selected by its mask, and the ``formatted`` text."""

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        turns, loss_texts, formatted = zip(
            *ChatCodec(chat_format).take_apart(batch), strict=True
        )
        decoded = {"turns": turns, "loss_text": loss_texts, "formatted": formatted}
        return {name: batch[name] for name in _RECORD_KEY} | decoded

    schema = f"{_RECORD_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string, formatted string"
    return map_batches(
        records.select(*_RECORD_KEY, "ids", "loss_mask"), decode_batch, schema
    )


def audit_records(records: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute per-conversation digests of the :func:`decode_records` output, for validation against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each role and text followed by a newline), ``loss_chars``
    and ``loss_sha256`` (over the text selected by the mask), and ``formatted_chars``. Hashing is order-dependent, so a
    conversation's records are streamed through a single task, which holds only a few in memory at a time.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    decoded_df = decode_records(records, chat_format).select(
        *_RECORD_KEY,
        F.array_size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        "loss_text",
        F.length("formatted").alias("formatted_chars"),
    )

    def digest_partition(batches: RecordBatches) -> Iterator[Columns]:
        rows = (record for batch in batches for record in batch.to_pylist())
        digests = (
            _digest_conversation(conv_id, group)
            for conv_id, group in groupby(rows, lambda record: record["conv_id"])
        )
        while chunk := list(islice(digests, 10_000)):
            yield {name: [row[name] for row in chunk] for name in chunk[0]}

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return map_partitions(
        decoded_df.repartition("conv_id").sortWithinPartitions(*_RECORD_KEY),
        digest_partition,
        schema,
    )


class ChatCodec:
    """Encodes and decodes conversation turns within a single process."""

    def __init__(self, chat_format: ChatFormat) -> None:
        self._format = chat_format
        self._codec = load_codec(chat_format.tokenizer_file)
        self.open_id, self.say_id, self.close_id = range(
            self._codec.size, self._codec.size + len(TURN_MARKERS)
        )
        control_pattern = "|".join(
            map(re.escape, [*TURN_MARKERS, *self._codec.special_tokens])
        )
        self._needs_backslash = re.compile(rf"\\|(?={control_pattern}).", re.DOTALL)

    def escape(self, text: str) -> str:
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def assemble(
        self, roles: Sequence[str], texts: Sequence[str]
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return each turn's token ids and a flat loss mask. Positions are computed from prefix sums of the lengths."""
        role_ids, text_ids = (self._encode(segments) for segments in (roles, texts))
        offsets = lengths_to_offsets(
            role_ids.lengths + text_ids.lengths + len(TURN_MARKERS)
        )
        open_pos = offsets[:-1]
        close_pos = offsets[1:] - 1
        say_pos = open_pos + 1 + role_ids.lengths

        ids = np.empty(offsets[-1], TOKEN_ID_DTYPE)
        ids[open_pos], ids[say_pos], ids[close_pos] = (
            self.open_id,
            self.say_id,
            self.close_id,
        )
        ids[ragged_arange(open_pos + 1, role_ids.lengths).values] = role_ids.values
        ids[ragged_arange(say_pos + 1, text_ids.lengths).values] = text_ids.values

        is_trainable = np.array(
            [role in self._format.learned_roles for role in roles], bool
        )
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[say_pos[is_trainable] + 1] += 1
        mask_deltas[close_pos[is_trainable] + self._format.learn_turn_end] -= 1
        return RaggedArray(ids, offsets), np.cumsum(mask_deltas[:-1], dtype=np.int8)

    def take_apart(
        self, records: pa.RecordBatch
    ) -> Iterator[tuple[list[tuple[str, str]], str, str]]:
        """Yield each record's (role, text) pairs, the text selected by its mask, and its decoded text with markers."""
        all_ids = RaggedArray.from_binary(records["ids"], TOKEN_ID_DTYPE)
        masks = RaggedArray.from_binary(records["loss_mask"], bool)
        for ids, mask in zip(all_ids, masks, strict=True):
            marker_pos = np.flatnonzero(ids >= self.open_id)
            if ids[marker_pos].tolist() != [
                self.open_id,
                self.say_id,
                self.close_id,
            ] * (len(marker_pos) // len(TURN_MARKERS)):
                raise ValueError("The ids are not a sequence of turns")
            # Each segment starts with its marker, which decodes to an empty string.
            segments = RaggedArray(ids, np.append(marker_pos, len(ids)))
            escaped = self._codec.decode(segments)
            turns = list(
                zip(
                    map(self.unescape, escaped[0::3]),
                    map(self.unescape, escaped[1::3]),
                    strict=True,
                )
            )
            loss_text = "".join(
                map(self.unescape, self._codec.decode(segments.keep(mask)))
            )
            yield turns, loss_text, "".join(
                TURN_MARKERS[i % 3] + text for i, text in enumerate(escaped)
            )

    def _encode(self, segments: Sequence[str]) -> RaggedArray:
        return self._codec.encode(
            RaggedArray.from_binary(
                pa.array(map(self.escape, segments), pa.large_string())
            )
        )


def _text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.make_valid_utf8(col_name), F.lit("")).alias(col_name)


def _digest_conversation(conv_id: int | None, records: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for record in records:
        turns_hash.update(record["transcript"].encode())
        loss_hash.update(record["loss_text"].encode())
        totals["n_turns"] += record["n_turns"]
        totals["loss_chars"] += len(record["loss_text"])
        totals["formatted_chars"] += record["formatted_chars"]
    return totals | {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
