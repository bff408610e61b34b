"""Storage for a corpus as a single sequence of token ids, encoded as directly addressable codes (see ``dac``).

A folder contains ``part-*.dac`` files and ``manifest.parquet``. The manifest is written last and lists each ``file``
with its ``start`` offset in the sequence, ``n_tokens`` and ``n_docs``. The file layout is little-endian: magic bytes;
document count (u32); document ids (i64); a null flag per id (u8); each document's start offset, followed by the end
offset of the last document (u32); and the codes.
"""

import os
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from querywake.llm import dac
from querywake.llm.arrays import RaggedArray, lengths_to_offsets, split_by_size
from querywake.llm.files import create_output_dir, create_file, open_file
from querywake.llm.residents import resident
from querywake.llm.tasks import (
    Columns,
    RecordBatches,
    map_partitions,
    map_batches,
    checkpoint_and_cleanup,
    text_version,
)
from querywake.llm.vocabularies import (
    ENCODER_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    WordEncoder,
    split_at_word_boundaries,
    stays_whole,
)
from querywake.operators.generic.joins import lookup_join
from querywake.sources.filesystem import FileSystem, join_path

MANIFEST_FILE = "manifest.parquet"

_MAGIC = b"TOKDAC01"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"
_WORD_BATCH_SIZE = 1 << 10
_TOKENS_PER_READ = 1 << 18
_TOKENS_PER_TASK = 1 << 26
# Positions are matched to files with an equi-join on buckets of 2**22 tokens.
_POSITION_BUCKET_BITS = 22
# Used to check that a tokenizer produces the same ids for a whole text as it does word by word.
_PROBE_TEXT = "It's 12 o'clock,  isn't it ?\n \tÜber naïve 言葉 . \n\n End of the text "


def write_tokens(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 1 << 22,
) -> None:
    """Tokenize each ``text`` with a ``tokenizers`` library file, append ``end_id``, and write the ids to ``folder``.

    Documents are sorted by ``doc_id`` ascending, nulls last. Rows with duplicate ids are all written, ordered by a hash
    of their text. Null text is treated as empty, other columns are ignored, and empty input produces an empty manifest.
    A file is closed once it reaches ``file_tokens`` tokens, and documents never span files. The folder must be new or
    empty.

    Each distinct word is encoded once, so the tokenizer must not merge across spaces or add a prefix to the text.
    """
    spark = docs_df.sparkSession
    folder = create_output_dir(spark, folder)
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("version")]
    sorted_df = (
        docs_df.select("doc_id", "text", text_version())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_partition,
        folder=folder,
        tokenizer_file=tokenizer_file,
        end_id=end_id,
        limit=file_tokens,
    )
    schema = "task int, file string, within long, n_tokens long, n_docs long"
    files_df = checkpoint_and_cleanup(
        map_partitions(sorted_df, write_partition, schema, ENCODER_SLICE_BYTES)
    )

    # Aggregate first so that the unpartitioned running sum only processes one row per task.
    preceding_tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals_df = files_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    offsets_df = totals_df.select(
        "task", F.zeroifnull(F.sum("total").over(preceding_tasks)).alias("offset")
    )
    manifest_df = files_df.join(offsets_df, "task").withColumn(
        "start", F.col("offset") + F.col("within")
    )
    manifest_df.select("file", "start", "n_tokens", "n_docs").write.parquet(
        join_path(folder, MANIFEST_FILE)
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset in the token sequence, and packed ``ids``."""
    folder = FileSystem(spark).full_name(folder)
    manifest_df = read_manifest(spark, folder)
    num_files, num_tokens = manifest_df.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    num_partitions = min(
        num_files,
        max(2 * spark.sparkContext.defaultParallelism, num_tokens // _TOKENS_PER_TASK),
    )

    def read_partition(slices: RecordBatches) -> Iterator[Columns]:
        for entry in (entry for batch in slices for entry in batch.to_pylist()):
            with open_file(join_path(folder, entry["file"])) as stream:
                token_file = TokenFile(stream)
                doc_ids, doc_offsets = token_file.documents()
                for doc_slice in split_by_size(np.diff(doc_offsets), _TOKENS_PER_READ):
                    offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
                    token_ids = RaggedArray(
                        token_file.codes.read(int(offsets[0]), int(offsets[-1])),
                        offsets - offsets[0],
                    )
                    yield {
                        "doc_id": doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "ids": token_ids.to_binary(),
                    }

    return map_partitions(
        manifest_df.repartition(max(num_partitions, 1)),
        read_partition,
        "doc_id long, start long, ids binary",
    )


def lookup_tokens(positions_df: DataFrame, folder: str) -> DataFrame:
    """Return each ``position`` with its ``token_id``, which is null if the position is null or out of range."""
    spark = positions_df.sparkSession
    folder = FileSystem(spark).full_name(folder)
    start = F.col("start")
    position = F.col("position")
    buckets = F.sequence(
        *(
            F.shiftright(bound, _POSITION_BUCKET_BITS)
            for bound in (start, start + F.col("n_tokens") - 1)
        )
    )
    files_by_bucket_df = (
        read_manifest(spark, folder)
        .withColumn("stretch", F.explode(buckets))
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("file", "start", "n_tokens")).alias("files"))
    )
    bucketed_df = positions_df.select(position.cast("long")).withColumn(
        "stretch", F.shiftright(position, _POSITION_BUCKET_BITS)
    )
    matching_file = F.get(
        F.filter(
            "files",
            lambda file: position.between(file.start, file.start + file.n_tokens - 1),
        ),
        0,
    )
    file_offsets_df = lookup_join(
        bucketed_df, files_by_bucket_df, "stretch", "left"
    ).select(
        position,
        matching_file.file.alias("file"),
        (position - matching_file.start).alias("within"),
    )

    def fetch_tokens(batch: pa.RecordBatch) -> Columns:
        file_names = batch["file"].to_numpy(zero_copy_only=False)
        offsets = batch["within"].to_pylist()
        token_ids = [None] * len(batch)
        for file_name in set(file_names) - {None}:
            with open_file(join_path(folder, file_name)) as stream:
                codes = TokenFile(stream).codes
                for row in np.flatnonzero(file_names == file_name):
                    token_ids[row] = int(codes.read(offsets[row], offsets[row] + 1)[0])
        return {"position": batch["position"], "token_id": token_ids}

    return map_batches(file_offsets_df, fetch_tokens, "position long, token_id long")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, MANIFEST_FILE))


class TokenFile:
    """Reader for one token file. It does not need Spark, so a training data loader can randomly access ``codes``."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        magic, self._count = struct.unpack("<8sI", stream.read_at(12, 0).ljust(12))
        if magic != _MAGIC:
            raise ValueError("Not a token file")
        self.codes = dac.DacReader(stream.read_at, 12 + 13 * self._count + 4)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets, including the final end offset."""
        num_docs = self._count
        doc_index = self._stream.read_at(13 * num_docs + 4, 12)
        doc_ids = pa.array(
            np.frombuffer(doc_index, "<i8", num_docs),
            mask=np.frombuffer(doc_index, bool, num_docs, 8 * num_docs),
        )
        return doc_ids, np.frombuffer(
            doc_index, "<u4", num_docs + 1, 9 * num_docs
        ).astype(np.int64)


def _write_partition(
    slices: RecordBatches, folder: str, tokenizer_file: str, end_id: int, limit: int
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for file_index, (doc_ids, token_ids) in enumerate(
        _batch_tokens_by_file(slices, tokenizer_file, end_id, limit)
    ):
        file_name = f"part-{partition_id:06d}-{file_index:05d}.dac"
        with create_file(join_path(folder, file_name)) as stream:
            stream.write(_MAGIC + struct.pack("<I", len(token_ids)))
            stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
            stream.write(doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes())
            stream.write(token_ids.bounds.astype("<u4").tobytes())
            stream.write(dac.encode(token_ids.values))
        yield {
            "task": [partition_id],
            "file": [file_name],
            "within": [tokens_written],
            "n_tokens": [len(token_ids.values)],
            "n_docs": [len(token_ids)],
        }
        tokens_written += len(token_ids.values)


def _batch_tokens_by_file(
    slices: RecordBatches, tokenizer_file: str, end_id: int, limit: int
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the document ids and token ids for each output file, buffering until ``limit`` tokens are reached."""
    while True:
        doc_ids, values, lengths = [], [], []
        for batch in slices:
            encoder, special_tokens = _load_encoder(tokenizer_file)
            token_ids = encoder.encode(
                *split_at_word_boundaries(
                    RaggedArray.from_binary(batch["text"]), special_tokens
                )
            )
            doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
            values.append(np.insert(token_ids.values, token_ids.bounds[1:], end_id))
            lengths.append(token_ids.lengths + 1)
            if sum(map(len, values)) >= limit:
                break
        if not doc_ids:
            return
        yield pa.concat_arrays(doc_ids), RaggedArray(
            np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))
        )


@resident
def _load_encoder(tokenizer_file: str) -> tuple[WordEncoder, list[str]]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode_words(words: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    encoder = WordEncoder(
        lambda words: RaggedArray.from_rows(encode_words(words), TOKEN_ID_DTYPE)
    )
    per_word_ids = encoder.encode(
        *split_at_word_boundaries(
            RaggedArray.from_binary(pa.array([_PROBE_TEXT])), special_tokens
        )
    )
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    if per_word_ids.values.tolist() != expected_ids or not all(
        map(stays_whole, special_tokens)
    ):
        raise ValueError(f"{tokenizer_file} does not encode texts word by word")
    return encoder, special_tokens
