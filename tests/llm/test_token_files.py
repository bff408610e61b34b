"""Directly addressable codes (DAC) and DAC-encoded token files."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from querywake.llm import dac, queries, token_files
from querywake.llm.vocabularies import tokenizer_path
from tests.compare import assert_same_rows, collect_rows, create_df
from tests.compare import settings as session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows


def open_codes(data, read_sizes=None):
    def read_at(size, offset):
        if read_sizes is not None:
            read_sizes.append(size)
        return data[offset : offset + size]

    return dac.DacReader(read_at)


def expected_documents(rows, file):
    tokenizer, start = Tokenizer.from_file(file), 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        yield doc_id, start, ids
        start += len(ids)


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(0, 32), st.integers(0, 99))
def test_dac_round_trips_arbitrary_ranges(count, bits, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    reader = open_codes(dac.encode(values))
    assert len(reader) == count
    for start, stop in [
        (0, count),
        *np.sort(rng.integers(0, count + 1, (5, 2))).tolist(),
    ]:
        assert reader.read(start, stop).tolist() == values[start:stop].tolist()


def test_dac_compresses_small_values_and_random_access_reads_few_bytes():
    values = (
        np.random.default_rng(0).zipf(1.3, 500_000).clip(max=60_000).astype(np.uint32)
    )
    data, read_sizes = dac.encode(values), []
    assert len(data) < 1.2 * len(values)
    reader = open_codes(data, read_sizes)
    index = int(np.flatnonzero(values == 60_000)[-1])
    read_sizes.clear()
    assert reader.read(index, index + 1).tolist() == [60_000]
    assert sum(read_sizes) < 600
    with pytest.raises(IndexError):
        reader.read(0, len(values) + 1)
    with pytest.raises(ValueError, match="too early"):
        open_codes(data[:-100]).read(0, len(values))


@pytest.mark.parametrize("vocabulary", [queries.WORD_BPE_FILE, queries.BYTE_BPE_FILE])
def test_edge_case_rows_are_written_in_order_and_support_token_lookup(
    spark, tmp_path, vocabulary
):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 40) for seed in range(40))]
    rows = [
        *((7 * index % 61 - 30, text) for index, text in enumerate(texts)),
        (None, "last"),
        (99, "a"),
        (99, "a"),
    ]
    tokenizer_file = tokenizer_path(vocabulary)
    output_dir = str(tmp_path / "my tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_tokens(
            documents(spark, rows), output_dir, tokenizer_file, end_id=2
        )
    expected = list(expected_documents(rows, tokenizer_file))
    assert token_files.read_manifest(spark, output_dir).count() > 4
    assert_same_rows(
        token_files.read_documents(spark, output_dir),
        [(*row, ids.tobytes()) for *row, ids in expected],
    )

    token_ids = np.concatenate([ids for *_, ids in expected]).tolist()
    expected_tokens = [
        *enumerate(token_ids),
        (0, token_ids[0]),
        (-1, None),
        (len(token_ids), None),
        (2**40, None),
        (None, None),
    ]
    positions_df = create_df(
        spark, "position long", [(position,) for position, _ in expected_tokens]
    ).coalesce(2)
    assert_same_rows(
        token_files.lookup_tokens(positions_df, output_dir), expected_tokens
    )
    with pytest.raises(FileExistsError):
        token_files.write_tokens(
            documents(spark, rows), output_dir, tokenizer_file, end_id=2
        )


def test_long_documents_are_not_split_when_task_writes_multiple_files(spark, tmp_path):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('one two ', 600000) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_tokens(
            docs_df,
            str(tmp_path),
            tokenizer_path(queries.WORD_BPE_FILE),
            end_id=2,
            file_tokens=1000,
        )
    assert token_files.read_manifest(spark, str(tmp_path)).count() == 3
    stored_df = token_files.read_documents(spark, str(tmp_path)).select(
        "doc_id", "start", queries.token_count()
    )
    assert_same_rows(
        stored_df, [(doc_id, 1_200_001 * doc_id, 1_200_001) for doc_id in range(3)]
    )


def test_empty_input_writes_no_documents(spark, tmp_path):
    token_files.write_tokens(
        documents(spark, []),
        str(tmp_path),
        tokenizer_path(queries.WORD_BPE_FILE),
        end_id=2,
    )
    assert collect_rows(token_files.read_documents(spark, str(tmp_path))) == []


def test_query_offsets_and_checksums_match_reference_tokenizer(spark, sample_folder):
    rows = sample_rows(sample_folder, "documents", "doc_id", "text")
    expected = expected_documents(rows, tokenizer_path(queries.WORD_BPE_FILE))
    checksums = [
        (doc_id, start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in expected
    ]
    assert_same_rows(queries.stored_tokens(spark, sample_folder), checksums)
