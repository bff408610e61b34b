"""WARC round trips and handling of corrupt files. All pages are synthetic."""

import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from querywake.llm import queries, warc
from querywake.llm.warc_format import format_record, read_records
from tests.compare import assert_same_rows, collect_rows, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, run_sql

ARCHIVED_PAGES_SQL = queries.load_sql_definition("archived_pages")
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2025-01-01T00:00:00Z",
    "WARC-Target-URI": "https://a.example/",
}
WARC_RECORD = format_record(WARC_HEADERS, b"hello")


def frame(content, **options):
    return zstandard.ZstdCompressor(write_checksum=True, **options).compress(content)


def make_skippable_frame(magic_variant, content):
    return struct.pack("<II", 0x184D2A50 + magic_variant, len(content)) + content


def read(data, limit=10_000):
    return list(read_records(io.BytesIO(data), limit))


def create_pages_df(spark, rows):
    return (
        create_df(spark, "page_id long, url string, html string", rows)
        .selectExpr("*", "1 AS digest")
        .coalesce(2)
    )


@pytest.mark.parametrize("store", [bytes, frame])
def test_loads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(store):
    dictionary = zstandard.train_dictionary(
        2000,
        [
            format_record(WARC_HEADERS, generate_text(n, 50).encode())
            for n in range(200)
        ],
    )
    record_frame = frame(WARC_RECORD, dict_data=dictionary, write_content_size=False)
    dictionary_frame = make_skippable_frame(13, store(dictionary.as_bytes()))
    first, second = read(
        dictionary_frame
        + record_frame
        + make_skippable_frame(0, b"index")
        + record_frame
    )
    assert (first.offset, first.length) == (len(dictionary_frame), len(record_frame))
    assert first.payload == second.payload == b"hello"
    assert read(record_frame)[0].error


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (frame(WARC_RECORD.replace(b"WARC/1.1", b"WARC/9.9")), "WARC/1.0"),
        (frame(WARC_RECORD.replace(b"Length: 5", b"Length: 4")), "content-length of 4"),
        (frame(WARC_RECORD.replace(b"Length: 5", b"Length: 6")), "content-length of 6"),
        (frame(WARC_RECORD.replace(b"Length: 5", b"Length: -5")), "content-length is"),
        (
            frame(WARC_RECORD.replace(b"Length: 5", b"Length: 5\r\nContent-Length: 5")),
            "content-length is",
        ),
        (frame(WARC_RECORD.replace(b"WARC-Date", b"Other")), "warc-date"),
        (frame(WARC_RECORD.replace(b"WARC-Target-URI", b"Other")), "warc-target-uri"),
        (frame(WARC_RECORD.replace(b"WARC-Type: ", b"WARC-Type ")), "header line"),
        (frame(WARC_RECORD * 2), "does not end"),
        (
            frame(
                format_record(WARC_HEADERS | {"WARC-Block-Digest": "sha1:AAAA"}, b"x")
            ),
            "digest",
        ),
        (frame(format_record(WARC_HEADERS, bytes(500_000))), "more than"),
        (frame(WARC_RECORD)[:-4] + bytes(4), "checksum"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, complaint):
    before, corrupt, after = read(frame(WARC_RECORD) + damaged + frame(WARC_RECORD))
    assert complaint in corrupt.error
    assert before.payload == after.payload == b"hello"


def test_truncated_or_non_zstd_file_ends_with_error_record():
    full_frame = frame(WARC_RECORD)
    for size in range(1, len(full_frame)):
        assert [
            bool(record.error) for record in read(full_frame + full_frame[:size])
        ] == [False, True]
    assert "no Zstandard frame" in read(WARC_RECORD)[0].error
    assert read(b"") == []


def test_parses_folded_and_mixed_case_headers():
    (record,) = read(frame(WARC_RECORD.replace(b"WARC-Type: ", b"warc-TYPE:\r\n\t ")))
    assert record.fields["warc-type"] == "resource"


def test_edge_case_pages_round_trip_across_files_with_revisits_resolved(
    spark, tmp_path
):
    injection_payload = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    unique_payloads = [
        *(generate_text(seed, 300) for seed in range(200)),
        generate_text(0, 400_000),
    ]
    payloads = [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 50, "a" * 99, injection_payload] * 3,
        *unique_payloads,
    ]
    urls = [None, "", "https://a.example/é\r\nWARC-Type: forged"]
    pages_df = create_pages_df(
        spark,
        [(50 - index, urls[index % 3], html) for index, html in enumerate(payloads)],
    )
    output_dir = tmp_path / "web archives"
    files_df = warc.write_archives(pages_df, str(output_dir), file_bytes=100_000)
    assert files_df.count() > 2
    assert any(
        file.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
        for file in output_dir.iterdir()
    )

    records_df = warc.read_archives(spark, str(output_dir))
    index_df = warc.index_pages(records_df)
    assert_same_rows(index_df.drop("url"), run_sql(ARCHIVED_PAGES_SQL, pages=pages_df))
    sanitized_urls = {
        ("about:blank",),
        ("https://a.example/é%0D%0AWARC-Type:%20forged",),
    }
    assert set(collect_rows(index_df.select("url"))) == sanitized_urls
    payloads_df = (
        records_df.filter("record_type = 'response'").select("payload").distinct()
    )
    assert_same_rows(payloads_df, list({((html or "").encode(),) for html in payloads}))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    html = "x" * 100
    for name, page_ids, expected_records in (
        (
            "some",
            [None, 2, 2, 3, 3],
            [*[("response", None)] * 3, *[("revisit", 2)] * 2],
        ),
        ("none", [], []),
    ):
        warc.write_archives(
            create_pages_df(spark, [(page_id, "u:", html) for page_id in page_ids]),
            str(tmp_path / name),
        )
        digest = hashlib.sha256(html.encode()).hexdigest()
        expected = [
            (page_id, 100, digest, *record, "u:")
            for page_id, record in zip(page_ids, expected_records, strict=True)
        ]
        assert_same_rows(
            warc.index_pages(warc.read_archives(spark, str(tmp_path / name))), expected
        )


def test_corrupt_archive_fails_job_only_in_strict_mode(spark, tmp_path):
    Path(tmp_path, "cut.warc.zst").write_bytes(
        frame(WARC_RECORD) + frame(WARC_RECORD)[:-1]
    )
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert_same_rows(
        permissive_df.select("payload", "error"),
        [(b"hello", None), (None, "the file ends inside a frame")],
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(
        ARCHIVED_PAGES_SQL, pages=queries.read_table(spark, sample_folder, "pages")
    )
    assert_same_rows(queries.archived_pages(spark, sample_folder), expected)
