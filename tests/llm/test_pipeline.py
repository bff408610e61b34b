"""End-to-end pipeline tests on a small corpus with one injected case per stage."""

import hashlib

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from querywake.llm import repeats, token_files, warc
from querywake.llm.queries import WORD_BPE_FILE
from querywake.llm.tasks import checkpoint_and_cleanup
from querywake.llm.vocabularies import tokenizer_path
from tests.compare import assert_same_rows, collect_rows, create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edit_words, generate_text

BENCHMARK_TEXT = generate_text(500, 25)


def write_corpus(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "item_id long, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_its_target_rows_and_preserves_schema(spark, tmp_path):
    clean_rows = [(seed, generate_text(seed, 120)) for seed in range(5)]
    clean_rows += [
        (None, generate_text(5, 120), None, None),
        (6, generate_text(6, 100_000)),
    ]
    boilerplate = generate_text(77, 60)
    bad_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=100),
        (10, boilerplate),
        (11, edit_words(generate_text(0, 120), 1, 1)),
        (12, f"{generate_text(12, 120)} {BENCHMARK_TEXT.upper()}"),
        clean_rows[1],
    ]
    # The near-duplicate reaches the similarity threshold only after boilerplate is removed from its original.
    rows_with_boilerplate = [
        (doc_id, f"{text}\n{boilerplate}") for doc_id, text in clean_rows[:4]
    ]
    folder = write_corpus(
        spark, tmp_path, [*rows_with_boilerplate, *clean_rows[4:], *bad_rows]
    )

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = checkpoint_and_cleanup(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        row_counts.append(docs.count())
    assert row_counts == [11, 10, 8, 7]
    assert_same_rows(docs, documents(spark, clean_rows))

    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    expected_digests = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, *_ in clean_rows
    ]
    assert_same_rows(encoded_df.select("doc_id", "decoded_sha256"), expected_digests)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, []))
    assert (encoded_df.columns, collect_rows(encoded_df)) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        [],
    )


@pytest.fixture
def unreliable_documents(spark):
    """Yield ten documents, the last two with identical text, read by tasks that fail on their first attempt."""

    @F.udf("boolean", useArrow=False)
    def fail_first_attempt(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")
        return True

    spark.sparkContext.setLogLevel("OFF")
    yield documents(
        spark, [(seed, generate_text(min(seed, 8), 60)) for seed in range(10)]
    ).filter(fail_first_attempt("doc_id"))
    spark.sparkContext.setLogLevel("ERROR")


def test_task_retries_do_not_change_results_or_output_files(
    spark, unreliable_documents, tmp_path
):
    docs = unreliable_documents
    expected_ids = [(doc_id,) for doc_id in range(10)]
    assert_same_rows(
        repeats.remove_repeated_spans(docs)
        .filter("length(kept) < n_bytes")
        .select("doc_id"),
        [(8,), (9,)],
    )
    warc.write_archives(
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"),
        f"{tmp_path}/pages",
    )
    assert_same_rows(
        warc.index_pages(warc.read_archives(spark, f"{tmp_path}/pages")).select(
            "page_id"
        ),
        expected_ids,
    )
    token_files.write_tokens(
        docs, f"{tmp_path}/tokens", tokenizer_path(WORD_BPE_FILE), end_id=2
    )
    assert_same_rows(
        token_files.read_documents(spark, f"{tmp_path}/tokens").select("doc_id"),
        expected_ids,
    )
