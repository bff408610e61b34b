"""Query entry points that run each operator with preset parameters, given a Spark session and a folder of tables.

The folder contains the Parquet tables ``documents``, ``pages`` and ``benchmark``, and vocabularies are read from
``$TOKENIZER_DIR``. Large outputs are summarized by size and digest so that runs are easy to compare; call the operators
directly for the full outputs. Where a query can be expressed in SQL, ``sql/<name>.sql`` holds its DuckDB equivalent.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.llm import (
    boilerplate,
    bpe,
    decontamination,
    jaccard,
    quality,
    repeats,
    token_files,
    warc,
)
from querywake.llm.vocabularies import TOKEN_ID_DTYPE, tokenizer_path
from querywake.sources.inputs import table_path
from querywake.sources.scratch import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
SENTENCEPIECE_BPE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_sql_definition(name: str) -> str:
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and return the record index."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
    return warc.index_pages(warc.read_archives(spark, archive_dir)).drop("url")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    similarity = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard.near_duplicate_groups(
        read_table(spark, folder, "documents"), similarity
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files with EOS id 2, then read back their offsets, token counts and checksums."""
    token_dir = create_scratch_folder(spark, "tokens")
    token_files.write_tokens(
        read_table(spark, folder, "documents"),
        token_dir,
        tokenizer_path(WORD_BPE_FILE),
        end_id=2,
    )
    documents_df = token_files.read_documents(spark, token_dir)
    return documents_df.select(
        "doc_id", "start", token_count(), F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        read_table(spark, folder, "documents"), tokenizer_path(BYTE_BPE_FILE)
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return round_trip_df.select("doc_id", token_count(), *digests)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings, returning per-document removal counts and a digest of the remaining text."""
    return repeats.remove_repeated_spans(
        read_table(spark, folder, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.array_size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 10% of the item's characters."""
    documents_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents_df, benchmark_df)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in more than 2% of the documents from the same source."""
    return boilerplate.boilerplate_report(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility metrics and quality check result."""
    return quality.evaluate_quality(
        read_table(spark, folder, "documents"), tokenizer_path(SENTENCEPIECE_BPE_FILE)
    )


def token_count() -> Column:
    """Return the number of tokens in the packed ``ids`` column, aliased as ``n_tokens``."""
    return F.call_function(
        "div", F.length("ids"), F.lit(TOKEN_ID_DTYPE.itemsize)
    ).alias("n_tokens")
