"""Convert raw documents to training tokens: filter, clean, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens

The input directory contains ``documents.parquet`` and ``benchmark.parquet``; ``$TOKENIZER_DIR`` has the vocabularies.
Each stage consumes the output of the previous one, and all but the last preserve the input schema. The first stage
drops null and empty texts, and the third drops duplicate rows; see the operators for details on these cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querywake.llm import boilerplate, bpe, decontamination, jaccard, quality
from querywake.llm.queries import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_BPE_FILE,
    read_table,
    token_count,
)
from querywake.llm.tasks import checkpoint_and_cleanup
from querywake.llm.vocabularies import tokenizer_path
from querywake.session import build_session, named_step


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or tokenize atypically for their language."""
    return quality.filter_by_quality(docs, tokenizer_path(SENTENCEPIECE_BPE_FILE))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, drop documents left blank, and recompute ``n_chars``."""
    cleaned_df = boilerplate.remove_boilerplate(docs).filter(
        F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode documents and return ``doc_id``, ``n_tokens``, packed ``ids`` and the decoded text's SHA-256."""
    encoded_df = bpe.round_trip(docs, tokenizer_path(BYTE_BPE_FILE))
    return encoded_df.select(
        "doc_id", token_count(), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with named_step(spark, name):
            docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run_pipeline(build_session("corpus-pipeline"), args.source).write.parquet(
        args.target
    )


if __name__ == "__main__":
    main()
