"""Corpus preprocessing pipeline: toxicity and quality filtering, deduplication, decontamination and tokenisation.

Each stage consumes the previous stage's output. All but the last are filters that leave the remaining rows unchanged.
Auxiliary inputs (the labelled documents and the benchmark) are read from `sf_dir`.

Every stage processes texts of any length without truncation, accepts nulls in any column, and returns an empty
result for empty input. The filters pass extra columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from curbflow.llm import bpe, decontamination, quality, simhash, toxicity
from curbflow.llm.corpus import read_corpus, tokenizer_path
from curbflow.llm.queries import WORD_VOCABULARY, toxicity_model
from curbflow.scratch import RollingMaterializer, temporary_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the `sf_dir` labels. Keeps null or empty texts and duplicates."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality thresholds fitted on `docs`. Drops null, empty and short texts; keeps duplicates."""
    return quality.drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, dropping any duplicates of its row."""
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Keeps null and empty texts."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, `token_ids`, `n_tokens` and the `decoded` text. Null texts have no tokens."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path(WORD_VOCABULARY))
    return bpe.encode_documents(docs, vocabulary).withColumn(
        "decoded", bpe.decode("token_ids", vocabulary)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared checkpoint directory.

    Once an output is written, the previous output and the stage's temporary tables are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    materializer = RollingMaterializer()
    for _, stage in STAGES:
        with temporary_tables():
            docs = materializer.store(stage(spark, docs, sf_dir))
    return docs
