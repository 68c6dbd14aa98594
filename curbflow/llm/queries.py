"""Queries that run each operator with production settings on the `<name>.parquet` tables in a corpus directory."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from curbflow.llm import (
    bpe,
    chat,
    decontamination,
    html_extraction,
    language_id,
    language_model,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from curbflow.llm.batches import flatten
from curbflow.llm.corpus import in_fold, read_corpus, tokenizer_path

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on 80% of the labels, holding out the rest for evaluation."""
    train_labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.fit_toxicity(read_corpus(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and prediction, and whether its label was held out."""
    scored = toxicity.score_toxicity(
        read_corpus(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it is within the outlier fences for its language and source."""
    return quality.evaluate_quality(read_corpus(spark, data_dir))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path(WORD_VOCABULARY, tokenizer_dir))
    return bpe.encode_documents(read_corpus(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        _token_ids_digest("token_ids").alias("ids_sha256"),
        sha2(bpe.decode("token_ids", vocabulary), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted on 90% of the corpus, with a unigram baseline."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 10)
    model = language_model.fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, broken down by line."""
    vocabulary = token_counts.ByteRanks.load(
        tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return token_counts.count_tokens(read_corpus(spark, data_dir), vocabulary)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, returning one row per (document, item) pair."""
    return decontamination.find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return html_extraction.extract_main_text(read_corpus(spark, data_dir, "pages"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on 75% of the corpus, flagging low-confidence results."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    return language_id.identify_language(
        docs, language_id.fit_languages(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_language").alias("lang_pred"),
        "score",
        (col("language") == language_id.UNDETERMINED_LANGUAGE).alias("rejected"),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training texts with loss masks."""
    return chat.format_conversations(read_corpus(spark, data_dir, "conversations"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute SHA-256 digests of the turns and targets parsed back from each conversation's windows.

    Used to verify that formatting dropped and duplicated nothing. Each conversation must fit in a single row.
    """
    turn_texts = transform(
        "new_turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed_window = struct(
        "first_turn",
        array_join(turn_texts, "").alias("turns"),
        array_join("targets", "").alias("targets"),
    )
    conversations = chat.parse_windows(windows).groupBy("conv_id")
    turns = array_join("read.turns", "")
    targets = array_join("read.targets", "")
    return conversations.agg(
        sort_array(collect_list(parsed_window)).alias("read"),
        F.sum(size("new_turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        sha2(turns, 256).alias("turns_sha256"),
        length(targets).cast("bigint").alias("loss_chars"),
        sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _token_ids_digest(token_ids_col: str) -> Column:
    """Compute the SHA-256 digest of token ids encoded as little-endian 32-bit integers."""

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, bounds = flatten(id_lists)
        packed = ids.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                hashlib.sha256(packed[start:end]).hexdigest()
                for start, end in pairwise(bounds)
            ]
        )

    return hash_token_ids(token_ids_col)
