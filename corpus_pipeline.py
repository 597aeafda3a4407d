"""Preprocessing stages that turn raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
but the last preserve the input columns. Documents are identified by `doc_id`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.language import (
    UNDETERMINED,
    fit_language_model,
    has_letter,
    identify_languages,
)
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.queries import ENCODING_RANKS, read_table, tokenizer_file
from skyledger.llm.scratch import materialize
from skyledger.llm.suffix_dedup import remove_repeated_passages, drop_partial_characters

# Mixed and very short texts in a known language score above this; other scripts score far below.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is recognized by a model fitted on the corpus's `lang` labels.

    Null texts and texts without letters are dropped. Rows with a null `lang` are excluded from
    training only. If no row is labeled, every text that contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    predictions = identify_languages(_wrap_in_struct(docs), model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions.filter(is_known).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with the same id and text are deduplicated. Rows with no words or no id are not clustered.
    """
    keep_flags = (
        find_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    retained = _wrap_in_struct(docs).join(
        keep_flags.filter("NOT kept"), "doc_id", "left_anti"
    )
    grouped = retained.groupBy("doc_id", F.xxhash64("document.text"))
    return grouped.agg(F.any_value("document").alias("document")).select("document.*")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update `n_chars`.

    A character split by a removal is dropped entirely. Documents that lose all their words are
    dropped. Documents with nothing removed, including those with null text, are unchanged.
    """
    deduped = remove_repeated_passages(_wrap_in_struct(docs)).withColumn(
        "rest", drop_partial_characters(F.col("kept"))
    )
    remaining_text = F.col("rest")
    is_unchanged = F.col("n_removed") == 0
    updated_doc = F.col("document").withField("text", remaining_text)
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(remaining_text).cast(docs.schema["n_chars"].dataType)
        )
    output_doc = F.when(is_unchanged, F.col("document")).when(
        remaining_text.rlike(r"\S"), updated_doc
    )
    return deduped.select(F.inline(F.array_compact(F.array(output_doc))))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    flagged = find_leaks(_wrap_in_struct(docs), read_table(spark, sf_dir, "benchmark"))
    return flagged.filter(~F.col("contaminated")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and the SHA-256 of its decoded bytes.

    Null text is treated as empty and produces no tokens.
    """
    vocabulary = Vocabulary.from_file(tokenizer_file(ENCODING_RANKS))
    # Materialize before decoding so that each task needs one Python worker instead of two.
    encoded = materialize(encode_documents(docs, vocabulary), "token-ids")
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        "n_bytes",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a `document` struct to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
