"""Corpus operators exposed as `(spark, data_dir)` queries, each run on its full input table.

`data_dir` contains `documents.parquet`, `benchmark.parquet` and `pages.parquet`. Tokenizer files
are loaded from the directory set by the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from skyledger.llm.chat import format_turns, loss_text, parse_turns, validate_turn_order
from skyledger.llm.decontamination import find_leaks
from skyledger.llm.katz import fit_katz_model, score_documents
from skyledger.llm.language import fit_language_model, identify_languages
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.quality import score_quality
from skyledger.llm.suffix_dedup import remove_repeated_passages
from skyledger.llm.token_counts import PieceCounter, count_tokens
from skyledger.llm.warc_reader import index_pages, read_warc
from skyledger.llm.warc_writer import write_warc
from skyledger.session import new_scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 512

# DuckDB SQL equivalents of `warc_round_trip` and `group_near_duplicates`.
PAGE_INDEX_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha1(coalesce(html, '')) AS payload_digest,
               CASE WHEN strlen(html) >= 1000
                    THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
    FROM payloads
"""
NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE
    texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)),
            lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
        FROM texts WHERE len(words) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)),
    reachable AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reachable JOIN links ON a = other)
    SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
    FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context length."""
    counter = PieceCounter.from_file(tokenizer_file(COUNTING_TOKENIZER))
    counts = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and decoded bytes."""
    vocabulary = Vocabulary.from_file(tokenizer_file(ENCODING_RANKS))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), vocabulary)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decode_documents(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning digests of their turns and loss text.

    Turns are formatted, parsed and counted before the shuffle. SHA-256 cannot be computed from
    partial digests, so each conversation's strings still have to be collected into one row.
    """
    formatted = F.array_join("segments.text", "")
    parsed_turns = format_turns(turns).select(
        "conv_id",
        F.struct(F.col("turn").isNull(), "turn", F.col("role").isNull()).alias("place"),
        parse_turns(formatted).alias("read"),
        loss_text(F.col("segments")).alias("learned"),
        F.length(formatted).alias("formatted_chars"),
    )
    # Null out loss text that equals the turn's text to avoid shuffling the same text twice.
    loss_if_different = F.nullif("learned", F.array_join("read.text", "")).alias(
        "learned"
    )
    conv_key = F.struct("conv_id").alias("conversation")
    conversations = parsed_turns.groupBy(conv_key).agg(
        F.sum(F.size("read")).alias("n_turns"),
        F.sum(F.length("learned")).alias("loss_chars"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sort_array(
            F.collect_list(F.struct("place", "read", loss_if_different))
        ).alias("turns"),
    )
    lines = F.transform(
        F.flatten("turns.read"),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    loss_texts = F.transform(
        "turns", lambda turn: F.coalesce(turn.learned, F.array_join(turn.read.text, ""))
    )
    return conversations.join(
        validate_turn_order(turns).select(conv_key, "*"), "conversation"
    ).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2(F.array_join(loss_texts, ""), 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents that pass the weighted rules as kept, unless too short or repetitive."""
    scored = score_quality(read_table(spark, data_dir, "documents"))
    n_words = F.col("n_words")
    base_failed = (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words)
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (F.col("kept") & ~base_failed).alias("kept"),
        "quality",
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the corpus from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def detect_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark passages, listing the matched items and locations."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return the page index."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return index_pages(read_warc(spark, warc_dir)).drop("url", "file", "offset")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and mark the first per group as kept."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def score_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Katz backoff model, holding out a seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = fit_katz_model(
        docs.filter(~held_out), new_scratch_path(spark, "katz-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return removal counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Return whether the document is in the one fold, out of `folds`, excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
