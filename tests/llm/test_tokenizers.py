"""Test token counts and byte-level BPE against the reference tokenizer libraries."""

from collections import Counter

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm import pretokens
from skyledger.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from skyledger.llm.queries import COUNTING_TOKENIZER, ENCODING_RANKS, tokenizer_file
from skyledger.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    count_by_columns,
)

# A broad sample of code points, including some assigned only in the latest Unicode versions.
UNICODE_SAMPLE = "".join(
    f"{chr(c)}'s" for c in range(1, 0x34000, 41) if not 0xD800 <= c < 0xE000
)
ROWS = [
    *EDGE_CASE_ROWS,
    (50, UNICODE_SAMPLE),
    *((i, generate_text(i, 60, "abé 's\n1.▁")) for i in range(40)),
]


@pytest.fixture(autouse=True)
def several_shards(monkeypatch):
    monkeypatch.setattr(pretokens, "BLOCK_BYTES", 50_000)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(tokenizer_file(ENCODING_RANKS))


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, "piece_bpe_32k.model"])
def test_token_counts_match_reference_library(spark, name):
    path = tokenizer_file(name)
    encode = load_reference_encoder(path)
    counts_df = count_tokens(
        make_documents_df(spark, ROWS, "n_tokens", "block"),
        PieceCounter.from_file(path),
    )
    assert count_by_columns(counts_df) == Counter(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in ROWS
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", ENCODING_RANKS])
def test_rejects_tokenizer_without_exact_count_support(name):
    with pytest.raises(ValueError):
        PieceCounter.from_file(tokenizer_file(name))


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encoded_df = encode_documents(
        make_documents_df(spark, ROWS, "token_ids", "shard"), vocabulary
    )
    decoded_df = decode_documents(encoded_df, vocabulary)
    assert count_by_columns(decoded_df, "doc_id", "token_ids", "decoded") == Counter(
        (
            doc_id,
            tuple(reference_encoding.encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in ROWS
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    token_id_lists = [
        [a_id, a_id],
        [],
        None,
        [a_id, None],
        [-1],
        [vocabulary.largest_id + 1],
        [a_id],
    ]
    encoded_df = spark.createDataFrame(
        [(ids, 0) for ids in token_id_lists], "token_ids array<int>, decoded int"
    )
    decoded = [
        row.decoded
        for row in decode_documents(encoded_df.coalesce(1), vocabulary).collect()
    ]
    assert decoded == [b"aa", b"", None, None, None, None, b"a"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_text_has_no_tokens(spark, vocabulary, rows):
    docs_df = make_documents_df(spark, rows)
    counter = PieceCounter.from_file(tokenizer_file(COUNTING_TOKENIZER))
    assert count_tokens(docs_df, counter).collect() == [(1, 0, 0)] * len(rows)
    decoded_df = decode_documents(encode_documents(docs_df, vocabulary), vocabulary)
    assert decoded_df.collect() == [(1, 0, [], b"")] * len(rows)


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
