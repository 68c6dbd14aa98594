import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbflow.llm import bpe, queries
from curbflow.llm.batches import BatchCache
from curbflow.llm.corpus import read_corpus, tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(tokenizer_path(queries.WORD_VOCABULARY))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TextEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.WORD_VOCABULARY))


def assert_same_encoding(encoder, reference_tokenizer, texts: list[str]) -> None:
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        text
        for text, a, b in zip(texts, encoder(pa.array(texts)).to_pylist(), expected)
        if a != b
    ] == []


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.text("aeht!.'s ", max_size=40) | st.text("oh", max_size=40),
        min_size=1,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(encoder, library, texts):
    assert_same_encoding(encoder, library, texts)


def test_token_ids_match_reference_for_latin_characters_and_concatenated_tokens(
    encoder, library, vocabulary
):
    subwords = [token.removesuffix("</w>") for token in vocabulary.tokens[::5]]
    char_texts = [f"{char}a{char}{char}'S {char}" for char in map(chr, range(0x400))]
    assert_same_encoding(
        encoder,
        library,
        char_texts + [a + b for a, b in zip(subwords, reversed(subwords))],
    )


def test_token_digests_match_reference(spark, small_data, tmp_path, library):
    texts = [
        row.text for row in read_corpus(spark, small_data).collect()
    ] + EDGE_CASE_TEXTS
    texts += [TextGenerator().text(400_000), "ab" * 20_000]
    with_clashing_columns(make_documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = sorted(queries.token_digests(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert row[1:] == (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )


def test_encode_handles_null_ids_duplicate_rows_and_empty_input(spark, vocabulary):
    docs = make_documents(spark, ["A", "A", None], [1, 1, None])
    assert bpe.encode_documents(docs, vocabulary).collect() == [
        (1, [320], 1),
        (1, [320], 1),
        (None, [], 0),
    ]
    assert bpe.encode_documents(docs.limit(0), vocabulary).collect() == []


def test_decode_skips_invalid_token_ids(spark, vocabulary):
    df = spark.createDataFrame(
        [([320, None, -1, 10**6, 49407],), ([],), (None,)], "ids array<int>"
    )
    assert [text for (text,) in df.select(bpe.decode("ids", vocabulary)).collect()] == [
        "a</w> <|endoftext|>",
        "",
        "",
    ]


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary.load(tokenizer_path("byte_bpe_50k.json"))


def test_batch_cache_is_cleared_when_full():
    misses = []
    cache = BatchCache(lambda keys: misses.extend(keys) or map(len, keys), capacity=100)
    assert [cache(keys) for keys in (["a", "bb"], ["bb", "ccc"], ["a"])] == [
        [1, 2],
        [2, 3],
        [1],
    ]
    assert misses == ["a", "bb", "ccc", "a"]
