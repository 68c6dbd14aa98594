import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from curbflow.llm import queries
from curbflow.llm.corpus import read_corpus, tokenizer_path
from curbflow.llm.token_counts import (
    ATTRIBUTION_RULES,
    ByteRanks,
    count_tokens,
    concat_fields_with_sections,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteRanks.load(tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def spans():
    """Return a function that gets reference token offsets from Hugging Face tokenizers with the same vocabulary."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_section_token_counts_match_brute_force(spark, vocabulary, spans, rule):
    rng, rows, expected = random.Random(0), [], []
    for doc_id, text in enumerate(
        [*filter(None, EDGE_CASE_TEXTS), TextGenerator().text(200)] * 3
    ):
        bounds = sorted(
            [0, len(text), *rng.choices(range(len(text)), k=len(text) // 3)]
        )
        rows.append(
            (doc_id, text, [("part", end - start) for start, end in pairwise(bounds)])
        )
        token_counts, crossing_counts = Counter(), Counter()
        for token_start, token_end in spans(text):
            overlaps = {
                i: min(token_end, end) - max(token_start, start)
                for i, (start, end) in enumerate(pairwise(bounds))
            }
            candidates = [i for i in overlaps if overlaps[i] > 0]
            section = {
                "first": candidates[0],
                "last": candidates[-1],
                "largest_overlap": max(candidates, key=overlaps.get),
            }[rule]
            token_counts[section] += 1
            crossing_counts[section] += len(candidates) > 1
        expected += [
            (
                doc_id,
                i,
                "part",
                *span,
                token_counts[i],
                crossing_counts[i],
                token_counts.total(),
            )
            for i, span in enumerate(pairwise(bounds))
        ]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, parts array<struct<name: string, length: int>>"
    )
    assert (
        sorted(
            count_tokens(docs, vocabulary, sections=col("parts"), rule=rule).collect()
        )
        == expected
    )


def test_lines_cover_each_document_and_sum_to_its_token_count(spark, small_data, spans):
    counts_by_doc = (
        queries.line_token_counts(spark, small_data)
        .toPandas()
        .sort_values("section")
        .groupby("doc_id")
    )
    for doc in read_corpus(spark, small_data).collect():
        lines = counts_by_doc.get_group(doc.doc_id)
        assert lines.start.tolist() == [
            0,
            *accumulate(len(line) + 1 for line in doc.text.split("\n")[:-1]),
        ]
        assert {lines.n_tokens.sum(), *lines.doc_tokens} == {len(spans(doc.text))}


def test_fields_are_concatenated_before_encoding(spark, vocabulary):
    docs = spark.createDataFrame(
        [(1, "some", None, "thing new")],
        "doc_id int, title string, lead string, body string",
    )
    counts = count_tokens(
        docs,
        vocabulary,
        *concat_fields_with_sections(["title", "lead", "body"], separator=""),
    )
    actual = counts.select("name", "n_tokens", "n_crossing").collect()
    assert actual == [("title", 0, 0), ("lead", 0, 0), ("body", 2, 1)]


def test_counts_all_tokens_when_sections_are_incomplete_or_out_of_bounds(
    spark, vocabulary
):
    section_specs = [
        None,
        [],
        [None, ("a", None), ("b", -4), ("c", 3)],
        [("a", 2**63 - 1), ("b", 2**63 - 1)],
    ]
    schema = (
        "doc_id int, text string, parts array<struct<name: string, length: bigint>>"
    )
    docs = spark.createDataFrame(
        [
            (doc_id, "one two", sections)
            for doc_id, sections in enumerate(section_specs)
        ],
        schema,
    )
    counts = count_tokens(docs, vocabulary, sections=col("parts")).where("n_tokens > 0")
    assert counts.select("doc_id", "name", "end", "n_tokens").collect() == [
        (0, None, 7, 2),
        (1, None, 7, 2),
        (2, "c", 3, 1),
        (2, None, 7, 1),
        (3, "a", 7, 2),
    ]


def test_handles_null_duplicate_and_large_rows_and_empty_input(spark, vocabulary):
    docs = with_clashing_columns(
        make_documents(
            spark, [None, "hi", "hi", " " * 2_500_000 + "a"], [None, 1, 1, 2]
        )
    )
    counts = count_tokens(docs, vocabulary).select("doc_id", "n_tokens")
    assert counts.collect() == [(None, 0), (1, 1), (1, 1), (2, 2_500_000)]
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
    with pytest.raises(ValueError, match="largest_overlap"):
        count_tokens(docs, vocabulary, rule="nearest")
