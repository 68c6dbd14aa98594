import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbflow.llm import queries
from curbflow.llm.corpus import read_corpus
from curbflow.llm.decontamination import (
    BenchmarkIndex,
    Settings,
    drop_contaminated,
    substring_edit_distance,
    find_leaks,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item: list, words: list) -> int:
    row = [0] * (len(words) + 1)
    for i, item_word in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(words):
            row.append(
                min(prev_row[j] + (word != item_word), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row)


def apply_random_edits(
    text_gen: TextGenerator, words: list[str], n_edits: int
) -> list[str]:
    words = list(words)
    for n_deleted, n_inserted in text_gen.random.choices(
        [(1, 1), (1, 0), (0, 1)], k=n_edits
    ):
        pos = text_gen.random.randrange(len(words))
        words[pos : pos + n_deleted] = text_gen.words(n_inserted)
    return words


@given(
    st.lists(st.integers(0, 3), max_size=8), st.lists(st.integers(0, 3), max_size=12)
)
def test_edit_distance_matches_reference(item, words):
    assert substring_edit_distance(
        np.array(item), np.array(words)
    ) == reference_edit_distance(item, words)


def test_index_has_no_false_positives_and_high_recall_against_brute_force():
    text_gen = TextGenerator()
    items = [text_gen.words(length) for length in (5, 6, 9, 14, 20, 23, 35, 60)]
    texts = [
        text_gen.words(text_gen.random.choice([0, 7]))
        + apply_random_edits(
            text_gen, item, text_gen.random.randint(0, len(item) // 5 + 2)
        )
        + text_gen.words(text_gen.random.choice([0, 7]))
        for item in items * 50
    ]
    index = BenchmarkIndex.build(
        pa.array(range(len(items))), pa.array(map(" ".join, items)), Settings()
    )
    matches = index.matches(pa.array(map(" ".join, texts))).to_pylist()
    actual = {
        (doc_id, match["item_id"], match["edits"])
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := reference_edit_distance(item, text)) <= len(item) // 5
    }
    assert (
        actual <= expected
        and len(actual) >= 0.98 * len(expected)
        and 200 < len(expected) < len(texts)
    )
    assert all(edits for _, _, edits in expected - actual)
    assert all(
        subindex.recall >= Settings().target_recall for subindex in index.by_size
    )


def test_long_items_match_in_full_regardless_of_edit_positions():
    text_gen = TextGenerator()
    items = [text_gen.words(length) for length in (65, 130, 400)]
    index = BenchmarkIndex.build(
        pa.array(range(4)),
        pa.array([*map(" ".join, items), text_gen.text(50_000)]),
        Settings(),
    )
    for item_id, item in enumerate(items):
        max_edits = len(item) // 5
        edited_texts = [
            text_gen.words(9)
            + apply_random_edits(text_gen, item, max_edits)
            + text_gen.words(9)
            for _ in range(5)
        ]
        leaks = [item, item[max_edits:], item[:-max_edits], *edited_texts]
        fragments = [
            item[max_edits + 1 :],
            item[: len(item) // 2] + text_gen.words(len(item)),
        ]
        actual = index.matches(pa.array(map(" ".join, leaks + fragments))).to_pylist()
        expected = [
            [
                {
                    "item_id": item_id,
                    "n_words": len(item),
                    "edits": reference_edit_distance(item, text),
                }
            ]
            for text in leaks
        ]
        assert actual == [*expected, [], []]


@pytest.mark.parametrize("block_bytes", [2**20, 700])
def test_finds_leaks_regardless_of_position_and_block_size(spark, block_bytes):
    text_gen = TextGenerator()
    first = text_gen.text(20)
    second = text_gen.text(40)
    chinese = "天地玄黄宇宙洪荒日月盈昃"
    rows = [
        (1, first),
        (1, first),
        (None, second),
        (3, None),
        (4, ""),
        (5, "a a a"),
        (6, chinese),
    ]
    benchmark = with_clashing_columns(spark.createDataFrame(rows, ITEMS_SCHEMA))
    contaminated = [
        f"{text_gen.text(400_000)} {first}",
        f"Q:{first.upper().replace(' ', ',  ')}!\n{second}",
        f"曰{chinese}也",
    ]
    halves = [" ".join(second.split()[:20]), " ".join(second.split()[20:])]
    texts = [*contaminated, contaminated[2], *halves, *EDGE_CASE_TEXTS]
    docs = with_clashing_columns(
        make_documents(spark, texts, [0, 1, None, None, *range(4, len(texts))])
    ).coalesce(1)

    settings = Settings(block_bytes=block_bytes)
    leaks = find_leaks(docs, benchmark, settings).collect()
    assert sorted(leaks, key=str) == [
        (0, 1, 20, 0),
        (1, 1, 20, 0),
        (1, None, 40, 0),
        *[(None, 6, 12, 0)] * 2,
    ]
    assert (
        sorted(drop_contaminated(docs, benchmark, settings).collect())
        == docs.collect()[4:]
    )


def test_short_items_require_exact_match_and_minimum_character_count(spark):
    # The items and texts are synthetic.
    short = "photosynthesis requires chlorophyll"
    thai = "แมวสีดำนอนหลับอยู่ใต้ต้นไม้ใหญ่หน้าบ้าน"
    benchmark = spark.createDataFrame(
        [(1, short), (2, thai), (3, "of the"), (4, short.title())], ITEMS_SCHEMA
    )
    contaminated = [
        "Photosynthesis,  REQUIRES chlorophyll!",
        f"วันนี้{thai}ของเรา",
        f"so {short} and {short} too",
    ]
    clean = [
        f"{short}s",
        f"a{short}",
        "photosynthesis requires",
        "chlorophyll",
        "one of the two",
        thai[:-1],
        None,
    ]
    docs = make_documents(spark, contaminated + clean).coalesce(1)
    expected = [(0, 1, 3, 0), (0, 4, 3, 0), (1, 2, 1, 0), (2, 1, 3, 0), (2, 4, 3, 0)]
    assert sorted(find_leaks(docs, benchmark).collect()) == expected
    assert [row.text for row in drop_contaminated(docs, benchmark).collect()] == clean


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    docs = make_documents(spark, ["a b c d e f", None])
    benchmark = spark.createDataFrame([(1, "a b c d e f")], ITEMS_SCHEMA)
    assert (
        find_leaks(docs.limit(0), benchmark).collect()
        == find_leaks(docs, benchmark.limit(0)).collect()
        == []
    )


def test_benchmark_leaks_query_finds_exactly_the_copied_items(spark, medium_data):
    docs, items = (
        read_corpus(spark, medium_data, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert (
        expected
        and {row[:2] for row in queries.benchmark_leaks(spark, medium_data).collect()}
        == expected
    )
