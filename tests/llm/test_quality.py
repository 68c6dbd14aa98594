import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbflow.llm import quality, quantile_sketch, queries
from curbflow.llm.corpus import read_corpus
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    run_sql_file,
    with_clashing_columns,
)


def test_metrics_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#  \n\t", k=rng.randrange(300))) for _ in range(200)
    ]
    boundary_texts = [
        " ".join(map(str, [*range(25), *range(25), *range(25, n_unique)]))
        for n_unique in (74, 75)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        *(TextGenerator().text(length) for length in (49, 50, 200_000)),
    ]
    pq.write_table(
        make_documents(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    expected = run_sql_file("quality_measures", str(tmp_path))
    assert_same_rows(
        queries.quality_verdicts(spark, str(tmp_path))
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_quality_filter_agrees_with_sample_labels(spark, medium_data):
    labels = read_corpus(spark, medium_data, "labels")
    evaluated = (
        queries.quality_verdicts(spark, medium_data).join(labels, "doc_id").toPandas()
    )
    assert not evaluated.kept[evaluated.base_failed].any()
    pass_rate = evaluated[~evaluated.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.05


@pytest.mark.parametrize("most_broadcast", [100, 0])
def test_outlier_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(quality, "MOST_BROADCAST_GROUPS", most_broadcast)
    text_gen = TextGenerator()

    def make_code_text() -> str:
        return text_gen.text().replace(" ", " #", 40)

    groups = {
        ("en", "news"): [text_gen.text() for _ in range(120)] + [make_code_text()] * 60,
        ("en", "code"): [make_code_text() for _ in range(50)],
        ("en", "rare"): [make_code_text(), text_gen.text()],
        (None, None): [make_code_text() for _ in range(50)] + [None, ""],
        (None, "rare"): [make_code_text()],
        ("de", "news"): [text_gen.text() for _ in range(100)],
        ("fr", None): [make_code_text(), text_gen.text()],
    }
    rows = [(None, text, *group) for group, texts in groups.items() for text in texts]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    filtered = quality.drop_low_quality(docs)
    counts = {
        (lang, source): count
        for lang, source, count in filtered.groupBy("lang", "source").count().collect()
    }
    assert filtered.columns == docs.columns and [counts[group] for group in groups] == [
        120,
        50,
        1,
        50,
        1,
        100,
        1,
    ]


def test_duplicate_line_threshold_adapts_to_source(spark):
    text_gen = TextGenerator()

    def make_multiline_text(n_duplicates: int) -> str:
        return "\n".join(
            f"{text_gen.text(12)}\nok" if i <= n_duplicates else text_gen.text(12)
            for i in range(20)
        )

    duplicate_counts = {
        "news": [0] * 60 + [1, 19],
        "lyrics": [0] * 50 + [6] * 10 + [1, 19],
    }
    rows = [
        (count, make_multiline_text(count), "en", source)
        for source, counts in duplicate_counts.items()
        for count in counts
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    dropped = docs.exceptAll(quality.drop_low_quality(docs)).collect()
    assert [(row.doc_id, row.source) for row in dropped] == [(19, "news")]


def test_allows_chance_repetition_in_long_text_but_drops_repetitive_short_text(spark):
    text_gen = TextGenerator()
    repeated_text = text_gen.text(35)
    texts = [
        text_gen.text(20_000),
        f"{repeated_text} {text_gen.text(130)} {repeated_text}",
        *(text_gen.text(200) for _ in range(60)),
    ]
    dropped = (
        quality.evaluate_quality(make_documents(spark, texts))
        .where("NOT kept")
        .select("doc_id", "outliers")
    )
    assert dropped.collect() == [(1, ["repeated_words"])]


def test_handles_empty_input_and_all_null_texts(spark):
    assert quality.evaluate_quality(make_documents(spark, [])).collect() == []
    evaluated = quality.evaluate_quality(
        make_documents(spark, [None, None], [1, 1])
    ).select("doc_id", "base_failed", "kept")
    assert evaluated.collect() == [(1, True, False)] * 2


def test_merged_sketches_estimate_global_quantiles(spark):
    values = np.concatenate(
        [np.zeros(150), np.random.default_rng(0).lognormal(0, 2, 850)]
    )
    rows = [("all", i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    df = spark.createDataFrame(rows, "a string, part int, x double")
    merged = quantile_sketch.merge(
        quantile_sketch.build_sketch(df, ["a", "part"], "x"), ["a"]
    )
    assert sorted(merged.collect()) == sorted(
        quantile_sketch.build_sketch(df, ["a"], "x").collect()
    )
    (actual,) = quantile_sketch.estimate_quantiles(
        merged, ["a"], low=0.1, middle=0.5, top=1.0
    ).collect()
    assert actual[1:] == pytest.approx(
        [1000, *np.quantile(values, [0.1, 0.5, 1], method="inverted_cdf")], rel=0.0101
    )
