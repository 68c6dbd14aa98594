import numpy as np
import pytest

from curbflow.llm import queries, sampling, toxicity
from curbflow.llm.corpus import in_fold, read_corpus
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)

# Synthetic insults for testing.
INSULTS = ["grunthog", "slimewart", "blockwit", "foulgrub"]


def make_toxic_text(text_gen: TextGenerator, length: int = 100) -> str:
    words = text_gen.words(length)
    for pos in text_gen.random.sample(range(length), 3):
        words[pos] = text_gen.random.choice(INSULTS)
    return " ".join(words)


def make_labels(spark, values: list):
    return spark.createDataFrame(list(enumerate(values)), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    text_gen = TextGenerator()
    texts = [
        make_toxic_text(text_gen) if i % 4 == 0 else text_gen.text() for i in range(240)
    ]
    labels = make_labels(
        spark, [int(i % 4 == 0) for i in range(240)] + [1] * 100 + [None, 0]
    )
    return toxicity.fit_toxicity(
        with_clashing_columns(
            make_documents(spark, texts + texts[:1] * 100 + ["x", None])
        ),
        labels,
    )


def test_classifies_unseen_texts_including_toxicity_at_end_of_long_text(spark, model):
    text_gen = TextGenerator(seed=1)
    clean = [
        *EDGE_CASE_TEXTS,
        text_gen.text(200_000),
        *(text_gen.text() for _ in range(50)),
    ]
    toxic = [
        f"{text_gen.text(200_000)} {make_toxic_text(text_gen)}",
        "You SLIMEWART, blockwit!",
    ]
    toxic += [make_toxic_text(text_gen) for _ in range(50)]
    scored = sorted(
        toxicity.score_toxicity(make_documents(spark, clean + toxic), model).collect()
    )
    assert [row.predicted for row in scored] == [0] * len(clean) + [1] * len(toxic)
    assert all(0 <= row.score <= 1 for row in scored)


def test_duplicate_toxic_texts_do_not_add_benign_words_to_toxic_dictionary(model):
    assert sorted(model.toxic_dictionary.decode().split()) == sorted(INSULTS)


def test_filtering_preserves_null_ids_duplicates_and_extra_columns(spark, model):
    docs = with_clashing_columns(
        make_documents(
            spark, [None, "ba", "ba", make_toxic_text(TextGenerator())], [None, 1, 1, 2]
        )
    )
    assert toxicity.drop_toxic(docs, model).collect() == docs.collect()[:3]
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_window_ends_at_word_limit_or_document_boundary():
    model = toxicity.ToxicityModel(
        b"", b"", window_words=3, least_saving=2, most_saving=4
    )
    savings = np.array([9, 1, 3, 0, 0, 2] + [4, -5, 0, 3])
    assert model.worst_windows(savings, np.array([0, 6, 6, 10])).tolist() == [7, 0, 4]


@pytest.mark.parametrize("values", [[], [0, 0], [1, None]])
def test_predicts_non_toxic_when_training_labels_lack_a_class(spark, values):
    docs = make_documents(spark, ["grunthog", None])
    model = toxicity.fit_toxicity(docs, make_labels(spark, values))
    assert sorted(toxicity.score_toxicity(docs, model).collect()) == [
        (0, 0.0, 0),
        (1, 0.0, 0),
    ]


def test_fits_on_two_empty_texts(spark):
    docs = make_documents(spark, ["", None])
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, make_labels(spark, [0, 1]))
    )
    assert [row.score for row in scored.collect()] == pytest.approx([0.5, 0.5])


def test_sample_is_bounded_and_class_balanced(spark):
    df = spark.range(30_000).selectExpr("id", "id % 30 = 0 AS label")
    sample = sampling.draw(df, "id", sampling.count_labels(df), 400).collect()
    assert 340 < len(sample) <= 400 and 160 < sum(row.label for row in sample) < 240


def test_predicts_held_out_labels_without_label_leakage(spark, medium_data, tmp_path):
    labels = read_corpus(spark, medium_data, "labels")
    scored = queries.toxicity_scores(spark, medium_data).cache()
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([row.predicted == row.toxic for row in held_out]) >= 0.95
    assert np.mean([row.predicted for row in held_out if row.toxic]) >= 0.6

    read_corpus(spark, medium_data).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.filter(~in_fold(0, 5)).write.parquet(f"{tmp_path}/labels.parquet")
    assert sorted(queries.toxicity_scores(spark, str(tmp_path)).collect()) == sorted(
        scored.collect()
    )
