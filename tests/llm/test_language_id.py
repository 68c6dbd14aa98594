import pytest

from curbflow.llm import queries, sampling
from curbflow.llm.corpus import read_corpus
from curbflow.llm.language_id import LanguageModel, fit_languages, identify_language
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)

SOFT = "ba de ki lo mu na pe ri so tu va ze"
HARD = "schr akt öff urg ich tz ëx qw yp"


@pytest.fixture(scope="module")
def model(spark):
    soft_gen = TextGenerator(SOFT)
    hard_gen = TextGenerator(HARD)
    labelled = [(soft_gen.text(), "soft") for _ in range(80)] + [
        (hard_gen.text(), "hard") for _ in range(40)
    ]
    labelled += [
        (hard_gen.text(), None),
        (None, "void"),
        ("123", "digits"),
        *labelled[:1] * 100,
    ]
    return fit_languages(
        spark.createDataFrame(
            [(None, text, lang, None) for text, lang in labelled], DOCUMENTS_SCHEMA
        )
    )


def test_classifies_full_text_and_rejects_low_margin_predictions(spark, model):
    soft_gen = TextGenerator(SOFT, 1)
    hard_gen = TextGenerator(HARD, 1)
    texts = [
        soft_gen.text(12).upper(),
        hard_gen.text(12),
        f"{soft_gen.text(300)} {hard_gen.text(300_000)}",
        "совсем другой язык",
    ]
    predictions = sorted(
        identify_language(
            with_clashing_columns(make_documents(spark, texts)), model
        ).collect()
    )
    assert list(model.dictionaries) == ["hard", "soft"]
    assert [row.language for row in predictions] == ["soft", "hard", "hard", "und"]
    assert [0.5 < row.score < 1 for row in predictions] == [
        True,
        True,
        True,
        False,
    ] and predictions[3].best_language != "und"


def test_mixed_text_gets_majority_language_despite_few_distinct_words(spark, model):
    soft_gen = TextGenerator(SOFT, 3)
    hard_gen = TextGenerator(HARD, 3)
    texts = [
        " ".join(
            majority_gen.random.choices(majority_gen.vocabulary[:60], k=5000)
            + minority_gen.words(600)
        )
        for majority_gen, minority_gen in [(soft_gen, hard_gen), (hard_gen, soft_gen)]
    ]
    predictions = sorted(
        identify_language(make_documents(spark, texts), model).collect()
    )
    assert [row.language for row in predictions] == ["soft", "hard"]


def test_handles_non_alphabetic_text_null_ids_duplicates_and_empty_input(spark, model):
    docs = make_documents(spark, [None, "", "12 + 3 ²", "12 + 3 ²"], [None, 1, 2, 2])
    assert identify_language(docs, model).collect() == [
        (doc_id, "und", "und", 0, 0) for doc_id in (None, 1, 2, 2)
    ]
    assert identify_language(docs.limit(0), model).collect() == []


def test_handles_tied_single_language_and_empty_models(spark, model):
    docs = make_documents(spark, [TextGenerator(SOFT, 2).text()])
    dictionary = model.dictionaries["soft"]
    models = [
        LanguageModel({"a": dictionary, "b": dictionary}),
        LanguageModel({"a": dictionary}),
        fit_languages(docs.limit(0)),
    ]
    assert [identify_language(docs, variant).first()[1:3] for variant in models] == [
        ("und", "a"),
        ("a", "a"),
        ("und", "und"),
    ]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different labels"):
        fit_languages(
            spark.range(sampling.MAX_LABELS + 1).selectExpr(
                "string(id) AS lang", "'a' AS text"
            )
        )


def test_held_out_accuracy_on_the_sample(spark, medium_data):
    predictions = (
        queries.language_predictions(spark, medium_data)
        .join(read_corpus(spark, medium_data), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        0.2 < len(held_out) / len(predictions) < 0.3
        and (held_out.lang_pred == held_out.lang).mean() > 0.98
    )
    assert predictions.score.between(0, 1).all()
