from collections import Counter

import pytest

import corpus_pipeline
from curbflow.folders import Folder
from curbflow.llm.__main__ import main
from curbflow.llm.corpus import read_corpus
from curbflow.scratch import materialize, new_scratch_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)


def test_each_stage_drops_only_expected_documents(spark, medium_data):
    text_gen = TextGenerator()
    labelled = read_corpus(spark, medium_data).join(
        read_corpus(spark, medium_data, "labels"), "doc_id"
    )
    toxic = (
        labelled.filter("toxic = 1 AND quality = 1 AND lang = 'en'")
        .orderBy("n_chars")
        .tail(1)[0]
        .text
    )
    item = read_corpus(spark, medium_data, "benchmark").first().text
    clean = [text_gen.text(length) for length in (20_000, *[200] * 60)]
    dropped_by_stage = [
        [toxic],
        [*EDGE_CASE_TEXTS, text_gen.text().replace(" ", " | ")],
        [clean[1].upper()],
        [f"{text_gen.text()} {item}"],
    ]
    texts = clean + [text for dropped in dropped_by_stage for text in dropped]
    docs = with_clashing_columns(
        make_documents(
            spark, texts, [None, *range(1, len(texts))], lang=None, source=None
        )
    )

    for (_, stage), dropped in zip(corpus_pipeline.STAGES, dropped_by_stage):
        input_docs, docs = docs, materialize(stage(spark, docs, medium_data))
        assert docs.dtypes == input_docs.dtypes
        assert Counter(docs.collect()) == Counter(
            row for row in input_docs.collect() if row.text not in dropped
        )
    encoded = corpus_pipeline.tokenise(spark, docs, medium_data).collect()
    assert sorted(
        row.decoded.replace(" ", "").replace("</w>", " ").strip() for row in encoded
    ) == sorted(clean)


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, small_data, stage):
    assert (
        stage(spark, read_corpus(spark, small_data).limit(0), small_data).collect()
        == []
    )


def test_pipeline_keeps_most_documents_without_duplicates_and_leaves_one_scratch_table(
    spark, small_data
):
    scratch = Folder(spark, new_scratch_path(spark, "any").rpartition("/")[0])
    existing_tables = set(scratch.names())
    ids = [row.doc_id for row in corpus_pipeline.run(spark, small_data).collect()]
    assert (
        len(ids) == len(set(ids))
        and 0.5 < len(ids) / read_corpus(spark, small_data).count() < 0.9
    )
    assert len(set(scratch.names()) - existing_tables) == 1


def test_cli_writes_job_output(spark, small_data, tmp_path):
    main(["chat_windows", small_data, str(tmp_path / "windows")], spark)
    output_df = spark.read.parquet(str(tmp_path / "windows"))
    input_df = read_corpus(spark, small_data, "conversations")
    assert set(output_df.select("conv_id").collect()) == set(
        input_df.select("conv_id").collect()
    )
