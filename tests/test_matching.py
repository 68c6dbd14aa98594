"""Tests for matching seekers to offers on dense inputs."""

from curbflow.operators import regions
from curbflow.operators.matching import match_nearby
from tests.shuffles import measure_shuffle_bytes
from tests.test_nearest import generate_dense_inputs
from tests.test_operators import (
    OFFER_SCHEMA,
    SEEKER_SCHEMA,
    assert_maximal_matching,
    generate_clustered_inputs,
    find_candidate_pairs,
)


def test_dense_matching_does_not_shuffle_candidate_pairs(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert (
        measure_shuffle_bytes(
            spark, lambda: match_nearby(*generate_dense_inputs(spark, 4000), 400, 600)
        )
        < 4000 * 150
    )


def test_matching_is_maximal_in_oversized_regions(spark, monkeypatch):
    monkeypatch.setattr(regions, "REGION_ROWS", 40)
    seekers, offers = generate_clustered_inputs(400)
    input_dfs = spark.createDataFrame(seekers, SEEKER_SCHEMA), spark.createDataFrame(
        offers, OFFER_SCHEMA
    )
    candidate_pairs = {
        (seeker, offer)
        for seeker, _, offer, _ in find_candidate_pairs(seekers, offers, 400)
    }
    assert_maximal_matching(
        match_nearby(*input_dfs, 400, 100, lane_width=4).collect(), candidate_pairs
    )
