import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from curbflow.llm import queries, simhash
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_clashing_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_close_pairs(fingerprints: dict, max_distance: int) -> list:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    text_gen = TextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        text_gen.text(30_000),
        *(text_gen.text() for _ in range(20)),
    ]
    words = text_gen.words(400)
    for _ in range(40):
        words[text_gen.random.randrange(400)] = "Changed"
        texts += [" ".join(words)] * 2
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    actual = queries.near_duplicate_groups(spark, str(tmp_path)).collect()
    assert sorted(actual) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 10


@pytest.mark.parametrize("distance, bucket_size", [(3, 256), (3, 2), (4, 30), (1, 2)])
def test_skewed_buckets_preserve_components_without_emitting_all_pairs(
    spark, distance, bucket_size
):
    rng = random.Random(distance)
    fingerprints = set()
    for variable_bits in (range(10), range(28, 40), range(50, 64), range(0, 64, 2)):
        centre = rng.getrandbits(64)
        for _ in range(150):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
            )
    fingerprints = {value - 2**63: value - 2**63 for value in fingerprints}

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, distance, bucket_size).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )
    assert len(edges) < 3 * len(fingerprints)


def test_probes_and_labels_are_not_broadcast(spark, tmp_path):
    spark.range(2000).selectExpr(
        "id AS doc_id", "string(id) AS text", "xxhash64(id) AS fingerprint"
    ).write.parquet(path := str(tmp_path / "documents"))
    for transform in (simhash.link_fingerprints, simhash.group_near_duplicates):
        result = transform(spark.read.parquet(path))
        result.collect()
        assert not re.search(
            "BroadcastHashJoin.*Inner",
            result._jdf.queryExecution().executedPlan().toString(),
        )


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (TextGenerator(seed=seed).text() for seed in range(4))
    ids = [5, 5, None, 7, None, None, 9, 9, 3, 2]
    texts = [a, a, a, a.upper(), b, b, c, d, None, ""]
    docs = with_clashing_columns(make_documents(spark, texts, ids))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [(5, a), (None, b), (9, c), (9, d), (2, "")]
    )
    labels = (
        simhash.group_near_duplicates(docs).select("doc_id", "component_id").collect()
    )
    assert Counter(labels) == Counter(zip(ids, [5, 5, 5, 5, None, None, 9, 9, 2, 2]))


def test_empty_input_returns_no_groups(spark):
    assert simhash.group_near_duplicates(make_documents(spark, [])).collect() == []
