"""Test connected components and document and embedding deduplication against brute force."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tillwise.llm import minhash
from tillwise.llm.components import connected_components
from tillwise.llm.embedding_dedup import (
    EmbeddingIndexSettings,
    find_embedding_duplicates,
)
from tillwise.llm.minhash import MinHashSettings, find_near_duplicates
from tillwise.llm.quantiser import Quantiser


def test_connected_components_handles_chains_and_hubs(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[200:330]),
    ]
    edges += [*zip(nodes[340:400:2], nodes[341:400:2]), edges[0]]
    edges_df = spark.createDataFrame(edges, "left long, right long")
    actual = dict(connected_components(edges_df).collect())
    assert [actual.get(node, node) for node in range(400)] == brute_force.components(
        400, edges
    )


@pytest.mark.parametrize(
    "settings",
    [
        MinHashSettings(),
        MinHashSettings(
            shingle_words=4, tile_documents=5, tile_shingles=400, crowd_tiles=2
        ),
    ],
)
def test_near_duplicates_match_brute_force(spark, settings):
    rng = random.Random(1)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    texts = [replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(80)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 16))}" for _ in range(60)
    ]
    texts.append(generate_text(rng, 100, "xb"))
    for _ in range(25):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\nTWO ",
        "one two one",
        "é",
        "É",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(documents(spark, texts), settings)
    expected = brute_force.near_duplicates(texts, settings.shingle_words)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept", key="row.doc_id"
    ) == [
        (size, component, component == doc_id)
        for doc_id, (size, component) in enumerate(expected)
    ]


def test_large_duplicate_and_boilerplate_groups_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = generate_text(rng, 130)
    boilerplate = generate_text(rng, 70)
    texts = [f"{boilerplate} {generate_text(rng, 30, 'xb')}" for _ in range(3000)]
    texts += [*(replace_random_words(rng, original, 2) for _ in range(3000)), original]
    candidate_counts = []
    original_links = minhash._links
    monkeypatch.setattr(
        minhash,
        "_links",
        lambda *args: candidate_counts.append(args[0].count()) or original_links(*args),
    )
    result_df = find_near_duplicates(
        documents(spark, texts), MinHashSettings(tile_documents=16, crowd_tiles=1)
    )
    assert collect_by_id(result_df, "component_id", key="row.doc_id") == [
        *range(3000),
        *[3000] * 3001,
    ]
    assert sum(candidate_counts) < 5 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    sizes = zip("aabb", (54, 44, 54, 43))
    texts = [" ".join(f"{prefix}{i}" for i in range(count)) for prefix, count in sizes]
    result_df = find_near_duplicates(documents(spark, texts))
    assert collect_by_id(result_df, "component_id", key="row.doc_id") == [0, 0, 2, 3]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    texts = ["a b", "a b", "c d", "a b", "e f", None]
    rows = find_near_duplicates(
        documents(spark, texts, [7, 7, 7, None, None, -3])
    ).collect()
    retained_rows = {(*row.row, row.component_id) for row in rows if row.kept}
    assert (len(rows), sum(row.kept for row in rows)) == (6, 4)
    assert retained_rows == {
        (7, "a b", 7),
        (7, "c d", 7),
        (None, "e f", None),
        (-3, None, -3),
    }


def _create_embeddings_df(spark, vectors, labels):
    columns = {
        "vec_id": pa.array(range(len(vectors))),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def _make_clusters():
    rng = np.random.default_rng(2)
    cluster_ids = np.concatenate([np.zeros(500, int), rng.integers(1, 400, 1000)])
    vectors = (
        rng.normal(size=(400, 64))[cluster_ids] + rng.normal(size=(1500, 64)) * 0.14
    )
    vectors[::50] = vectors[1::50]
    labels = rng.integers(0, 2, 1500)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(1500, dtype=bool)
    )
    return vectors.tolist(), labels.tolist(), adjacency


def test_exhaustive_probing_finds_all_duplicate_pairs(spark):
    vectors, labels, adjacency = _make_clusters()
    settings = EmbeddingIndexSettings(probe_deviations=math.inf, tile_vectors=64)
    result_df = find_embedding_duplicates(
        _create_embeddings_df(spark, vectors, labels), settings
    )
    expected = zip(
        adjacency.sum(axis=1), brute_force.components(1500, zip(*adjacency.nonzero()))
    )
    assert collect_by_id(
        result_df, "n_links", "component_id", key="row.vec_id"
    ) == list(expected)


def test_default_probing_has_high_recall_near_threshold(spark):
    vectors, labels, adjacency = _make_clusters()
    result_df = find_embedding_duplicates(_create_embeddings_df(spark, vectors, labels))
    link_counts = np.array(collect_by_id(result_df, "n_links", key="row.vec_id"))
    assert (link_counts <= adjacency.sum(axis=1)).all()
    assert link_counts[500:].sum() >= 0.99 * adjacency[500:].sum() > 300
    assert link_counts.sum() >= 0.99 * adjacency.sum()


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, -math.inf]]
    valid = [
        [1.0, 0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [2.0, 0.0, 0.1],
    ]
    vectors = [*valid, *invalid, *invalid, [1.0, 0.0], [1.0, 0.0]]
    result_df = find_embedding_duplicates(
        _create_embeddings_df(spark, vectors, [1] * 17 + [None] * 2)
    )
    assert collect_by_id(result_df, "n_links", "component_id", key="row.vec_id") == [
        *[(2, 0)] * 3,
        *[(1, 3)] * 2,
        *((0, vec_id) for vec_id in range(5, 19)),
    ]


def test_distance_error_is_bounded_by_quantisation_error():
    points = np.random.default_rng(3).normal(size=(2000, 20))
    quantiser = Quantiser.fit(points, lists=4, subspaces=6, seed=0)
    list_ids, codes, errors = quantiser.encode(points)
    exact_distances = np.linalg.norm(points[:30, None] - points[list_ids == 1], axis=2)
    approx_distances = quantiser.distances(points[:30], 1, codes[list_ids == 1])
    assert (
        abs(approx_distances - exact_distances) <= errors[list_ids == 1] + 1e-9
    ).all()
    assert errors.mean() < exact_distances.mean() / 4
