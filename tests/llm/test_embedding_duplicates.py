import math

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.embedding_duplicates import EmbeddingDeduplicator
from riskloom.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_e8
from tests.llm.support import smallest_reachable
from tests.support import assert_rows, table

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = smallest_reachable(range(len(vectors)), np.argwhere(adjacency).tolist())
    return [(n, int(adjacency[n].sum()), root, n == root) for n, root in roots.items()]


def test_nearest_e8_returns_closest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (3000, 8))
    nearest = nearest_e8(points)
    assert len(NEIGHBOUR_OFFSETS) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    assert ((points - nearest) @ NEIGHBOUR_OFFSETS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize(
    "n_vectors, dimension", [(10**3, 16), (10**6, 64), (10**9, 384)]
)
def test_recall_at_threshold_holds_across_dataset_sizes(n_vectors, dimension):
    rng = np.random.default_rng(1)
    lattice_hash = LatticeHash.design(n_vectors, 0.9, 0.995, 8, 0)
    vectors = normalize(rng.standard_normal((1000, dimension)))
    cell_pairs = zip(
        lattice_hash.cells(vectors),
        lattice_hash.cells(make_vectors_at_cosine(rng, vectors, 0.9)),
    )
    assert np.mean([bool(set(left) & set(right)) for left, right in cell_pairs]) > 0.98


@pytest.mark.parametrize("block_size", [1024, 8])
def test_clusters_and_chains_match_brute_force(spark, block_size):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((300, 64)))
    scaled_copies = np.repeat(base_vectors[:1], 40, axis=0) * rng.uniform(
        0.1, 9, (40, 1)
    )
    tight_cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[1:2], 60, axis=0), 0.998
    )
    loose_cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[2:3], 50, axis=0), 0.975
    )
    chain = [base_vectors[3:4]]
    for _ in range(15):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.935))
    vectors = rng.permutation(
        np.vstack([base_vectors, scaled_copies, tight_cluster, loose_cluster, *chain])
    )
    df = table(spark, SCHEMA, list(enumerate(vectors.tolist())))
    assert_rows(
        EmbeddingDeduplicator(block_size=block_size).find(df),
        brute_force_duplicates(vectors),
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(3)
    left_vectors = normalize(rng.standard_normal((600, 64)))
    right_vectors = make_vectors_at_cosine(
        rng, left_vectors, np.repeat([0.9001, 0.8999], 300)[:, None]
    )
    df = table(
        spark,
        SCHEMA,
        list(enumerate(np.vstack([left_vectors, right_vectors]).tolist())),
    )
    link_counts = [
        row.n_links for row in EmbeddingDeduplicator().find(df).sort("vec_id").collect()
    ]
    assert (
        sum(link_counts[:300]) >= 294
        and sum(link_counts[300:600]) == 0
        and link_counts[:600] == link_counts[600:]
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300, 0.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    df = table(
        spark, SCHEMA, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])]
    )
    result_df = EmbeddingDeduplicator().find(
        df.selectExpr("*", "1 AS id", "2 AS n_links")
    )
    expected_matches = [(20, 1, 20, True), (21, 1, 20, False), (21, 1, 20, False)]
    assert_rows(
        result_df, [(n, 0, n, True) for n in (*range(12), 22, None)] + expected_matches
    )


def test_empty_input_returns_no_groups(spark):
    assert EmbeddingDeduplicator().find(table(spark, SCHEMA, [])).count() == 0


def test_query_returns_one_row_per_vector(spark, data_root):
    result_df = queries.embedding_duplicate_groups(spark, str(data_root / "sf0.001"))
    input_rows = (
        queries.load(spark, str(data_root / "sf0.001"), "embeddings")
        .sort("vec_id")
        .collect()
    )
    assert_rows(
        result_df,
        brute_force_duplicates(np.array([row.embedding for row in input_rows])),
    )
