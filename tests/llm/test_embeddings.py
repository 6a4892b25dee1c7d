"""Tests comparing embedding deduplication and nearest-neighbour search with brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tallyhouse.llm import queries
from tallyhouse.llm.embedding_dedup import (
    QuantizedVectors,
    cluster_embeddings,
    replicate_to_nearby_tiles,
)
from tallyhouse.llm.neighbours import (
    GRID_STEP,
    KdPartitioner,
    VectorIndex,
    KdTree,
    SearchParams,
    chi_square_quantile,
    find_nearest_neighbours,
)
from tallyhouse.llm.vectors import get_vectors_by_id
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.corpora import reference_components, create_embeddings_df

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count: int, dimension: int) -> np.ndarray:
    """Generate clusters with cosine similarity near 0.95. A third of the vectors are identical."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, dimension))[rng.integers(12, size=count)]
    vectors = centres + rng.normal(scale=0.25, size=(count, dimension))
    vectors[::3] = vectors[1]
    return vectors


def tight_clusters(spark) -> DataFrame:
    """Create a DataFrame of 4,000 vectors in 16 well-separated clusters."""
    rng = np.random.default_rng(3)
    vectors = np.tile(rng.normal(size=(16, 8)), (250, 1)) + rng.normal(
        0, 0.02, (4000, 8)
    )
    return get_vectors_by_id(create_embeddings_df(spark, enumerate(vectors.tolist())))


@pytest.mark.parametrize(
    ("block_rows", "dimension"), [(300, 24), (10_000, 24), (60, 3)]
)
def test_clusters_match_brute_force(spread_out, block_rows, dimension):
    vectors = generate_clustered_vectors(1700, dimension)
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    clusters_df = cluster_embeddings(
        create_embeddings_df(spread_out, enumerate(vectors.tolist())), 0.95, block_rows
    )
    assert_rows(
        clusters_df,
        [
            (i, adjacency[i].sum() - 1, root, i == root)
            for i, root in components.items()
        ],
    )


def test_vectors_are_not_replicated_to_distant_tiles(spark):
    replicated_df = replicate_to_nearby_tiles(
        tight_clusters(spark), 0.95, block_rows=100, max_pivots=40
    )
    assert replicated_df.count() < 4000 * 40 / 4


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_quantized_bound_keeps_all_matches_and_prunes_dissimilar_pairs(dimension):
    vectors = normalize_vectors(generate_clustered_vectors(300, dimension)[1::3] ** 3)
    indices = np.arange(len(vectors))
    cosines = vectors @ vectors.T
    for threshold in np.quantile(cosines, [0.8, 0.95, 0.98], method="nearest"):
        candidates = np.zeros(cosines.shape, bool)
        candidates[
            QuantizedVectors(vectors).possibly_above(indices, indices, threshold)
        ] = True
        assert candidates[cosines >= threshold].all()
        assert not candidates[cosines < threshold - 0.3].any()


def test_invalid_vectors_form_singleton_clusters(spark):
    rows = [
        *enumerate(INVALID_VECTORS * 2),
        *[
            (20, [1e300, 1e300]),
            (21, [1e-300, 1e-300]),
            (21, [1e-300, 1e-300]),
            (21, None),
        ],
        *[(22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])],
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(2 * len(INVALID_VECTORS)), 22)
    ]
    expected = [*singletons, (20, 1, 20, True), (21, 1, 20, False)]
    assert_rows(cluster_embeddings(create_embeddings_df(spark, rows)), expected)


def test_near_duplicates_query_matches_reference_sql(spark, tmp_path):
    vectors = pa.array(
        [*generate_clustered_vectors(150, 16).tolist(), *INVALID_VECTORS],
        pa.list_(pa.float32()),
    )
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_near_duplicates(spark, str(tmp_path))
    assert_matches_sql(result_df, queries.EMBEDDING_NEAR_DUPLICATES_SQL, str(tmp_path))


def compute_recall(neighbours: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5 after validating the scores and their ranking."""
    cosines = normalize_vectors(vectors) @ normalize_vectors(vectors).T
    np.fill_diagonal(cosines, -2)
    neighbours = sorted(neighbours)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert neighbours == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    exact_scores = [cosines[row.query_id, row.vec_id] for row in neighbours]
    assert [row.score for row in neighbours] == pytest.approx(exact_scores, abs=1e-12)
    fifth_best_scores = np.sort(cosines, axis=1)[:, -5]
    return np.mean(
        [row.score >= fifth_best_scores[row.query_id] - 1e-12 for row in neighbours]
    )


def test_neighbours_query_recall(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    neighbours = queries.embedding_neighbours(spark, large_sample).collect()
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 50)) >= 0.9


def test_recall_over_many_blocks(spread_out):
    vectors = generate_clustered_vectors(3000, 32)
    df = create_embeddings_df(spread_out, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        df.where("vec_id % 4 = 0"), df, block_rows=600
    ).collect()
    assert compute_recall(neighbours, vectors, range(0, 3000, 4)) >= 0.95
    assert [row.vec_id for row in sorted(neighbours) if row.query_id == 12] == [
        0,
        1,
        3,
        6,
        9,
    ]


def test_query_probes_only_blocks_within_search_radius(spark):
    vectors_df = tight_clusters(spark)
    index = VectorIndex(
        vectors_df, SearchParams(5, 12, 21.0, 0), block_rows=100, sample_rows=2000
    )
    queries_df = index.located(vectors_df.where("vec_id < 100")).selectExpr(
        "*", "0.999D AS bar"
    )
    assert index.further_visits(queries_df).count() < 100 * 40 / 4


def test_oversized_cell_is_searched_in_blocks(spread_out):
    vectors = generate_clustered_vectors(1500, 8)
    df = create_embeddings_df(spread_out, enumerate(vectors.tolist()))
    neighbours = find_nearest_neighbours(
        df, df, block_rows=150, sample_rows=64
    ).collect()
    assert compute_recall(neighbours, vectors, range(1500)) >= 0.95
    assert len({(row.query_id, row.vec_id) for row in neighbours}) == len(neighbours)


def test_partitioner_returns_cells_covering_all_points_within_radius():
    rng = np.random.default_rng(4)
    points = rng.normal(size=(2000, 3)).round(1)
    centres = rng.normal(size=(50, 3))
    partitioner = KdPartitioner(points[:500], range(23))
    assigned_cells = partitioner.within(points, np.full(2000, -1.0))
    probed_cells = partitioner.within(centres, np.full(50, 0.3))
    assert (assigned_cells.sum(axis=1) == 1).all() and probed_cells.mean() < 0.3
    centre_idx, point_idx = np.nonzero(
        np.square(centres[:, None] - points).sum(axis=2) <= 0.3
    )
    assert probed_cells[centre_idx, assigned_cells.argmax(axis=1)[point_idx]].all()


def test_handles_insufficient_and_invalid_candidates(spark):
    valid_rows = [
        (10, [1.0, 0.0]),
        (12, [0.0, 2.0]),
        (11, [0.0, -3.0]),
        (11, [0.0, -3.0]),
    ]
    df = create_embeddings_df(
        spark,
        [*enumerate(INVALID_VECTORS), *valid_rows, (13, [1.0]), (None, [1.0, 0.0])],
    )
    neighbours_df = find_nearest_neighbours(
        df.where("vec_id IS NULL OR vec_id NOT IN (11, 12)"), df
    )
    assert_rows(neighbours_df, [(10, 1, 11, 0.0), (10, 2, 12, 0.0)])


def test_handles_empty_input(spark):
    empty_df = create_embeddings_df(spark, [], "float")
    assert cluster_embeddings(empty_df).isEmpty()
    assert find_nearest_neighbours(empty_df, empty_df).isEmpty()


def test_kd_tree_range_search_matches_brute_force():
    rng = np.random.default_rng(2)
    points, centres = (
        np.rint(rng.normal(size=(n, 3)) / GRID_STEP) * GRID_STEP for n in (3000, 20)
    )
    distances = np.square(centres[:, None] - points).sum(axis=2)
    inner, outer = np.sort(distances, axis=1)[:, [10, 60]].T
    batches = KdTree(points, np.arange(3000)).between(
        centres, np.arange(20), inner, outer
    )
    actual = sorted(
        pair for pairs in batches for pair in np.column_stack(pairs).tolist()
    )
    in_range = (distances > inner[:, None]) & (distances <= outer[:, None])
    assert actual == np.argwhere(in_range).tolist()


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.95, 12, 21.026), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)
