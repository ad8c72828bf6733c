import numpy as np
import pytest

from harvestcast.llm.jobs import embedding_neighbours
from harvestcast.llm.neighbours import (
    build_index,
    estimate_inner_products,
    find_nearest_neighbours,
)
from tests.support import load, sample_dir

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall_at_k(
    rows: list, vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> float:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rankings = {
        query_id: ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        for query_id in query_ids
    }
    expected = {
        (query_id, vec_id)
        for query_id, ranking in rankings.items()
        for vec_id in ranking[ranking != query_id][:k]
    }
    assert len(rows) == len(expected)
    assert [row.score for row in rows] == pytest.approx(
        [vectors[r.query_id] @ vectors[r.vec_id] for r in rows], rel=1e-12
    )
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


def test_job_has_high_recall_on_sample_data(spark):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in load(sample_dir("sf0.1"), "embeddings")
    }
    rows = embedding_neighbours(spark, sample_dir("sf0.1")).collect()
    assert (
        recall_at_k(
            rows, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.99
    )


def test_blockwise_search_handles_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1500, 48)) * rng.lognormal(size=(1500, 1)) + 1
    matrix[::3] = 3 * matrix[0]
    index = build_index(
        spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    )
    rows = find_nearest_neighbours(
        index, index.rows.filter("vec_id < 50"), 10, block_rows=400
    ).collect()
    assert recall_at_k(rows, dict(enumerate(matrix)), list(range(50)), 10) >= 0.99

    codes = index.rows.orderBy("vec_id").drop("embedding").toArrow()
    queries = rng.normal(size=(30, 48))
    z_scores = np.array(
        [
            (estimate - matrix @ q) / std_error
            for q, (estimate, std_error) in zip(
                queries, estimate_inner_products(index.quantiser, codes, queries)
            )
        ]
    )
    assert len(codes["code"][0].as_py()) == 32
    assert abs(z_scores[:, 1::3].mean()) < 0.1
    assert 0.5 < z_scores[:, 1::3].std() < 1.1
    assert (np.abs(z_scores) < 3).mean() > 0.99


def test_find_nearest_neighbours_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (3, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, "given") for row in [*rows, *enumerate(invalid_vectors, 10)]],
        f"{VECTOR_SCHEMA}, score string",
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 10 = 0 OR vec_id > 10")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert (
        find_nearest_neighbours(build_index(vectors_df.limit(0)), vectors_df).collect()
        == []
    )
    assert (
        find_nearest_neighbours(
            build_index(vectors_df.limit(1)), vectors_df.limit(1)
        ).collect()
        == []
    )
