import math

import numpy as np
import pyarrow as pa
import pytest

from optionbook.llm import neighbours, tiles
from optionbook.llm.code_index import CODE_ID, CodeIndex
from optionbook.llm.queries import embedding_neighbours, read_corpus_table
from tests.llm.corpus import collect_sorted_tuples
from tests.support import sample_data_dir, read_parquet_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")
    return df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in ("shard", "block", "rank", "score", "size")),
    )


def brute_force_neighbours(matrix, query_ids):
    ranking = {
        query_id: np.argsort(
            np.linalg.norm(matrix - matrix[query_id], axis=1), kind="stable"
        )
        for query_id in query_ids
    }
    return {
        (query_id, int(vec_id))
        for query_id, vec_ids in ranking.items()
        for vec_id in vec_ids[vec_ids != query_id][:10]
    }


@pytest.mark.parametrize(
    ("at_least", "tile_rows", "expected_radii"),
    [(1, 2_000, [0]), (30, 100, [0, 0, 9, 9]), (400, 500, [25]), (5_000, 100, [50])],
)
def test_probing_finds_all_codes_within_hamming_radius(
    spark, monkeypatch, at_least, tile_rows, expected_radii
):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(1)
    bits = rng.random((2_000, 64)) < rng.random((2_000, 1))
    codes = enumerate(np.packbits(bits, axis=1).view(np.int64).tolist())
    codes_df = spark.createDataFrame(list(codes), "id long, code array<long>")
    code_ids = dict(codes_df.selectExpr("id", CODE_ID).collect())
    expected = set()
    for query_id in range(10):
        distances = (bits != bits[query_id]).sum(axis=1)
        radius = np.sort(distances)[:at_least][-1]
        expected.update(
            (query_id, code_ids[vec_id])
            for vec_id in np.flatnonzero(distances <= radius)
        )
    result_df = CodeIndex(codes_df, 2_000, 64).search(
        codes_df.filter("id < 10"), at_least, expected_radii
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_skewed_cell_is_split_by_rows_and_requests(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 100)
    columns = "id", "IF(id < 900, 0, id) AS cell", "1 AS load"
    rows_df, requests_df = (
        spark.range(0, 1_000, step).selectExpr(*columns) for step in (1, 3)
    )

    def get_tile_sizes(tile_rows, tile_requests):
        yield [len(tile_rows)], [len(tile_requests)]

    tile_sizes = tiles.process_tiled_requests(
        rows_df,
        requests_df,
        get_tile_sizes,
        pa.schema({"rows": pa.int64(), "requests": pa.int64()}),
    ).collect()
    assert (
        sum(a * b for a, b in tile_sizes) == 900 * 300 + 34
        and max(map(max, tile_sizes)) < 150
    )


def test_search_prunes_most_comparisons_on_clustered_data(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 2_000)
    rng = np.random.default_rng(3)
    matrix = np.float32(
        rng.normal(size=(400, 32)).repeat(40, axis=0) + rng.normal(0, 0.1, (16_000, 32))
    )
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    comparison_count = spark.sparkContext.accumulator(0)
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"), vectors_df, compared=comparison_count
    )
    expected = brute_force_neighbours(matrix, range(0, 16_000, 50))
    assert len(
        expected.intersection(collect_sorted_tuples(result_df, "query_id", "vec_id"))
    ) >= 0.95 * len(expected)
    assert 0 < comparison_count.value < 0.05 * 320 * 16_000


def test_recall_on_sample_vectors_across_cells_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_ROWS", 50)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", 800)
    vectors_df = read_corpus_table(spark, sample_data_dir("sf0.1"), "embeddings")
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    approx_df = neighbours.nearest_neighbours(queries_df, vectors_df)
    exact_df = neighbours.exact_neighbours(queries_df, vectors_df)
    assert neighbours.measure_recall(approx_df, exact_df) >= 0.95

    vectors_by_id = dict(collect_sorted_tuples(vectors_df, "vec_id", "embedding"))
    nearest = sorted(
        (math.dist(vectors_by_id[50], vector), vec_id)
        for vec_id, vector in vectors_by_id.items()
        if vec_id != 50
    )[:10]
    assert sorted(
        collect_sorted_tuples(exact_df.filter("query_id = 50"), "score", "vec_id")
    ) == [pytest.approx(row) for row in nearest]


def test_recall_on_vectors_with_widely_varying_norms(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1_500, 12)) * rng.lognormal(0, 1, (1_500, 1)) + 3
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id < 40")
    approx_df = neighbours.nearest_neighbours(queries_df, vectors_df)
    exact_df = neighbours.exact_neighbours(queries_df, vectors_df)
    assert neighbours.measure_recall(approx_df, exact_df) >= 0.93


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10"), vectors_df
    )
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 3.0),
        (1, 3, 4, 3.0),
    ]


def test_only_compares_vectors_of_same_dimension(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [4.0, 0.0]),
        (100, [1.0, 0.0, 0.0]),
        (101, [1.0, 0.0, 2.0]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (9, [1.0])])
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id IN (1, 9, 100)"), vectors_df
    )
    assert collect_sorted_tuples(result_df, *result_df.columns) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 3.0),
        (100, 1, 101, 2.0),
    ]


def test_job_recall_against_brute_force(spark):
    data_dir = sample_data_dir("sf0.1")
    vectors_by_id = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_rows(f"{data_dir}/embeddings.parquet")
    }
    expected = {
        (query_id, vec_id)
        for query_id in vectors_by_id
        if query_id % 100 == 0
        for _, vec_id in sorted(
            (math.dist(vectors_by_id[query_id], vectors_by_id[vec_id]), vec_id)
            for vec_id in vectors_by_id.keys() - {query_id}
        )[:10]
    }
    actual = collect_sorted_tuples(
        embedding_neighbours(spark, data_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.95 * len(expected)


def test_many_duplicate_vectors(spark):
    vectors_df = make_vectors_df(spark, ((vec_id, [2.0, 1.0]) for vec_id in range(300)))
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, k=3
    )
    assert collect_sorted_tuples(result_df, "rank", "vec_id") == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_table(spark):
    assert (
        neighbours.nearest_neighbours(
            make_vectors_df(spark, []), make_vectors_df(spark, [])
        ).collect()
        == []
    )
