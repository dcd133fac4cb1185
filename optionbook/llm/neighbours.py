"""Approximate nearest neighbour search with multi-index hashing.

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (ITQ). For each query,
``code_index`` finds all codes within the smallest Hamming radius that contains enough candidates, without
shuffling the embeddings. The required candidate count is tuned by running a few trial vectors against the full
table by brute force. Only the vectors with matching codes are then fetched and reranked by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_set,
    exists,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from optionbook.llm.arrays import Batches, lists_to_matrix, concat_ranges, rows_as_lists
from optionbook.llm.code_index import CODE_ID, CodeIndex, count_bits
from optionbook.llm.frames import eager_shuffle_cleanup, join_with_lookup, stored
from optionbook.llm.tiles import process_tiled_requests, count_tiles
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLE_ROWS, TRIAL_ROWS = 4_096, 200

_ROTATION_STEPS = 20
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Number of codes in a request that take up roughly as much space as one vector.
_CODES_PER_ROW = 32


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and a non-zero ``embedding`` whose values are all finite."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), "embedding")


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(vectors)
        .groupBy(col("vec_id").alias("id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _first(rows: DataFrame, count: int, key: str, *order: str) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``. Spark applies the limit per task before shuffling."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= count)


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes fixed-dimension vectors as binary codes."""

    mean: np.ndarray
    rotation: np.ndarray

    @property
    def n_bits(self) -> int:
        return self.rotation.shape[1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        return np.packbits((vectors - self.mean) @ self.rotation > 0, axis=1).view(
            np.int64
        )

    def with_code(self, vectors: DataFrame) -> DataFrame:
        def encode(embeddings: pa.Array) -> pa.Array:
            return rows_as_lists(self.codes(lists_to_matrix(embeddings)))

        return vectors.withColumn("code", arrow_udf(encode, "array<long>")("embedding"))


def _learn_rotation(centred: np.ndarray, n_bits: int, seed: int) -> np.ndarray:
    """Learn the ITQ rotation by alternately quantising to signs and solving for the best-fitting rotation."""

    def nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
        left, _, right = np.linalg.svd(matrix, full_matrices=False)
        return left @ right

    centred = centred / (np.abs(centred).max() or 1)
    principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -n_bits:]
    projected = centred @ principal_axes
    rotation = nearest_orthogonal(
        np.random.default_rng(seed).normal(size=(principal_axes.shape[1], n_bits))
    )
    for _ in range(_ROTATION_STEPS):
        rotation = nearest_orthogonal(projected.T @ np.sign(projected @ rotation))
    return principal_axes @ rotation


def fit_quantizer(
    sample: np.ndarray, n_bits: int = 256, seed: int = 0
) -> BinaryQuantizer:
    if n_bits < 64 or n_bits % 64:
        raise ValueError("n_bits must be a multiple of 64")
    centre = np.median(sample.astype(np.float64), axis=0)
    return BinaryQuantizer(centre, _learn_rotation(sample - centre, n_bits, seed))


def _measure_trial_distances(
    encoded: DataFrame, trials: np.ndarray, quantizer: BinaryQuantizer, count: int
) -> DataFrame:
    """Compute distance statistics per task and ``trial``.

    ``rows`` is a histogram of Hamming distances, and ``apart`` holds the Hamming distances of the ``count``
    exact nearest neighbours.
    """
    centred = trials - quantizer.mean
    trial_codes = quantizer.codes(trials)
    n_distances = quantizer.n_bits + 1

    def scan_partition(batches: Batches) -> Batches:
        histogram = np.zeros((len(centred), n_distances), np.int64)
        scores, hamming = np.zeros((len(centred), 0)), np.zeros(
            (len(centred), 0), np.int64
        )
        for batch in filter(len, batches):
            vectors, codes = lists_to_matrix(
                batch["embedding"]
            ) - quantizer.mean, lists_to_matrix(batch["code"])
            batch_hamming = np.stack([count_bits(codes ^ code) for code in trial_codes])
            histogram += [
                np.bincount(distances, minlength=n_distances)
                for distances in batch_hamming
            ]
            # Scores are squared distances minus the trial's squared norm, a constant that does not affect ranking.
            scores = np.hstack(
                [scores, np.square(vectors).sum(axis=1) - 2 * centred @ vectors.T]
            )
            nearest = np.argpartition(scores, min(count, scores.shape[1]) - 1, axis=1)[
                :, :count
            ]
            scores, hamming = (
                np.take_along_axis(values, nearest, 1)
                for values in (scores, np.hstack([hamming, batch_hamming]))
            )
        columns = [
            np.arange(len(centred)),
            *map(rows_as_lists, (histogram, scores, hamming)),
        ]
        yield pa.record_batch(columns, ["trial", "rows", "gap", "apart"])

    return stored(
        encoded.mapInArrow(
            scan_partition,
            "trial long, rows array<long>, gap array<double>, apart array<long>",
        )
    )


def _tune_search_radius(
    encoded: DataFrame,
    trials: np.ndarray,
    quantizer: BinaryQuantizer,
    k: int,
    recall: float,
) -> tuple[int, np.ndarray]:
    """Return the candidate count needed to reach ``recall`` and each trial's Hamming radius for that count."""
    trial_stats = _measure_trial_distances(encoded, trials, quantizer, k + 1)
    counts = (
        trial_stats.selectExpr("trial", "posexplode(rows)")
        .filter("col > 0")
        .groupBy("trial", "pos")
        .sum("col")
    )
    trial, hamming, count = map(np.asarray, counts.toArrow())
    histogram = np.zeros((len(trials), quantizer.n_bits + 1), np.int64)
    histogram[trial, hamming] = count
    cumulative_counts = histogram.cumsum(axis=1)
    nearest = _first(
        trial_stats.selectExpr("trial", "inline(arrays_zip(gap, apart))"),
        k + 1,
        "trial",
        "gap",
        "apart",
    )
    trial, hamming = map(np.asarray, nearest.select("trial", "apart").toArrow())
    min_candidates = max(
        math.ceil(
            np.quantile((cumulative_counts - histogram)[trial, hamming] + 1, recall)
        ),
        2 * k + 1,
    )
    return min_candidates, (cumulative_counts < min_candidates).sum(axis=1)


def _rank_candidates(vectors: DataFrame, requests: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` nearest vectors among those whose ``code_id`` is in its requests' ``codes``."""

    def find_top_k_in_tile(
        rows: pa.Table, tile_requests: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        rows = rows.sort_by("code_id")
        code_ids = np.asarray(rows["code_id"])
        ids = np.asarray(rows["id"])
        matrix = lists_to_matrix(rows["embedding"])
        for query_id, query, codes in zip(
            np.asarray(tile_requests["id"]),
            lists_to_matrix(tile_requests["embedding"]),
            tile_requests["codes"],
        ):
            starts, ends = (
                np.searchsorted(code_ids, codes.values, side)
                for side in ("left", "right")
            )
            candidates = concat_ranges(starts, ends - starts)
            candidates = candidates[ids[candidates] != query_id]
            distances = np.sqrt(
                np.square(np.subtract(matrix[candidates], query, dtype=np.float64)).sum(
                    axis=1
                )
            )
            top_k = np.lexsort((ids[candidates], distances))[:k]
            yield np.full(len(top_k), query_id), ids[candidates[top_k]], distances[
                top_k
            ]

    top_matches = _first(
        process_tiled_requests(vectors, requests, find_top_k_in_tile, _MATCH_SCHEMA),
        k,
        "query_id",
        "score",
        "vec_id",
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _rerank_matches(
    queries: DataFrame,
    encoded: DataFrame,
    candidate_codes: DataFrame,
    n_rows: int,
    k: int,
) -> DataFrame:
    n_cells = max(
        count_tiles(n_rows), encoded.sparkSession.sparkContext.defaultParallelism
    )
    cell = expr(f"pmod(code_id, {n_cells}) AS cell")
    codes_by_query = candidate_codes.groupBy(col("query_id").alias("id"), cell).agg(
        collect_set("code_id").alias("codes")
    )
    requests = stored(codes_by_query.join(queries, "id")).selectExpr(
        "*", f"1 + size(codes) div {_CODES_PER_ROW} AS load"
    )
    requested_codes = requests.selectExpr("explode(codes) AS code_id").distinct()
    vectors = encoded.selectExpr("id", "embedding", f"{CODE_ID} AS code_id")
    return _rank_candidates(
        join_with_lookup(vectors, requested_codes, "code_id", "left_semi").select(
            "*", cell
        ),
        requests,
        k,
    )


def _sample_embeddings(vectors: DataFrame, n_rows: int, seed: int) -> np.ndarray:
    id_hash = xxhash64("id", lit(seed))
    downsampled = vectors.filter(
        pmod(id_hash, lit(max(n_rows // (2 * SAMPLE_ROWS), 1))) == 0
    )
    return lists_to_matrix(
        downsampled.orderBy(id_hash).limit(SAMPLE_ROWS).toArrow()["embedding"]
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_bits: int = 256,
    seed: int = 0,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the Euclidean distance in double precision. Ties are broken by the smaller id, and a query never
    matches its own id. Every distinct vector is indexed under its ``k + 1`` smallest ids, since further duplicates
    cannot appear in a result. The quantizer is fitted on a sample of at most ``SAMPLE_ROWS`` vectors, and the search
    is tuned to the target ``recall`` by running ``TRIAL_ROWS`` of them against all rows. ``compared`` counts code
    comparisons, which shows how much of the table the index skips.

    Rows are dropped if the id is null, or the vector is null, zero or contains non-finite values. Queries are only
    compared with vectors of the same dimension, and each dimension has its own index. Duplicate ids are reduced to
    their smallest vector. If there are fewer than ``k`` other vectors, all are returned. Other columns are ignored,
    and empty input returns no rows.
    """

    def search_dimension(dim: int, n_rows: int) -> DataFrame:
        dim_queries, dim_vectors = (
            df.filter(size("embedding") == dim)
            for df in (unique_queries, indexed_vectors)
        )
        sample = _sample_embeddings(dim_vectors, n_rows, seed)
        quantizer = fit_quantizer(sample, n_bits, seed)
        encoded = stored(quantizer.with_code(dim_vectors))
        min_candidates, radii = _tune_search_radius(
            encoded, sample[:TRIAL_ROWS], quantizer, k, recall
        )
        candidate_codes = CodeIndex(encoded, n_rows, n_bits).search(
            quantizer.with_code(dim_queries), min_candidates, radii, compared
        )
        return _rerank_matches(dim_queries, encoded, candidate_codes, n_rows, k)

    with eager_shuffle_cleanup(vectors.sparkSession):
        unique_queries = stored(_deduplicate_vectors(queries))
        indexed_vectors = stored(
            _first(_deduplicate_vectors(vectors), k + 1, "embedding", "id").drop("rank")
        )
        dim_col = size("embedding").alias("size")
        dim_counts = (
            indexed_vectors.groupBy(dim_col)
            .count()
            .join(unique_queries.select(dim_col).distinct(), "size")
            .collect()
        )
        results = [search_dimension(*row) for row in dim_counts]
    return (
        reduce(DataFrame.union, results)
        if results
        else vectors.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())
    )


def exact_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by brute force, as ground truth for recall on a few queries."""
    requests = _deduplicate_vectors(queries).selectExpr(
        "*", "0L AS cell", "array(0L) AS codes", "1 AS load"
    )
    return _rank_candidates(
        stored(
            _deduplicate_vectors(vectors).selectExpr("*", "0L AS cell", "0L AS code_id")
        ),
        stored(requests),
        k,
    )


def measure_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1.0D AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
