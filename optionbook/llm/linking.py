"""Cluster similar texts with MinHash LSH, without materializing all pairs in any bucket.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes that match in a band share a bucket. Each is compared with its bucket's smallest node, the
   pivot. This connects a typical cluster of near-duplicates, of any size, in linear time.
3. A bucket whose non-pivot nodes still span several components may contain more edges. Its nodes outside the
   largest component are compared with all of its nodes, in tiles of bounded size. A tile returns only
   edges that merge two components.

As a result, any two similar texts that share a bucket end up connected. Candidate pairs are prefiltered by
signature, and every match is verified against the actual shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from optionbook.llm.arrays import (
    Batches,
    lists_to_matrix,
    iter_sorted_groups,
    slice_by_text_size,
    to_utf8_bytes,
)
from optionbook.llm.band_buckets import find_shared_buckets
from optionbook.llm.components import connected_components, relabel_nodes
from optionbook.llm.frames import join_with_lookup, stored, stored_briefly
from optionbook.llm.minhash import SKETCH_DDL, MinHash
from optionbook.operators.keyed import look_up
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of shingles per tile side. A fixed per-node overhead also bounds the number of nodes.
TILE_SHINGLES = 500_000
_NODE_SHINGLES = 2_000


def sketch_batches(batches: Batches, scheme: MinHash) -> Batches:
    """Yield each row's ``item`` with the MinHash sketch of its ``text``; see ``minhash.SKETCH_DDL``."""
    for batch in slice_by_text_size(batches, 1 << 19):
        yield pa.record_batch(
            {"item": batch["item"], **scheme.sketch(to_utf8_bytes(batch["text"]))}
        )


def sketch_schema(texts: DataFrame) -> StructType:
    return StructType([texts.schema["item"], *StructType.fromDDL(SKETCH_DDL)])


def _copies(sketches: DataFrame) -> DataFrame:
    """Map each ``node`` with a duplicate shingle set to the ``label`` of its canonical node."""
    fingerprints = sketches.select("fingerprint", "node")
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("node").alias("label"), count("*").alias("size")
    )
    duplicates = look_up(
        fingerprints, groups.filter("size > 1"), ["fingerprint"], "inner"
    ).filter("node != label")
    return stored(duplicates.select("node", "label"))


def _get_bucket_members(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """Add the bucket's ``pivot`` and the node's ``n_shingles`` to each entry from ``find_shared_buckets``."""
    pivots = entries.groupBy("bucket").agg(F.min("node").alias("pivot"))
    return stored(
        look_up(entries, pivots, ["bucket"], "inner").join(
            sketches.select("node", "n_shingles"), "node"
        )
    )


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    for side in ("right", "left"):
        pairs = pairs.join(
            nodes.select(
                col("node").alias(side), col(column).alias(f"{side}_{column}")
            ),
            side,
        )
    return pairs


def _find_pivot_edges(
    members: DataFrame, nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    def filter_by_signature(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            is_candidate = scheme.plausible(
                lists_to_matrix(batch["left_signature"]),
                lists_to_matrix(batch["right_signature"]),
            )
            yield batch.select(["left", "right"]).filter(pa.array(is_candidate))

    def verify_pairs(batches: Batches) -> Batches:
        get_pivot_shingles = lru_cache(maxsize=4)(scheme.shingles)
        for batch in filter(len, batches):
            text_pairs = zip(
                *(
                    batch[name].cast(pa.large_binary())
                    for name in ("left_text", "right_text")
                )
            )
            is_similar = [
                scheme.similar(
                    get_pivot_shingles(a.as_py()), scheme.shingles(b.as_py())
                )
                for a, b in text_pairs
            ]
            yield batch.select(["left", "right"]).filter(pa.array(is_similar))

    pairs = (
        members.filter("node != pivot")
        .selectExpr("pivot AS left", "node AS right")
        .distinct()
    )
    pairs = stored(
        _join_pair_nodes(pairs, nodes, "signature").mapInArrow(
            filter_by_signature, pairs.schema
        )
    )
    return _join_pair_nodes(pairs, nodes, "text").mapInArrow(verify_pairs, pairs.schema)


def _assign_tiles(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign non-pivot nodes to comparison tiles. ``inside`` flags nodes in their bucket's largest component."""
    non_pivots = relabel_nodes(
        members.filter("node != pivot").withColumn("label", col("node")),
        "label",
        labels,
    )
    component_loads = non_pivots.groupBy("bucket", "label").agg(
        F.sum(col("n_shingles") + _NODE_SHINGLES).alias("load")
    )
    grids = component_loads.groupBy("bucket").agg(
        F.max(struct("load", "label"))["label"].alias("largest"),
        ceil((F.sum("load") - F.max("load")) / TILE_SHINGLES).alias("n_rows"),
        ceil(F.sum("load") / TILE_SHINGLES).alias("n_columns"),
    )
    in_largest = col("label") == col("largest")
    node_row, node_column = (
        pmod(xxhash64("node"), count_col) for count_col in ("n_rows", "n_columns")
    )

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct("bucket", row.alias("row"), column.alias("column"))

    column_tiles = transform(
        sequence(lit(0), col("n_rows") - 1), lambda row: make_tile_key(row, node_column)
    )
    row_tiles = transform(
        sequence(lit(0), col("n_columns") - 1),
        lambda column: make_tile_key(node_row, column),
    )
    return (
        look_up(non_pivots, grids.filter("n_rows > 0"), ["bucket"], "inner")
        .withColumn(
            "tile",
            explode(
                when(in_largest, column_tiles).otherwise(
                    array_union(column_tiles, row_tiles)
                )
            ),
        )
        .select(
            "tile",
            "band",
            "node",
            "label",
            in_largest.alias("inside"),
            (~in_largest & (col("tile.row") == node_row)).alias("is_left"),
            (col("tile.column") == node_column).alias("is_right"),
        )
    )


def _find_tile_edges(tile: pa.Table, scheme: MinHash) -> Iterator[dict[str, int]]:
    """Yield a minimal set of edges that connects the matching components of one tile."""
    node_ids, in_largest, is_right = (
        np.asarray(tile[name]) for name in ("node", "inside", "is_right")
    )
    labels = np.asarray(tile["label"]).copy()
    signatures = lists_to_matrix(tile["signature"])
    earlier_bands = lists_to_matrix(tile["bands"])[:, : tile["band"][0].as_py()]
    get_shingles = cache(
        lambda row: scheme.shingles(to_utf8_bytes(tile["text"].slice(row, 1))[0])
    )
    for left in np.flatnonzero(tile["is_left"]).tolist():
        candidates = np.flatnonzero(
            is_right
            & (labels != labels[left])
            & (in_largest | (node_ids > node_ids[left]))
        )
        # A pair that shares several buckets is compared only in the first one.
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[left]).all(axis=1)
        ]
        for right in candidates[
            scheme.plausible(signatures[left], signatures[candidates])
        ].tolist():
            if labels[left] != labels[right] and scheme.similar(
                get_shingles(left), get_shingles(right)
            ):
                min_label, max_label = sorted((int(labels[left]), int(labels[right])))
                labels[labels == max_label] = min_label
    for old_label, new_label in set(zip(tile["label"].to_pylist(), labels.tolist())):
        if old_label != new_label:
            yield {"left": new_label, "right": old_label}


def _find_remaining_edges(
    tiles: DataFrame, nodes: DataFrame, scheme: MinHash
) -> DataFrame:
    def find_edges(batches: Batches) -> Batches:
        for tile in iter_sorted_groups(batches, "tile"):
            if edges := list(_find_tile_edges(tile, scheme)):
                yield pa.RecordBatch.from_pylist(edges)

    tile_nodes = (
        tiles.join(nodes, "node").repartition("tile").sortWithinPartitions("tile")
    )
    return tile_nodes.mapInArrow(find_edges, "left long, right long")


def _label_components(
    sketches: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    non_empty = sketches.filter("n_shingles > 0")
    duplicates = _copies(non_empty)
    deduplicated = join_with_lookup(
        non_empty, duplicates.select("node"), "node", "left_anti"
    )
    entries = stored(
        find_shared_buckets(deduplicated, sketches.count(), scheme.n_bands)
    )
    candidates = join_with_lookup(
        non_empty, entries.select("node").distinct(), "node", "left_semi"
    )
    candidates = stored(candidates.drop("fingerprint"))
    members = _get_bucket_members(entries, candidates)
    # Re-read texts only for nodes that share a bucket, keeping one text per duplicated item.
    candidate_texts = join_with_lookup(
        texts, candidates.select("item"), "item", "left_semi"
    ).distinct()
    nodes = stored(candidates.join(candidate_texts, "item").drop("item", "n_shingles"))
    initial_labels = connected_components(_find_pivot_edges(members, nodes, scheme))
    final_labels = connected_components(
        _find_remaining_edges(_assign_tiles(members, initial_labels), nodes, scheme)
    )
    clusters = sketches.select("item", "n_shingles", col("node").alias("label"))
    for labels in (duplicates, initial_labels, final_labels):
        clusters = relabel_nodes(clusters, "label", labels)
    return clusters


def cluster_similar_texts(
    texts: DataFrame, scheme: MinHash, sketches: DataFrame | None = None
) -> DataFrame:
    """Return ``item``, ``n_shingles`` and the connected component ``label`` for each (``item``, ``text``) row.

    ``item`` can be any type usable as a join key, and must uniquely determine the text. Labels are arbitrary
    numbers. A text with no words forms its own component. A caller that produces its texts in Python can
    pass ``sketches`` computed in that same step, which avoids a second Python worker per task.
    """
    if sketches is None:
        sketches = texts.mapInArrow(
            partial(sketch_batches, scheme=scheme), sketch_schema(texts)
        )
    # Materialize to keep the generated node ids stable. The clustering does not depend on their values.
    with stored_briefly(
        sketches.withColumn("node", monotonically_increasing_id())
    ) as sketches_with_ids:
        return stored(_label_components(sketches_with_ids, texts, scheme))
