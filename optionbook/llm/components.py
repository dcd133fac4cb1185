"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from optionbook.llm.frames import stored, materialize_with_metric


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label``, leaving unlabelled nodes unchanged."""
    lookup_df = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edges (``left``, ``right``) with its component's representative node as ``label``.

    Each iteration maps every node to the minimum-rank node among itself and its neighbours, then contracts
    the edges. The first iteration ranks by id, which collapses a star centred on its smallest node in one step.
    Later iterations rank by a reseeded hash, so that even a chain shrinks by a constant factor. Neighbours are
    only aggregated, never collected, so there is no limit on node degree.
    """
    edges, n_edges = materialize_with_metric(
        edges.select("left", "right").filter("left != right"), count("*")
    )
    label_mappings: list[DataFrame] = []
    while n_edges:
        endpoints = array("left", "right")
        candidates_df = edges.select(explode(endpoints).alias("node"), "*").select(
            "node", explode(endpoints).alias("label")
        )
        rank = (
            xxhash64("label", lit(len(label_mappings)))
            if label_mappings
            else col("label")
        )
        label_mappings.append(
            stored(
                candidates_df.groupBy("node").agg(min_by("label", rank).alias("label"))
            )
        )
        contracted_df = relabel_nodes(
            relabel_nodes(edges, "left", label_mappings[-1]),
            "right",
            label_mappings[-1],
        ).filter("left != right")
        contracted_df = contracted_df.select(
            array_min(endpoints).alias("left"), array_max(endpoints).alias("right")
        ).distinct()
        edges, n_edges = materialize_with_metric(contracted_df, count("*"))
    labels_df = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping_df in reversed(label_mappings):
        labels_df = relabel_nodes(mapping_df, "label", labels_df)
    return stored(labels_df) if label_mappings else labels_df
