"""Near-duplicate document detection with b-bit MinHash.

LSH bands generate candidate pairs, packed b-bit signatures estimate their similarity, and an exact shingle
comparison verifies it. See ``minhash`` for the sketches and ``linking`` for the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, isnull, struct

from optionbook.llm.documents import wrap_rows, select_keyed_texts
from optionbook.llm.frames import join_with_lookup, stored
from optionbook.llm.linking import cluster_similar_texts
from optionbook.llm.minhash import MinHash
from optionbook.operators.keyed import look_up


def find_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return ``doc``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Similar documents are clustered into connected components. ``component_id`` is the smallest id in the
    component, and the document with that id is marked ``kept``.

    A null, empty or blank text has no shingles, matches nothing and is kept. Texts are compared in full
    regardless of length. A row with a null id is kept only if all ids in its component are null. Ties between
    different texts with the same id are broken by hash. Duplicate rows get the same result. Other columns
    are ignored, and empty input returns no rows.
    """
    clusters = cluster_similar_texts(
        select_keyed_texts(docs).withColumnRenamed("doc", "item"), scheme
    )
    canonical_doc = F.min(struct(isnull("item.doc_id"), "item"))["item"]
    return look_up(
        clusters,
        clusters.groupBy("label").agg(canonical_doc.alias("first")),
        ["label"],
        "inner",
    ).selectExpr(
        "item AS doc",
        "item.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "item = first AS kept",
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving all columns.

    If several rows share the kept document's id and text, an arbitrary one is retained.
    """
    doc_counts = find_near_duplicates(docs, scheme).groupBy("doc", "kept").count()
    duplicates = stored(doc_counts.filter("NOT kept OR count > 1"))
    rows = wrap_rows(docs)
    unique_rows = join_with_lookup(rows, duplicates.select("doc"), "doc", "left_anti")
    repeated_rows = join_with_lookup(
        rows, duplicates.filter("kept").select("doc"), "doc", "left_semi"
    )
    return unique_rows.unionByName(
        repeated_rows.groupBy("doc").agg(first("row").alias("row"))
    ).select("row.*")
