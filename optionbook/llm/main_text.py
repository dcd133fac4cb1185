"""Main-text extraction from web pages using shallow text features.

Article content tends to be consecutive long blocks with low link density, while navigation is the opposite
(Kohlschuetter et al., "Boilerplate detection using shallow text features", 2010). Each page is flattened into
text blocks, and a decision tree classifies each block by the word count and link density of the block and its
neighbours. These features alone cannot distinguish an advert or a user comment from a short paragraph, so the
tree also uses hints from the surrounding markup when available.

Python is only used to parse pages into blocks. The tree is trained with Spark ML and applied as a column
expression to each page's array of blocks, so extraction runs in a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    get,
    inline,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from optionbook.llm.arrays import slice_by_text_size, to_utf8_bytes
from optionbook.llm.documents import unwrap_rows
from optionbook.llm.frames import materialize_with_metric, use_small_arrow_batches
from optionbook.llm.html_blocks import extract_text_blocks
from optionbook.llm.labelled_pages import create_labelled_pages
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHALLOW_FEATURES = tuple(
    prefix + name
    for prefix in ("", "previous_", "next_")
    for name in ("words", "link_density")
)
FEATURES = (
    *SHALLOW_FEATURES,
    "page_has_links",
    "is_heading",
    "marking",
    "in_core",
    "core_marking",
)

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "is_heading": pa.bool_(),
        "marking": pa.int32(),
        "in_core": pa.bool_(),
        "core_marking": pa.int32(),
    }
)


class Split(NamedTuple):
    """An internal decision tree node. Leaves are booleans, where True means main text."""

    feature: str
    threshold: float
    at_most: Tree
    above: Tree


Tree = Split | bool


def _parse_page_blocks(pages: pa.Array) -> pa.Array:
    def parse_batch(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [
                extract_text_blocks(html.decode("utf-8-sig", "replace"))
                for html in to_utf8_bytes(batch[0])
            ],
            pa.list_(_BLOCK_TYPE),
        )

    return pa.concat_arrays(
        list(
            map(parse_batch, slice_by_text_size(pa.table({"text": pages}).to_batches()))
        )
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    use_small_arrow_batches(pages.sparkSession)
    blocks = arrow_udf(_parse_page_blocks, from_arrow_type(pa.list_(_BLOCK_TYPE)))(
        col("html").cast("string")
    )
    # Wrap the link check in a generator so it is evaluated once per page rather than once per block.
    has_links = explode(array(array_max("blocks.link_density") > 0))
    return pages.select(struct("*").alias("row"), blocks.alias("blocks")).withColumn(
        "page_has_links", has_links
    )


def _block_features(block: Column, place: Column) -> dict[str, Column]:
    """Build all ``FEATURES`` for the block at index ``place`` in ``blocks``. Missing neighbours count as empty."""
    feature_cols = {field.name: block[field.name] for field in _BLOCK_TYPE} | {
        "page_has_links": col("page_has_links")
    }
    for prefix, offset in (("previous", -1), ("next", 1)):
        neighbour = get("blocks", place + offset)
        feature_cols |= {
            f"{prefix}_{name}": coalesce(neighbour[name], lit(0))
            for name in ("words", "link_density")
        }
    return {name: feature_cols[name].cast("double") for name in FEATURES}


def _parse_tree(lines: Iterator[str], features: Sequence[str]) -> Tree:
    """Parse a tree from Spark ML's debug string, collapsing splits whose branches are identical."""
    line = next(lines)
    split_match = re.search(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split_match:
        return line.endswith("Predict: 1.0")
    left = _parse_tree(lines, features)
    _ = next(lines)
    right = _parse_tree(lines, features)
    return (
        left
        if left == right
        else Split(features[int(split_match[1])], float(split_match[2]), left, right)
    )


def _predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    if not isinstance(tree, Split):
        return lit(tree)
    left = _predict(tree.at_most, features)
    right = _predict(tree.above, features)
    return when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def fit_block_tree(
    labelled_pages: DataFrame,
    features: Sequence[str] = FEATURES,
    max_depth: int = 8,
    min_blocks: int = 4,
) -> Tree:
    """Train a block classifier on all rows of a DataFrame of page ``html`` and ground-truth main ``text``.

    A block is labelled as main text if its words appear contiguously in ``text``. Each leaf covers at least
    ``min_blocks`` training blocks. Nulls in either column are treated as empty strings, and rows are not
    deduplicated. Raises ``ValueError`` if the input contains no blocks.
    """
    main_text = concat(
        lit(" "), regexp_replace("row.text", r"\p{IsWhite_Space}+", " "), lit(" ")
    )

    def build_example(block: Column, place: Column) -> Column:
        is_main = contains(
            "main_text", concat(lit(" "), block["text"], lit(" "))
        ).eqNullSafe(True)
        feature_cols = _block_features(block, place)
        return struct(
            is_main.cast("double").alias("label"),
            array(*map(feature_cols.get, features)).alias("features"),
        )

    pages = _with_blocks(labelled_pages).withColumn("main_text", main_text)
    examples, n_examples = materialize_with_metric(
        pages.select(inline(transform("blocks", build_example))), count("*")
    )
    if not n_examples:
        raise ValueError("The labelled pages have no text to learn from")
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, minInstancesPerNode=min_blocks, maxBins=64, seed=0
    )
    model = classifier.fit(examples.withColumn("features", array_to_vector("features")))
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]), features)


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Extract the main text from each row's ``html``, adding ``text``, ``n_blocks`` and ``n_main_blocks``.

    Blocks classified as main text are joined with a space in page order, with character references decoded and
    whitespace collapsed. A feature value equal to a split threshold takes the ``at_most`` branch. If ``tree`` is
    omitted, one is trained on the output of ``create_labelled_pages``.

    Null pages, empty pages and pages without main text produce an empty string. Pages are parsed in full regardless
    of length or nesting depth, and malformed markup is tolerated. Rows are processed independently, including
    duplicates. Other columns pass through unchanged, nulls included, unless their name matches an output column.
    Empty input returns no rows.
    """
    if tree is None:
        tree = fit_block_tree(create_labelled_pages(pages.sparkSession))
    main_blocks = F.filter(
        "blocks", lambda block, place: _predict(tree, _block_features(block, place))
    )
    return unwrap_rows(
        _with_blocks(pages).withColumn("main", main_blocks["text"]),
        text=array_join("main", " "),
        n_blocks=size("blocks"),
        n_main_blocks=size("main"),
    )
