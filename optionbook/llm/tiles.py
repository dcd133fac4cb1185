"""Cogroup requests with the rows they query, split into tiles to bound task size."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count
from pyspark.sql.pandas.types import from_arrow_schema

from optionbook.llm.frames import materialize_lookup
from optionbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

TILE_ROWS = 32_768

RequestHandler = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, ...]]]


def count_tiles(n_rows: int) -> int:
    return max(-(-n_rows // TILE_ROWS), 1)


def process_tiled_requests(
    rows: DataFrame, requests: DataFrame, handler: RequestHandler, schema: pa.Schema
) -> DataFrame:
    """Return the columns yielded by ``handler(rows, requests)`` for each tile of each ``cell`` present in both inputs.

    Both sides need an ``id``, and each request needs a ``load``: its weight in rows. A side that exceeds ``TILE_ROWS``
    in a cell is hash-partitioned by id, and only then is the other side replicated. Both inputs are read twice.
    """
    row_splits = rows.groupBy("cell").agg(ceil(count("*") / TILE_ROWS).alias("parts"))
    request_splits = requests.groupBy("cell").agg(
        ceil(F.sum("load") / TILE_ROWS).alias("blocks")
    )
    grid_sizes = materialize_lookup(row_splits.join(request_splits, "cell"))

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return (
            df.join(grid_sizes, "cell")
            .selectExpr(*df.columns, *tile_exprs)
            .groupBy("cell", "part", "block")
        )

    def process_tile(tile_rows: pa.Table, tile_requests: pa.Table) -> pa.Table:
        if not len(tile_rows) or not len(tile_requests):
            return schema.empty_table()
        return pa.table(
            [
                np.concatenate(column)
                for column in zip(*handler(tile_rows, tile_requests))
            ],
            schema=schema,
        )

    tiles = group_by_tile(rows, "part", "block").cogroup(
        group_by_tile(requests, "block", "part")
    )
    return tiles.applyInArrow(process_tile, from_arrow_schema(schema))
