"""Pairwise comparison of the rows in each cell, in tasks of bounded size regardless of skew."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from mandilake.session import get_task_count
from mandilake.sources.scratch import materialize


def compare_in_tiles(
    df: DataFrame,
    block_size: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    passive: Column | None = None,
) -> DataFrame:
    """Apply ``compare`` so that every pair of rows with the same ``cell`` is compared exactly once.

    An oversized cell is hash-partitioned by ``node`` into blocks of up to roughly ``block_size`` rows, and each pair
    of blocks forms a tile. When a block is compared with itself, ``compare`` receives the same object twice. Rows
    matching ``passive`` need not be compared with each other, and in oversized cells those pairs are skipped.
    """
    passive = lit(False) if passive is None else passive
    counts = df.groupBy("cell").agg(
        count_if(~passive).alias("active"), count_if(passive).alias("idle")
    )
    oversized_cells = counts.filter(col("active") + col("idle") > block_size).select(
        "cell",
        *[
            ceil(col(kind) / block_size).alias(f"{kind}_blocks")
            for kind in ("active", "idle")
        ],
    )
    n_active = greatest("active_blocks", lit(1))
    n_idle = zeroifnull("idle_blocks")
    salt = xxhash64("node")
    in_idle_block = passive & (n_idle > 0)
    tiled = (
        df.join(materialize(oversized_cells.hint("rebalance")), "cell", "left")
        .withColumn(
            "block",
            when(in_idle_block, n_active + pmod(salt, n_idle)).otherwise(
                pmod(salt, n_active)
            ),
        )
        .withColumn(
            "facing",
            explode(
                sequence(
                    lit(0),
                    when(in_idle_block, n_active).otherwise(n_active + n_idle) - 1,
                )
            ),
        )
        .withColumns(
            {"low": least("block", "facing"), "high": greatest("block", "facing")}
        )
        .drop("active_blocks", "idle_blocks", "facing")
    )

    def compare_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        _, low, high = key
        if low == high:
            return compare(tile, tile)
        return compare(
            tile.filter(pc.equal(tile["block"], low)),
            tile.filter(pc.equal(tile["block"], high)),
        )

    tile_key = ("cell", "low", "high")
    repartitioned = tiled.repartition(get_task_count(df.sparkSession), *tile_key)
    return repartitioned.groupBy(*tile_key).applyInArrow(compare_tile, schema)


class UnionFind:
    """Union-find over the rows of one tile, so that a task emits one edge per row instead of every pair."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing rows ``left[i]`` and ``right[i]`` for every i."""
        while True:
            left, right = self.root[left], self.root[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents
