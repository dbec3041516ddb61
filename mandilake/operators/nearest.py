"""Top-k nearest neighbor search: the k items with the highest dot product for each probe (query) vector.

Each task multiplies a block of probes by a block of items and emits only the top k per probe, so the probe-item cross
join is never materialized as rows. Both inputs store their vectors in an ``embedding`` column.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    array_max,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from mandilake.sources.scratch import materialize

BLOCK_ROWS = 2_000


def is_valid_embedding(embedding: Column | str) -> Column:
    """True if the vector is non-empty and contains only finite numbers."""
    # array_contains returns null, not false, for an array containing a null, and NaN sorts above infinity.
    return ~array_contains(embedding, float("-inf")) & (
        array_max(embedding) < float("inf")
    )


def find_nearest_neighbors(
    probes: DataFrame,
    items: DataFrame,
    probe_key: str,
    item_key: Sequence[str],
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` items of the same dimension for each probe, with ``similarity`` and ``hit_rank``.

    Ties are broken by ``item_key``. If the probes fit in one block, they are broadcast to avoid shuffling the items.
    Otherwise the inputs are compared block by block.
    """
    probes = probes.select(probe_key, "embedding")
    first_block = probes.limit(block_rows + 1).toArrow()
    if len(first_block) > block_rows:
        by_dimension = [
            df.withColumn("cell", size("embedding")) for df in (probes, items)
        ]
        return find_nearest_neighbors_in_cells(
            *by_dimension, probe_key, item_key, k, block_rows
        )

    broadcast_probes = probes.sparkSession.sparkContext.broadcast(first_block)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_pairs(
                broadcast_probes.value, pa.table(batch), probe_key, item_key, k
            ).to_batches()

    pairs = items.select(*item_key, "embedding").mapInArrow(
        score_batches, _build_pair_schema(probes, items, probe_key, item_key)
    )
    return _rank_top_k(pairs, probe_key, item_key, k)


def find_nearest_neighbors_in_cells(
    probes: DataFrame,
    items: DataFrame,
    probe_key: str,
    item_key: Sequence[str],
    k: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like ``find_nearest_neighbors``, but compare each probe only with the items in its cells.

    ``probes`` has one row per probe and ``cell`` to search. Within a cell, both inputs are hashed into blocks of about
    ``block_rows`` rows, so a skewed cell is spread across many tasks.
    """

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_rows).alias(f"{side}_blocks")
        )

    block_counts = materialize(
        count_blocks(probes, "probe").join(count_blocks(items, "item"), "cell")
    )

    def assign_blocks(
        df: DataFrame, key_cols: Sequence[str], side: str, other_side: str
    ) -> DataFrame:
        return df.join(block_counts, "cell").select(
            col("cell").alias(f"{side}_cell"),
            pmod(xxhash64(*key_cols), f"{side}_blocks").alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
            *key_cols,
            "embedding",
        )

    def score_blocks(probe_block: pa.Table, item_block: pa.Table) -> pa.Table:
        return _find_top_k_pairs(probe_block, item_block, probe_key, item_key, k)

    left = assign_blocks(probes, [probe_key], "probe", "item").groupBy(
        "probe_cell", "probe_block", "item_block"
    )
    right = assign_blocks(items, item_key, "item", "probe").groupBy(
        "item_cell", "probe_block", "item_block"
    )
    pairs = left.cogroup(right).applyInArrow(
        score_blocks, _build_pair_schema(probes, items, probe_key, item_key)
    )
    return _rank_top_k(pairs, probe_key, item_key, k)


def _build_pair_schema(
    probes: DataFrame, items: DataFrame, probe_key: str, item_key: Sequence[str]
) -> StructType:
    key_fields = [probes.schema[probe_key], *(items.schema[name] for name in item_key)]
    return StructType(
        [*key_fields, StructField("similarity", DoubleType())]
    ).toNullable()


def _rank_top_k(
    pairs: DataFrame, probe_key: str, item_key: Sequence[str], k: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(probe_key).orderBy(desc("similarity"), *item_key)
    )
    return pairs.withColumn("hit_rank", rank).filter(col("hit_rank") <= k)


def _group_vectors_by_dimension(
    block: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension in the block to its row indices and embedding matrix."""
    dims = pc.list_value_length(block["embedding"]).to_numpy()
    indices = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    values = {
        dim: pc.list_flatten(block["embedding"].take(indices[dim])).to_numpy()
        for dim in indices
    }
    return {
        dim: (indices[dim], values[dim].astype(float).reshape(-1, dim))
        for dim in indices
    }


def _find_top_k_pairs(
    probes: pa.Table, items: pa.Table, probe_key: str, item_key: Sequence[str], k: int
) -> pa.Table:
    items = items.sort_by([(name, "ascending") for name in item_key])
    probe_matrices = _group_vectors_by_dimension(probes)
    item_matrices = _group_vectors_by_dimension(items)
    probe_rows, item_rows, similarities = [], [], []
    for dim in probe_matrices.keys() & item_matrices.keys():
        (probe_indices, queries), (item_indices, vectors) = (
            probe_matrices[dim],
            item_matrices[dim],
        )
        # Matrix multiplication may round identical items differently, so use it only to select candidates, with a
        # tolerance for that error.
        tolerances = (
            1e-12
            * np.linalg.norm(queries, axis=1)
            * np.linalg.norm(vectors, axis=1).max()
        )
        num_neighbors = min(k, len(vectors))
        for probe_idx, query, scores, tolerance in zip(
            probe_indices, queries, queries @ vectors.T, tolerances
        ):
            candidates = np.flatnonzero(
                scores
                >= np.partition(scores, -num_neighbors)[-num_neighbors] - tolerance
            )
            exact_scores = (vectors[candidates] * query).sum(axis=1)
            top_indices = np.argsort(-exact_scores, kind="stable")[:num_neighbors]
            probe_rows += [probe_idx] * num_neighbors
            item_rows += item_indices[candidates[top_indices]].tolist()
            similarities += exact_scores[top_indices].tolist()
    return (
        items.select(list(item_key))
        .take(pa.array(item_rows, pa.int64()))
        .add_column(
            0, probe_key, probes[probe_key].take(pa.array(probe_rows, pa.int64()))
        )
        .append_column("similarity", pa.array(similarities, pa.float64()))
    )
