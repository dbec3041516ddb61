"""Near-duplicate document detection using SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments. Two similar fingerprints must be within a small radius in at least one segment,
so probing a small Hamming ball per segment and verifying each candidate's full distance gives no false negatives.
Each segment's table is sharded by the segment's leading bits, and a fingerprint probes the shards its ball overlaps.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    inline,
    lit,
    lower,
    lpad,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from mandilake.llm.corpus import document_key, iter_values, text_bytes
from mandilake.llm.tiles import UnionFind, compare_in_tiles
from mandilake.operators.components import find_roots, with_component_minimum
from mandilake.sources.scratch import materialize, stored_result

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_536
PROBE_BATCH_SIZE = 128


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprints use ``shingle_words``-word shingles and match at a Hamming distance of at most ``max_distance``.

    The other settings only affect performance. Fewer ``segments`` mean larger Hamming balls but fewer false positives,
    which pays off beyond a few billion documents. A shard holds about ``shard_rows`` fingerprints, and a task compares
    at most two blocks of ``block_rows``.
    """

    shingle_words: int = 4
    max_distance: int = 4
    segments: int = 3
    shard_rows: int = 1024
    block_rows: int = 8192


@dataclass(frozen=True)
class _Segment:
    shift: int
    width: int
    radius: int

    def values(self, fingerprints: np.ndarray) -> np.ndarray:
        return (fingerprints >> np.uint64(self.shift)) & np.uint64(
            (1 << self.width) - 1
        )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed 64-bit integer. A bit is set if it is set in over half of the shingle hashes.

    Only A to Z are lower-cased. A text with too few words is one shingle, and one without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def simhash_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint`` and ``component_id`` (the component's smallest id) for every input row.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are preserved. Null ids
    sort last, so ``component_id`` is null only if every id in the component is null. Empty input gives empty output.
    """
    hex_fingerprint = lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias(
        "fingerprint"
    )
    return _grouped(docs, settings).select(
        "doc_id", hex_fingerprint, col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component: the first by id, deduplicated if it is repeated."""
    representative_keys = (
        _grouped(docs, settings).filter("key = leader.key").select("key").distinct()
    )
    keyed_rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    tie_break = to_json(col("row").dropFields("text"))
    return (
        keyed_rows.groupBy("key")
        .agg(min_by("row", tie_break).alias("row"))
        .join(representative_keys, "key")
        .select("row.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of pairs within ``settings.max_distance``.
    """
    segments = _plan_segments(settings)
    shard_bits = min(
        (fingerprints.count() // settings.shard_rows).bit_length(),
        FINGERPRINT_BITS // settings.segments,
    )
    probes = [
        probe
        for index, segment in enumerate(segments)
        for probe in _probe_shards(index, segment, shard_bits)
    ]
    # Distance is symmetric, so a cross-shard pair only needs to be probed in one direction.
    shard_members = (
        fingerprints.select("node", inline(array(*probes)))
        .filter("shard >= home")
        .select(
            "node",
            struct("segment", "shard").alias("cell"),
            expr("shard = home").alias("resident"),
        )
    )
    compare = partial(_link_tile, segments, settings.max_distance)
    return compare_in_tiles(
        shard_members, settings.block_rows, compare, "a long, b long"
    )


@stored_result
def _grouped(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, settings.shingle_words) for text in iter_values(texts)],
            pa.int64(),
        )

    hashed_docs = materialize(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            compute_fingerprints(text_bytes()).alias("node"),
        )
    )
    nodes = materialize(
        hashed_docs.groupBy("node").agg(F.min(struct("key", "doc_id")).alias("first"))
    )
    roots = find_roots(link_similar_fingerprints(nodes, settings))
    return hashed_docs.join(
        with_component_minimum(nodes, roots, "first", "leader").drop("first"), "node"
    )


def _plan_segments(settings: SimHashSettings) -> list[_Segment]:
    """Split the fingerprint bits into segments such that the sum of ``radius + 1`` exceeds ``max_distance``.

    By the pigeonhole principle, every matching pair is then within the radius of at least one segment.
    """
    bit_splits = np.array_split(np.arange(FINGERPRINT_BITS), settings.segments)
    distance_splits = np.array_split(
        np.arange(settings.max_distance + 1), settings.segments
    )
    return [
        _Segment(int(bits[0]), len(bits), len(distances) - 1)
        for bits, distances in zip(bit_splits, distance_splits)
        if len(distances)
    ]


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]


def _probe_shards(
    segment_index: int, segment: _Segment, shard_bits: int
) -> Iterator[Column]:
    home_shard = shiftrightunsigned(
        "node", segment.shift + segment.width - shard_bits
    ).bitwiseAND((1 << shard_bits) - 1)
    for mask in _hamming_ball(shard_bits, segment.radius):
        yield struct(
            lit(segment_index).alias("segment"),
            home_shard.alias("home"),
            home_shard.bitwiseXOR(mask).alias("shard"),
        )


def _link_tile(
    segments: list[_Segment], max_distance: int, left: pa.Table, right: pa.Table
) -> pa.Table:
    tile = left if left is right else pa.concat_tables([left, right])
    segment = segments[tile["cell"][0]["segment"].as_py()]
    nodes = tile["node"].to_numpy()
    in_home_shard = tile["resident"].to_numpy()
    fingerprints = nodes.view(np.uint64)
    left_rows = np.arange(len(left))
    right_rows = np.arange(len(left), len(tile))
    union_find = UnionFind(len(tile))
    for probe_rows, build_rows in (
        [(left_rows, left_rows)]
        if left is right
        else [(left_rows, right_rows), (right_rows, left_rows)]
    ):
        for probes, candidates in _table_matches(
            segment,
            segment.values(fingerprints),
            probe_rows,
            build_rows[in_home_shard[build_rows]],
        ):
            is_match = (
                np.bitwise_count(fingerprints[probes] ^ fingerprints[candidates])
                <= max_distance
            )
            union_find.link(probes[is_match], candidates[is_match])
    non_root_rows = np.flatnonzero(union_find.root != np.arange(len(tile)))
    return pa.table(
        {"a": nodes[non_root_rows], "b": nodes[union_find.root[non_root_rows]]}
    )


def _table_matches(
    segment: _Segment,
    values: np.ndarray,
    probe_rows: np.ndarray,
    build_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe row, build row) pairs whose segment values are within the segment's radius."""
    masks = np.array(_hamming_ball(segment.width, segment.radius), np.uint64)
    build_rows = build_rows[np.argsort(values[build_rows])]
    build_keys = values[build_rows]
    for start in range(0, len(probe_rows), PROBE_BATCH_SIZE):
        probe_batch = probe_rows[start : start + PROBE_BATCH_SIZE]
        probe_keys = (values[probe_batch, None] ^ masks).ravel()
        ends = build_keys.searchsorted(probe_keys, "right")
        counts = ends - build_keys.searchsorted(probe_keys, "left")
        positions = np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
        yield np.repeat(probe_batch.repeat(len(masks)), counts), build_rows[positions]
