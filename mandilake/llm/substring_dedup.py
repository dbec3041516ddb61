"""Exact substring deduplication using suffix arrays sharded by content.

A window is a substring of the minimum match length. Its anchor (minimizer) is its substring with the smallest hash, so
equal windows have equal anchors, and adjacent windows usually do too. A run of windows sharing an anchor is a span.

1. Spans whose anchor occurs only once in the corpus cannot match and are filtered out. This shuffles hashes, not text.
2. The remaining spans are extracted from their texts and deduplicated map-side, keeping the first occurrence.
3. Spans are sharded by anchor. Each shard adds its spans in corpus order to a ``SuffixIndex``, which flags previously
   seen windows. The windows of a hot anchor are salted by their own hash to spread them across shards.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode,
    expr,
    inline,
    length,
    struct,
    substring,
    zeroifnull,
)

from mandilake.llm.corpus import enrich_by_key, document_key, iter_values, text_bytes
from mandilake.llm.suffix_arrays import SuffixIndex
from mandilake.session import get_task_count
from mandilake.sources.scratch import materialize, stored_result

WINDOW_BATCH_SIZE = 1 << 14

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """``min_bytes`` is the minimum length of a duplicate substring and must be at least 8.

    The other settings only affect performance: a shard indexes about ``shard_windows`` windows in batches of
    ``batch_windows``, and receives at most about ``anchor_windows`` from any one anchor.
    """

    min_bytes: int = 100
    shard_windows: int = 1_000_000
    batch_windows: int = 131_072
    anchor_windows: int = 200_000

    def __post_init__(self):
        if self.min_bytes < _WORD_BYTES:
            raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")


def dedup_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte ranges (``start``, ``end``), and ``kept``, the remaining bytes.

    A byte is removed if a window covering it also occurs earlier in the input: under a smaller ``doc_id`` (nulls last)
    or at a lower offset in the same text. Matches never cross documents. A removal can split a multi-byte character,
    so ``kept`` is binary. A null text is treated as empty. Rows with the same id and text count as one document and
    get the same result.
    """

    @arrow_udf("removed array<struct<start: long, end: long>>, kept binary")
    def remove_duplicates(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        range_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
        result_type = pa.struct({"removed": pa.list_(range_type), "kept": pa.binary()})
        return pa.array(
            map(_remove_ranges, iter_values(texts), ranges),
            result_type,
            size=len(texts),
        )

    def build_columns(duplicates: Column) -> dict[str, Column]:
        result = remove_duplicates(text_bytes(), duplicates["ranges"])
        return {"removed": result["removed"], "kept": result["kept"]}

    return enrich_by_key(
        docs, document_key(), _repeated_ranges(docs, settings), build_columns
    )


@stored_result
def _repeated_ranges(docs: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Return the byte ``ranges`` to remove for each document ``key``. Ranges may overlap."""
    texts = docs.select(document_key().alias("key"), text_bytes().alias("text")).select(
        "key.*", "text"
    )
    candidates = _shared_stretches(texts, settings.min_bytes)
    position_cols = ["id", "version", "start"]
    distinct_spans = materialize(
        candidates.groupBy("id", "version")
        .agg(collect_set(struct("anchor", "start", "end")).alias("wanted"))
        .join(texts, ["id", "version"])
        .select("id", "version", "text", inline("wanted"))
        .groupBy(
            "anchor",
            substring("text", col("start") + 1, expr("end - start")).alias("bytes"),
        )
        .agg(F.min(struct(*position_cols)).alias("first"))
        .select("anchor", "bytes", "first.*")
    )
    duplicate_spans = candidates.join(
        distinct_spans.select(*position_cols), position_cols, "left_anti"
    ).drop("anchor")
    return (
        duplicate_spans.unionByName(_find_duplicate_ranges(distinct_spans, settings))
        .groupBy(struct("id", "version").alias("key"))
        .agg(collect_set(struct("start", "end")).alias("ranges"))
    )


@stored_result
def _shared_stretches(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans whose anchor occurs more than once, in the same span or elsewhere in the corpus."""
    fields = ("anchor", "start", "end", "occurrences")

    @arrow_udf(f"array<struct<{', '.join(f'{name}: long' for name in fields)}>>")
    def extract_spans(texts: pa.Array) -> pa.Array:
        spans_per_text = [_anchor_spans(text, min_bytes) for text in iter_values(texts)]
        flat_spans = pa.StructArray.from_arrays(
            list(np.concatenate(spans_per_text, axis=1)), fields
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(part.shape[1] for part in spans_per_text)]), flat_spans
        )

    spans = materialize(texts.select("id", "version", inline(extract_spans("text"))))
    repeated_anchors = (
        spans.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    return spans.drop("occurrences").join(repeated_anchors.select("anchor"), "anchor")


def _find_duplicate_ranges(
    distinct_spans: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Find duplicate byte ranges within the distinct spans using sharded suffix arrays."""

    @arrow_udf("map<int, array<int>>")
    def assign_salts(spans: pa.Array, salts: pa.Array) -> pa.Array:
        salted_offsets = map(
            partial(_salt_windows, settings.min_bytes),
            iter_values(spans),
            iter_values(salts),
        )
        return pa.array(
            salted_offsets, pa.map_(pa.int32(), pa.list_(pa.int32())), size=len(salts)
        )

    n_windows = zeroifnull(F.sum(length("bytes") - settings.min_bytes + 1))
    salts = F.ceil(n_windows / settings.anchor_windows).alias("salts")
    hot_anchors = materialize(
        distinct_spans.groupBy("anchor")
        .agg(salts)
        .filter("salts > 1")
        .hint("rebalance")
    )
    salted_spans = distinct_spans.join(hot_anchors, "anchor").select(
        "*", explode(assign_salts("bytes", "salts")).alias("salt", "offsets")
    )
    n_shards = max(
        get_task_count(distinct_spans.sparkSession),
        ceil(distinct_spans.agg(n_windows).first()[0] / settings.shard_windows),
    )
    return (
        distinct_spans.join(hot_anchors, "anchor", "left_anti")
        .unionByName(salted_spans.drop("salts"), allowMissingColumns=True)
        .repartition(n_shards, "anchor", "salt")
        .sortWithinPartitions("id", "version", "start")
        .mapInArrow(
            partial(_scan_shard, settings),
            "id long, version long, start long, end long",
        )
    )


def _anchor_spans(text: bytes, min_bytes: int) -> np.ndarray:
    """Return a (4, n) array of each span's anchor hash, start offset, end offset and anchor occurrence count."""
    anchor_bytes = max(1, min_bytes // (3 * _WORD_BYTES)) * _WORD_BYTES
    hashes_per_window = min_bytes - anchor_bytes + 1
    parts = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(text) - min_bytes + 1, WINDOW_BATCH_SIZE):
        hashes = _window_hashes(
            text[offset : offset + WINDOW_BATCH_SIZE + min_bytes - 1], anchor_bytes
        )
        # Pack the position into the low 32 bits so that the sliding minimum also gives the argmin, leftmost on ties.
        minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, hashes_per_window - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        minimum_changes = _run_starts(minima)
        anchors = hashes[minima[minimum_changes].astype(np.uint32)].view(np.int64)
        anchor_changes = _run_starts(anchors)
        starts = offset + minimum_changes[anchor_changes]
        ends = np.append(starts[1:], offset + len(minima)) + min_bytes - 1
        parts.append(
            [
                anchors[anchor_changes],
                starts,
                ends,
                np.diff(anchor_changes, append=len(minimum_changes)),
            ]
        )
    return np.concatenate(parts, axis=1)


def _window_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at each offset of ``text``."""
    words = np.ndarray(len(text) - _WORD_BYTES + 1, "<u8", text, strides=(1,)).copy()
    hashes = np.full(len(text) - width + 1, _HASH_MULTIPLIER)
    for shift in range(0, width, _WORD_BYTES):
        hashes ^= words[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))


def _salt_windows(
    min_bytes: int, stretch: bytes, salts: int
) -> list[tuple[int, list[int]]]:
    offsets_by_salt = defaultdict(list)
    for offset in range(len(stretch) - min_bytes + 1):
        offsets_by_salt[crc32(stretch[offset : offset + min_bytes]) % salts].append(
            offset
        )
    return list(offsets_by_salt.items())


def _scan_shard(
    settings: SubstringDedupSettings, arrivals: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = SuffixIndex(settings.min_bytes)
    for batch in arrivals:
        cumulative_windows = np.cumsum(
            pc.binary_length(batch["bytes"]).to_numpy() - settings.min_bytes + 1
        )
        boundaries = [
            *_run_starts(cumulative_windows // settings.batch_windows),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield _scan_batch(index, batch[start:end])


def _scan_batch(index: SuffixIndex, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Index the windows of a batch of spans (only those at ``offsets``, if set) and return the duplicate ranges."""
    text = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
    lengths = pc.binary_length(batch["bytes"]).to_numpy()
    row_starts = np.cumsum(lengths) - lengths
    row_indices = np.repeat(np.arange(len(batch)), lengths)
    offsets = np.arange(len(text)) - row_starts[row_indices]
    is_unsalted = batch["offsets"].is_null().to_numpy(zero_copy_only=False)
    should_index = is_unsalted[row_indices] & (
        offsets <= lengths[row_indices] - index.depth
    )
    offset_counts = pc.list_value_length(batch["offsets"]).fill_null(0).to_numpy()
    should_index[
        np.repeat(row_starts, offset_counts) + batch["offsets"].flatten().to_numpy()
    ] = True

    starts = np.flatnonzero(should_index)
    duplicates = starts[index.add(text, starts)]
    is_range_start = (np.diff(duplicates, prepend=0) > index.depth) | (
        np.diff(row_indices[duplicates], prepend=-1) > 0
    )
    first = duplicates[is_range_start]
    last = duplicates[np.roll(is_range_start, -1)]
    matched_spans = batch.select(["id", "version", "start"]).take(row_indices[first])
    span_starts = matched_spans["start"].to_numpy()
    ranges = {
        "start": span_starts + offsets[first],
        "end": span_starts + offsets[last] + index.depth,
    }
    return pa.record_batch(
        {"id": matched_spans["id"], "version": matched_spans["version"], **ranges}
    )


def _remove_ranges(
    text: bytes, ranges: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    if not ranges.is_valid:
        return [], text
    starts, ends = (np.sort(bounds.to_numpy()) for bounds in ranges.values.flatten())
    is_range_start = np.append(True, starts[1:] > ends[:-1])
    starts, ends = (
        starts[is_range_start].tolist(),
        ends[np.roll(is_range_start, -1)].tolist(),
    )
    return list(zip(starts, ends)), b"".join(
        text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
    )
