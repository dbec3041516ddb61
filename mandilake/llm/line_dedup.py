"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations.

Each line gets a MinHash signature of its character shingles. Lines that match on a band of the signature share a
bucket, and are linked if the exact Jaccard similarity of their shingles meets the threshold. Only the first occurrence
in the corpus is kept from each connected component, which includes exact duplicates.

Buckets are never expanded into all pairs. Each line is first compared with the bucket's most frequent line (the pivot),
which connects almost all of a dense cluster of near-duplicates. Pairs still in different components are then filtered
with parity bitmaps, which prune a pair only if it cannot meet the threshold (Sandes, Teodoro and Melo, 2020). The
resulting components are identical to those from an all-pairs comparison within each bucket.

Lines and shingles are identified by 64-bit hashes. A character outside the Basic Multilingual Plane counts as two.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from mandilake.llm.corpus import enrich_by_key, document_key
from mandilake.operators.components import find_roots, with_root
from mandilake.operators.reshape import prepare_for_skew_join
from mandilake.session import get_task_count
from mandilake.sources.scratch import materialize, stored_result

DARTS_PER_BIN = 3
BITMAP_WORDS = 32

# About 5% of a signature's bins are null by chance. A fraction above this limit suggests a repetitive line.
SPARSE_BIN_FRACTION = 0.125

_CHAR_BYTES = 2
_RANK_BITS = 31
_ROW_SHIFT = 50
_WHITESPACE = " \t\v\f\r"


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for fuzzy line deduplication.

    Lines are linked if the Jaccard similarity of their ``shingle_chars``-character shingles is at least ``threshold``.
    A pair with similarity s shares a bucket with a probability of about ``1 - (1 - s ** band_rows) ** bands``. With
    the defaults, that is 98.5% at 0.8 and 99.98% at 0.9.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    band_rows: int = 4
    seed: int = 7


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on ``\\n``. The first occurrence in the lowest ``doc_id`` is kept, with null ids ordered last. Blank
    lines are always kept, and a line shorter than a shingle matches only exact duplicates. Every row is returned: null
    text stays null and has zero lines, and text with all its lines removed becomes empty. Rows with the same id and
    text are treated as one document and get the same result.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": _text_without_lines(result["removed"]),
            "n_lines": zeroifnull(array_size(split("text", "\n"))).cast("long"),
            "n_removed_lines": zeroifnull(array_size(result["removed"])).cast("long"),
        }

    return enrich_by_key(
        docs, document_key(), _removed_lines(docs, settings), build_output_columns
    )


def drop_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate the lines of ``text`` like ``dedup_lines``, without adding any columns."""
    removed = _removed_lines(docs, settings)
    return enrich_by_key(
        docs,
        document_key(),
        removed,
        lambda result: {"text": _text_without_lines(result["removed"])},
    )


def _text_without_lines(removed: Column) -> Column:
    """Return ``text`` without the lines whose line numbers are in ``removed``."""

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    return when(removed.isNull(), col("text")).otherwise(
        _let(split("text", "\n"), join_remaining_lines)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, binding ``value`` once so lambdas in ``body`` do not recompute or copy it per element."""
    return transform(array(value), body)[0]


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so downstream filters and loops reuse it instead of recomputing it."""
    return explode(array(value))


@stored_result
def _removed_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the line numbers to drop (``removed``) for each document ``key``."""
    lines = (
        docs.select(_evaluate_once(document_key()).alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(ltrim("line", lit(_WHITESPACE)) != "")
        .select("key.*", "line_no", xxhash64("line").alias("node"), "line")
    )
    candidates = _candidate_lines(lines, settings)
    roots = _find_components(candidates.filter(col("line").isNotNull()), settings)

    exact_duplicates = candidates.filter("copies > 1").select("node")
    duplicate_nodes = (
        exact_duplicates.union(roots.select("node"))
        .union(roots.select("root"))
        .distinct()
    )
    occurrences = lines.join(
        prepare_for_skew_join(with_root(duplicate_nodes, roots)), "node"
    )
    occurrences = materialize(
        occurrences.select("root", struct("id", "version", "line_no").alias("place"))
    )
    first_occurrences = prepare_for_skew_join(
        occurrences.groupBy("root").agg(F.min("place").alias("keeper"))
    )
    return (
        occurrences.join(first_occurrences, "root")
        .filter("place != keeper")
        .groupBy(struct("place.id", "place.version").alias("key"))
        .agg(collect_set("place.line_no").alias("removed"))
    )


def _candidate_lines(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return ``node`` and ``copies`` for distinct lines that have exact duplicates or share a bucket with another line.

    ``line`` and the shared ``buckets`` are populated only for lines that share a bucket.
    """
    distinct_lines = lines.groupBy("node").agg(
        any_value("line").alias("line"), count("*").alias("copies")
    )
    # Make every consumer use the count. Otherwise the optimizer plans a separate shuffle of all lines without it.
    distinct_lines = distinct_lines.filter("copies > 0")
    members = _bucket_members(distinct_lines, settings)
    # Few buckets are shared, so a hash join is cheaper than sorting all members.
    shared_buckets = prepare_for_skew_join(
        members.groupBy("bucket").count().filter("count > 1")
    ).hint("shuffle_hash")
    node_buckets = (
        members.join(shared_buckets, "bucket")
        .groupBy("node")
        .agg(collect_set("bucket").alias("buckets"))
    )
    line_if_shared = when(col("buckets").isNotNull(), col("line"))
    candidates = distinct_lines.join(node_buckets, "node", "left").filter(
        "copies > 1 OR buckets IS NOT NULL"
    )
    return materialize(candidates.withColumn("line", line_if_shared))


def _bucket_members(
    distinct_lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return one row per line (``node``) and LSH ``bucket`` it belongs to.

    Building a line's shingle set costs several times as much as computing its signature, and few lines are repetitive.
    Signatures are therefore computed assuming distinct shingles, then recomputed from the shingle set for lines with
    many null bins.
    """
    member_cols = ["node", explode_outer("buckets").alias("bucket")]
    bucketed = _band_buckets(_darts_by_position(distinct_lines, settings), settings)
    sparse = distinct_lines.join(
        bucketed.select(*member_cols).filter(col("bucket").isNull()),
        "node",
        "left_semi",
    )
    rebucketed = _band_buckets(_darts_by_set(sparse, settings), settings)
    return (
        bucketed.union(rebucketed)
        .select(*member_cols)
        .filter(col("bucket").isNotNull())
    )


def _darts_by_position(
    distinct_lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Generate darts for the shingle at each position, using steps that Spark compiles into one loop over the line."""
    chars = col("chars")
    n_shingles = greatest(
        length(chars) / _CHAR_BYTES - settings.shingle_chars + 1, lit(1)
    )
    return (
        _with_darts(
            distinct_lines.select("node", _encode_fixed_width("line").alias("chars")),
            n_shingles,
            settings,
        )
        .select(
            "*",
            posexplode(_shingle_offsets(chars, settings)).alias("position", "start"),
        )
        .withColumn("shingle", xxhash64(_shingle(chars, col("start"), settings)))
    )


def _darts_by_set(distinct_lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Generate darts for each distinct shingle, so repetitive lines fill as many bins as other lines."""
    shingle_sets = distinct_lines.select(
        "node", _shingle_set("line", settings).alias("shingles")
    )
    # Sets are never empty, but with a plain explode the optimizer adds a non-empty filter that recomputes each one.
    shingles = posexplode_outer("shingles").alias("position", "shingle")
    return _with_darts(shingle_sets, size("shingles"), settings).select("*", shingles)


def _with_darts(
    distinct_lines: DataFrame, n_shingles: Column, settings: LineDedupSettings
) -> DataFrame:
    """Explode each line into one row per ``dart`` (per-shingle hash sample) index and add its rank ``cutoff``."""
    darts_per_shingle = DARTS_PER_BIN * settings.bands * settings.band_rows / n_shingles
    cutoff = _evaluate_once((darts_per_shingle * 2**_RANK_BITS).cast("long"))
    dart_index = explode(sequence(lit(0), ceil(darts_per_shingle).cast("int") - 1))
    return distinct_lines.withColumn("cutoff", cutoff).withColumn("dart", dart_index)


def _band_buckets(darts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Compute each line's LSH ``buckets``: one per MinHash band, plus a null marker if the signature is sparse.

    Each shingle generates a sequence of hash samples (darts), each with a random bin and a higher rank than the last.
    The signature is the minimum rank per bin (Dahlgaard, Knudsen and Thorup, 2017). Only a few darts per bin are
    candidates for the minimum, so the rest are filtered out before aggregation. A bin with no remaining darts is null.
    """
    n_bins = settings.bands * settings.band_rows
    rank_low_bits = shiftrightunsigned("throw", 64 - _RANK_BITS)
    rank = shiftleft(col("dart").cast("long"), _RANK_BITS).bitwiseOR(rank_low_bits)
    below_cutoff = rank < col("cutoff")
    bin_index = pmod("throw", lit(n_bins))
    # Pack the bin's band row into the bits above the rank, so each row's minimum needs an XOR instead of a branch.
    tagged_rank = shiftleft(
        call_function("div", bin_index, lit(settings.bands)), _ROW_SHIFT
    ).bitwiseOR(rank)
    row_tags = {f"row_{row}": row << _ROW_SHIFT for row in range(settings.band_rows)}
    banded = (
        darts.withColumn(
            "throw", _evaluate_once(xxhash64(col("dart") + settings.seed, "shingle"))
        )
        # Always keep the first shingle so that lines with no dart below the cutoff are not dropped.
        .filter(below_cutoff | (col("position") == 0))
        .withColumn(
            "hit",
            coalesce(
                when(below_cutoff, tagged_rank), lit(settings.band_rows << _ROW_SHIFT)
            ),
        )
        .groupBy("node", (bin_index % settings.bands).alias("band"))
        .agg(
            *[
                F.min(col("hit").bitwiseXOR(tag)).alias(name)
                for name, tag in row_tags.items()
            ]
        )
    )
    min_ranks = [when(col(name) < 1 << _ROW_SHIFT, col(name)) for name in row_tags]
    n_filled = sum(min_rank.isNotNull().cast("int") for min_rank in min_ranks)
    # A band that is at least half null is too weak a signal to match on, so salt its bucket with the node id.
    bucket = xxhash64(
        "band", *min_ranks, when(2 * n_filled <= settings.band_rows, col("node"))
    )
    buckets = [
        coalesce(
            F.max(when(col("band") == band, col("bucket"))), xxhash64("node", lit(band))
        )
        for band in range(settings.bands)
    ]
    is_sparse = n_bins - F.sum(n_filled) > SPARSE_BIN_FRACTION * n_bins
    bucket_array = when(is_sparse, array(*buckets, lit(None))).otherwise(
        array(*buckets)
    )
    bucketed = (
        banded.withColumn("bucket", bucket)
        .groupBy("node")
        .agg(bucket_array.alias("buckets"))
    )
    # All consumers of the buckets reuse this small shuffle, so the signatures are computed once.
    return bucketed.repartition(xxhash64("node"))


def _find_components(candidates: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the union-find roots of the candidate lines after merging all verified pairs."""
    texts = candidates.select("node", "line")
    pivot_priority = struct("copies", -length("line"), "node").alias("standing")
    members = materialize(candidates.select("node", pivot_priority, "buckets"))
    members = members.select("node", "standing", explode("buckets").alias("bucket"))
    pivots = prepare_for_skew_join(
        members.groupBy("bucket").agg(F.max("standing")["node"].alias("pivot"))
    )
    non_pivots = materialize(
        members.drop("standing").join(pivots, "bucket").filter("node != pivot")
    )
    roots = find_roots(
        _verify_pairs(_canonical_pairs(non_pivots, "node", "pivot"), texts, settings)
    )

    remaining_pairs = _candidate_pairs(
        materialize(with_root(non_pivots.drop("pivot"), roots)), texts, settings
    )
    new_edges = _verify_pairs(remaining_pairs, texts, settings)
    if new_edges.isEmpty():
        return roots
    merged_roots = find_roots(
        with_root(with_root(new_edges, roots, "a", "a"), roots, "b", "b")
    )
    return materialize(with_root(roots, merged_roots, "root").unionByName(merged_roots))


def _candidate_pairs(
    members: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return pairs that share a bucket, belong to different components and pass the bitmap filter."""
    sizes = members.groupBy("bucket", "root").count()
    largest_root = F.max(struct("count", "root"))["root"].alias("largest")
    unresolved_buckets = (
        sizes.groupBy("bucket")
        .agg(largest_root, count("*").alias("groups"))
        .filter("groups > 1")
    )
    members = materialize(
        members.join(prepare_for_skew_join(unresolved_buckets.drop("groups")), "bucket")
    )
    bitmaps = materialize(
        _parity_bitmaps(texts.join(members, "node", "left_semi"), settings)
    )
    members = members.join(bitmaps, "node")
    left = members.filter("root != largest").alias("one")
    right = members.alias("other")

    # Shared shingles cancel out, so the Hamming distance is a lower bound on the size of the symmetric difference.
    # Unrolling the sum over the bitmap words would make the join's generated loop too large for the JVM to compile.
    bit_counts = zip_with(
        "one.bitmap", "other.bitmap", lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    distance = aggregate(bit_counts, lit(0), lambda acc, x: acc + x)
    max_distance = (
        expr("one.size + other.size")
        * (1 - settings.threshold)
        / (1 + settings.threshold)
        + 1e-6
    )
    should_compare = expr("other.root = other.largest OR one.root < other.root")
    may_match = when(
        should_compare & (expr("abs(one.size - other.size)") <= max_distance),
        distance <= max_distance,
    )
    return _canonical_pairs(
        left.join(right, "bucket").filter(may_match), "one.node", "other.node"
    )


def _parity_bitmaps(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return each line's distinct shingle count (``size``) and a ``bitmap`` with one bit flip per distinct shingle."""
    word_index = pmod(shiftright("shingle", 6), lit(BITMAP_WORDS)).alias("word")
    words = [
        zeroifnull(F.max(when(col("word") == index, col("bits"))))
        for index in range(BITMAP_WORDS)
    ]
    return (
        texts.repartition(get_task_count(texts.sparkSession), "node")
        .select("node", _shingle_set("line", settings).alias("shingles"))
        .select("node", explode_outer("shingles").alias("shingle"))
        .groupBy("node", word_index)
        .agg(
            expr("bit_xor(shiftleft(1L, int(shingle & 63)))").alias("bits"),
            count("*").alias("size"),
        )
        .groupBy("node")
        .agg(F.sum("size").alias("size"), array(*words).alias("bitmap"))
    )


def _canonical_pairs(rows: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return rows.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    shingles = [
        _shingle_hashes(f"line_{side}", settings).alias(f"of_{side}") for side in "ab"
    ]
    # Materialize the counts before filtering, or predicate pushdown would compute the shingles several times.
    overlap_counts = materialize(
        pairs.join(texts.toDF("a", "line_a"), "a")
        .join(texts.toDF("b", "line_b"), "b")
        .repartition(get_task_count(pairs.sparkSession), "a", "b")
        .select("a", "b", *shingles)
        .selectExpr(
            "a",
            "b",
            "size(array_intersect(of_a, of_b)) AS common",
            "size(array_union(of_a, of_b)) AS total",
        )
    )
    return overlap_counts.filter(expr("common / total") >= settings.threshold).select(
        "a", "b"
    )


def _encode_fixed_width(line: str) -> Column:
    """Encode the line as fixed-width UTF-16 code units, so extracting a shingle does not rescan it."""
    return encode(make_valid_utf8(line), "UTF-16LE")


def _shingle_offsets(chars: Column, settings: LineDedupSettings) -> Column:
    last_offset = greatest(
        length(chars) - settings.shingle_chars * _CHAR_BYTES + 1, lit(1)
    )
    return sequence(lit(1), last_offset, lit(_CHAR_BYTES))


def _shingle(chars: Column, start: Column, settings: LineDedupSettings) -> Column:
    return chars.substr(start, lit(settings.shingle_chars * _CHAR_BYTES))


def _shingle_hashes(line: str, settings: LineDedupSettings) -> Column:
    def hash_shingles(chars: Column) -> Column:
        return transform(
            _shingle_offsets(chars, settings),
            lambda start: xxhash64(_shingle(chars, start, settings)),
        )

    return _let(_encode_fixed_width(line), hash_shingles)


def _shingle_set(line: str, settings: LineDedupSettings) -> Column:
    return array_distinct(_shingle_hashes(line, settings))
