"""Weighted mixing of data sources, using only DataFrame operations.

Each source's documents are concatenated and split into fixed-size blocks. For each output shard, the number of blocks
per source is sampled from a multinomial distribution. A source's n-th slot is then assigned the n-th block of a
pseudorandom permutation that changes every epoch, so blocks are sampled without replacement within an epoch. Only
sizes and offsets are shuffled, never text, and large sources are distributed across many tasks.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from mandilake.llm.corpus import WORD_PATTERN, document_key
from mandilake.operators.ordering import with_running_totals
from mandilake.operators.reshape import with_summary
from mandilake.session import get_task_count
from mandilake.sources.scratch import materialize

SHUFFLE_STEPS = 32


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing.

    ``weights`` are assigned cyclically to the sources, sorted by code point with null last. The token budget is
    ``budget_share`` times the total size. Each source is capped at ``max_epochs`` times its size, and any shortfall is
    redistributed to the other sources by weight. A shard has about ``shard_blocks`` blocks of ``block_size`` tokens.
    """

    weights: tuple[float, ...] = (5, 2, 1)
    budget_share: float = 1.5
    max_epochs: int = 2
    block_size: int = 1024
    shard_blocks: int = 1024
    seed: int = 11

    def __post_init__(self):
        if not self.weights or min(self.weights) <= 0:
            raise ValueError(
                "weights must be positive; filter out the sources that should give nothing"
            )


@dataclass(frozen=True)
class Mix:
    """A mixing plan, represented as three DataFrames.

    ``sources`` has ``source``, ``weight``, ``source_size`` and ``target``. ``documents`` has a ``row`` id, ``doc_id``,
    ``source`` and ``size`` for each input row. ``pieces`` lists the token spans to read: ``length`` tokens from offset
    ``start`` of document ``row``, placed at ``block_offset`` in the block identified by ``shard`` and ``slot``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, tokens ``taken`` and ``source`` per input row."""
        token_counts = self.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
        return (
            self.documents.join(token_counts, "row", "left")
            .join(self.sources.drop("source"), "stream")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
                "source",
            )
        )


def plan_mix(
    docs: DataFrame, settings: MixSettings = MixSettings(), size: Column | None = None
) -> Mix:
    """Plan a mix of ``docs`` by ``source``. ``size`` is the token count per document and defaults to the word count.

    Each source contributes its target, rounded to a whole token, with its last block truncated to fit. The result
    depends only on the rows and the seed. Null text has size 0 and contributes nothing. A null source is treated as a
    separate source. Every row counts as a document, including duplicates and null ids. Empty input gives an empty mix.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    stream = struct("source").alias("stream")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        stream,
        _row_key(),
        zeroifnull(size).cast("long").alias("size"),
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    sources = materialize(_allocate_budget(doc_sizes, settings))
    spans = _assign_spans_to_slots(
        _blocks(doc_sizes, settings), _plan_slots(sources, settings), settings
    )
    return Mix(sources, doc_sizes, spans)


def mixed_documents(
    docs: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row of ``docs`` per sampled document and epoch, with ``text`` reduced to the sampled words.

    A fully sampled document keeps its text unchanged. Nulls and duplicates are handled as in ``plan_mix``.
    """
    doc_spans = (
        plan_mix(docs, settings)
        .pieces.groupBy("key", "row", "epoch")
        .agg(
            sort_array(collect_list(struct("start", "length"))).alias("ranges"),
            (F.sum("length") == F.max("size")).alias("whole"),
        )
    )

    def extract_spans(words: Column) -> Column:
        slices = transform(
            "ranges", lambda span: F.slice(words, span["start"] + 1, span["length"])
        )
        return btrim(array_join(flatten(slices), ""), lit(" \t\n\v\f\r"))

    tokens = regexp_extract_all("original.text", lit(rf"{WORD_PATTERN}\s*"), 0)
    text = when(col("whole"), col("original.text")).otherwise(
        transform(array(tokens), extract_spans)[0]
    )
    originals = docs.select(_row_key(), struct("*").alias("original")).dropDuplicates(
        ["key"]
    )
    return (
        originals.join(doc_spans, "key")
        .select(col("original").withField("text", text).alias("row"))
        .select("row.*")
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def apply_round(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(SHUFFLE_STEPS)), index, apply_round)


def _row_key() -> Column:
    """Build a join key that is identical for rows that match in every column."""
    return (
        document_key()
        .withField("rest", xxhash64(to_json(struct("*").dropFields("text"))))
        .alias("key")
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _allocate_budget(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate the token budget across sources with the water-filling algorithm.

    Sources saturate in order of their limit-to-weight ratio. Treating each prefix of that order as saturated gives a
    candidate level (tokens per unit weight) for the remaining sources. The final level is the maximum candidate.
    """
    totals = materialize(
        doc_sizes.groupBy("stream", "source").agg(F.sum("size").alias("source_size"))
    )
    ranked = with_running_totals(totals, [asc_nulls_last("source")], {"rank": lit(1)})
    weights = array(*[lit(float(weight)) for weight in settings.weights])
    weighted = ranked.withColumns(
        {
            "weight": weights[((col("rank") - 1) % len(settings.weights)).cast("int")],
            "limit": col("source_size") * settings.max_epochs,
        }
    )
    cumulative = with_running_totals(
        weighted,
        [col("limit") / col("weight"), "rank"],
        {"limits_so_far": "limit", "weights_so_far": "weight"},
        overall={
            "budget": F.sum("source_size") * float(settings.budget_share),
            "all_weights": F.sum("weight"),
        },
    )
    level = expr(
        "(budget - limits_so_far + limit) / (all_weights - weights_so_far + weight)"
    )
    target = least(col("limit").cast("double"), col("level") * col("weight")).alias(
        "target"
    )
    with_level = with_summary(cumulative, cumulative.agg(F.max(level).alias("level")))
    return with_level.select(
        "stream", "source", "rank", "weight", "source_size", target
    )


def _blocks(doc_sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per document and ``block`` it overlaps, with the document's token range in its source stream."""
    offsets = with_running_totals(
        doc_sizes.filter("size > 0"), ["key", "row"], {"end": "size"}, ["stream"]
    )
    first, last = (
        _int_div(offset, settings.block_size)
        for offset in (col("begin"), col("end") - 1)
    )
    return offsets.withColumn("begin", expr("end - size")).withColumn(
        "block", explode(sequence(first, last))
    )


def _plan_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a stream, ``epoch``, ``block`` and remaining token count (``wanted``)."""
    size = col("source_size")
    target = col("goal")
    block_size = settings.block_size
    blocks_per_epoch = _int_div(size + block_size - 1, block_size)
    quota = _int_div(target, size) * blocks_per_epoch + _int_div(
        target % size + block_size - 1, block_size
    )
    quotas = (
        sources.withColumn("goal", F.round("target").cast("long"))
        .filter("goal > 0")
        .withColumn("quota", quota)
    )

    # Rescale each source's cumulative draws to its quota to get an exact total while preserving the sampled pattern.
    draws = with_running_totals(
        _multinomial_counts(quotas, settings),
        ["shard"],
        {"so_far": "draws"},
        ["rank"],
        {"all_draws": F.sum("draws")},
    )
    start, end = (
        _int_div(count.cast("decimal(19,0)") * col("quota"), col("all_draws"))
        for count in (col("so_far") - col("draws"), col("so_far"))
    )
    by_shard = (
        draws.join(quotas, "rank")
        .filter(end > start)
        .repartition(get_task_count(sources.sparkSession), "shard")
    )
    samples = by_shard.withColumn("turn", explode(sequence(start, end - 1)))

    # A stream's trailing partial block is not permuted and stays last in every epoch.
    n_full_blocks = _int_div(size, block_size)
    epoch = _int_div(col("turn"), blocks_per_epoch)
    index = col("turn") % blocks_per_epoch
    epoch_key = xxhash64(lit(settings.seed), "stream", epoch)
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(epoch_key, "turn"), "rank", "turn"
    )
    return samples.select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "stream",
        epoch.alias("epoch"),
        when(index < n_full_blocks, permute_index(index, n_full_blocks, epoch_key))
        .otherwise(index)
        .alias("block"),
        (target - epoch * size - index * block_size).alias("wanted"),
    )


def _multinomial_counts(quotas: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample the number of ``draws`` per source ``rank`` and ``shard``, with at least one draw per source.

    Each source covers an integer range as long as its quota, and each slot draws a random value from the combined
    range. Splitting the ranges into equal-width bins turns the range join into an equi-join against a lookup table
    whose size is proportional to the number of sources.
    """
    total_quota, n_sources = quotas.agg(
        zeroifnull(F.sum("quota")), F.count("*")
    ).first()
    bin_size = ceil(total_quota / n_sources) if n_sources else 1
    bins = sequence(
        _int_div(expr("end - quota"), bin_size), _int_div(col("end") - 1, bin_size)
    )
    source_ranges = with_running_totals(quotas, ["rank"], {"end": "quota"}).select(
        "rank", "quota", "end", explode(bins).alias("book")
    )
    sampled_value = pmod(xxhash64(lit(settings.seed), "id"), lit(max(total_quota, 1)))
    counts = (
        quotas.sparkSession.range(total_quota)
        .select(
            _int_div(col("id"), settings.shard_blocks).alias("shard"),
            sampled_value.alias("ticket"),
        )
        .withColumn("book", _int_div(col("ticket"), bin_size))
        .join(materialize(source_ranges), "book")
        .filter("ticket >= end - quota AND ticket < end")
        .groupBy("rank", "shard")
        .count()
    )
    fallback_shard = pmod(
        xxhash64("rank"), lit(max(ceil(total_quota / settings.shard_blocks), 1))
    )
    return materialize(
        quotas.join(counts, "rank", "left").select(
            "rank",
            coalesce("shard", fallback_shard).alias("shard"),
            coalesce("count", lit(1)).alias("draws"),
        )
    )


def _assign_spans_to_slots(
    blocks: DataFrame, slots: DataFrame, settings: MixSettings
) -> DataFrame:
    block_begin = col("block") * settings.block_size
    begin = greatest("begin", block_begin)
    end = least("end", block_begin + least("wanted", lit(settings.block_size)))
    span_cols = {
        "block_offset": begin - block_begin,
        "start": begin - col("begin"),
        "length": end - begin,
    }
    return (
        blocks.join(materialize(slots), ["stream", "block"])
        .withColumns(span_cols)
        .filter("length > 0")
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "row",
            "key",
            "doc_id",
            "size",
            *span_cols,
        )
    )
