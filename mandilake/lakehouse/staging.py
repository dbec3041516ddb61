"""Parse and validate the all-string purchase feed. None of these transformations require a shuffle."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from mandilake.business import DEFAULT_POLICY, Policy
from mandilake.functions.logic import all_matches, any_of
from mandilake.functions.parsing import normalise_status, parse
from mandilake.operators.reshape import filter_computed
from mandilake.quality.rules import purchase_rules
from mandilake.sources.schemas import FEED_TYPES, REQUIRED_COLUMNS
from mandilake.sources.scratch import materialize

_RAW_PREFIX = "_arrived_"


@cache
def typed_value(name: str) -> Column:
    """Trim the feed column ``name`` and cast it to its target type. Blank or unparseable values become null."""
    text = col(name)
    return (
        normalise_status(text)
        if name == "delivery_status"
        else parse(text, FEED_TYPES[name])
    )


def typed_purchases(feed: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Cast the feed columns and append ``extra_columns``. Invalid values never drop a row or fail the job."""
    return feed.select(
        *[typed_value(name).alias(name) for name in REQUIRED_COLUMNS], *extra_columns
    )


def valid_rows(feed: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the typed rows that violate none of ``rules``, with their landing date."""
    return filter_computed(typed_purchases(feed, "landed_on"), ~any_of(rules.values()))


def rejected_rows(feed: DataFrame, rules: Mapping[str, Column], name: str) -> DataFrame:
    """Return the raw rows that violate any of ``rules``, listing all violations in the column ``name``."""
    typed = typed_purchases(feed, *_prefixed_raw_columns(feed))
    return filter_computed(typed, any_of(rules.values())).select(
        *_restore_raw_columns(feed), all_matches(rules).alias(name)
    )


def split_by_validity(
    feed: DataFrame, rules: Mapping[str, Column], name: str
) -> tuple[DataFrame, DataFrame]:
    """Compute ``valid_rows`` and ``rejected_rows`` from a single materialized pass that parses each value once."""
    validated = materialize(with_validation_results(feed, rules))
    rejected = validated.filter("_rejected").select(
        *_restore_raw_columns(feed), all_matches(rules).alias(name)
    )
    return (
        validated.filter("NOT _rejected").select(*REQUIRED_COLUMNS, "landed_on"),
        rejected,
    )


def with_validation_results(feed: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return all typed rows with a ``_rejected`` flag, retaining raw values for rejected rows only."""
    # Using a generator makes the flag read the typed columns instead of parsing the values again.
    is_rejected = explode(array(any_of(rules.values())))
    validated = typed_purchases(
        feed, "landed_on", *_prefixed_raw_columns(feed)
    ).withColumn("_rejected", is_rejected)
    raw_columns = [_RAW_PREFIX + name for name in feed.columns]
    return validated.withColumns(
        {name: when(col("_rejected"), col(name)) for name in raw_columns}
    )


def valid_purchases(feed: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return typed purchases that pass all quality rules. Duplicates are kept because the feed has no unique key."""
    return valid_rows(feed, purchase_rules(policy))


def quarantined_purchases(
    feed: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return invalid feed rows unchanged, with their violations in the ``rules`` column."""
    return rejected_rows(feed, purchase_rules(policy), "rules")


def _prefixed_raw_columns(feed: DataFrame) -> list[Column]:
    """Alias the raw columns with a prefix. Packing them into a struct would copy them for every valid row."""
    return [col(name).alias(_RAW_PREFIX + name) for name in feed.columns]


def _restore_raw_columns(feed: DataFrame) -> list[Column]:
    return [col(_RAW_PREFIX + name).alias(name) for name in feed.columns]
