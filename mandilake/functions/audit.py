"""Audit log entries. Jobs append them in the same transaction as the change, so only committed changes are logged."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import convert_timezone, lit, localtimestamp, struct, to_json

from mandilake.functions.logic import alias_columns


def audit_entry(
    table_name: str,
    action: str,
    row_key: Column,
    details: Mapping[str, Column],
    actor: Column,
    timestamp: Column | None = None,
) -> list[Column]:
    """Build audit log columns for one change per row, with ``details`` as JSON. ``timestamp`` defaults to now (UTC)."""
    if timestamp is None:
        timestamp = convert_timezone(None, lit("UTC"), localtimestamp())
    return [
        timestamp.cast("timestamp_ntz").alias("at"),
        actor.alias("actor"),
        lit(table_name).alias("table_name"),
        row_key.cast("string").alias("row_pk"),
        lit(action).alias("action"),
        to_json(struct(*alias_columns(details))).alias("details"),
    ]
