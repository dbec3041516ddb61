"""Helpers for combining and labelling boolean column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, col, when


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_null(*col_names: str) -> Column:
    """Return true if any of the given columns is null."""
    return any_of(col(col_name).isNull() for col_name in col_names)


def is_not_true(condition: Column) -> Column:
    """Return true if ``condition`` is false or null. Unlike plain negation, this does not propagate nulls."""
    return ~condition.eqNullSafe(True)


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matches(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as an array, in the given order."""
    # array_compact would be more concise, but it disables whole-stage codegen for the entire projection.
    return array_remove(
        array(
            *[
                when(condition, label).otherwise("")
                for label, condition in cases.items()
            ]
        ),
        "",
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
