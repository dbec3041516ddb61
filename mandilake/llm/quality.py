"""Quality filtering: two hard rules, then boosted trees over statistics of the whole text."""

import unicodedata
from collections import Counter
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from mandilake.llm.boosting import BoostingSettings, TreeEnsemble, fit_trees
from mandilake.llm.corpus import (
    iter_values,
    valid_labels,
    labelled_sample,
    text_bytes,
    with_derived_columns,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b'"')
REPEAT_WINDOW = 8
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_OTHER, _SPACE, _SYMBOL, _CAPITAL, _LETTER, _DIGIT, _PUNCTUATION = _CLASSES = range(7)


class TextStatistics(NamedTuple):
    """Counts for a single text. Characters are counted as code points, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    n_lines: int
    n_finished_lines: int
    n_letters: int
    n_capitals: int
    n_digits: int
    n_punctuation: int


class Feature(NamedTuple):
    """A ratio of two statistics with a monotonic constraint: increasing (1), decreasing (-1) or none (0)."""

    numerator: str
    denominator: str
    direction: int


FEATURES = (
    Feature("n_symbols", "word_chars", -1),
    Feature("n_capitals", "n_letters", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_letters", "word_chars", 1),
    Feature("n_finished_lines", "n_lines", 1),
    Feature("n_digits", "word_chars", 0),
    Feature("n_punctuation", "word_chars", 0),
    Feature("n_distinct_words", "n_words", 0),
    Feature("word_chars", "n_words", 0),
    Feature("n_words", "n_lines", 0),
)


def compute_statistics(text: bytes) -> TextStatistics:
    """Compute the word, line and character statistics of a UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    code_points = np.frombuffer(
        text.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    class_counts = np.bincount(
        _character_classes().take(code_points, mode="clip"), minlength=len(_CLASSES)
    ).tolist()
    return TextStatistics(
        n_words=len(words),
        word_chars=len(code_points) - class_counts[_SPACE],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_distinct_words=len(set(words)),
        n_lines=len(lines),
        n_finished_lines=sum(line.rstrip().endswith(SENTENCE_ENDS) for line in lines),
        n_letters=class_counts[_CAPITAL] + class_counts[_LETTER],
        n_capitals=class_counts[_CAPITAL],
        n_digits=class_counts[_DIGIT],
        n_punctuation=class_counts[_PUNCTUATION],
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    settings: BoostingSettings = BoostingSettings(),
) -> TreeEnsemble:
    """Fit a model to ``labels.quality`` on at most ``max_training_rows`` documents, collecting only their statistics.

    Null labels are ignored. Without labels, every text scores 0.5.
    """
    sample = labelled_sample(docs, valid_labels(labels, "quality"), max_training_rows)
    training_data = (
        sample.select("doc_id", "label", _quality_struct(None).alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    directions = np.array([feature.direction for feature in FEATURES])
    return fit_trees(
        _feature_matrix(training_data["found"].combine_chunks()),
        training_data["label"].to_numpy(),
        directions,
        settings,
    )


def score_quality(
    docs: DataFrame,
    model: TreeEnsemble,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``REPORTED_STATISTICS``, ``base_failed``, ``kept`` and ``quality_score`` columns, without a shuffle.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them fall in repeated 8-word windows. Otherwise it is kept if it scores at least ``min_score``. A null text is
    treated as empty and fails. Only ``text`` is read, so duplicate rows get the same result.
    """

    def build_columns(stats: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * stats["n_repeat_words"] > max_repeat_percent * stats["n_words"]
        )
        base_failed = (stats["n_words"] < min_words) | is_repetitive
        return {name: stats[name] for name in REPORTED_STATISTICS} | {
            "base_failed": base_failed,
            "kept": ~base_failed & (stats["score"] >= min_score),
            "quality_score": stats["score"],
        }

    return with_derived_columns(docs, _quality_struct(model), build_columns)


def _quality_struct(model: TreeEnsemble | None) -> Column:
    """Build a struct column of text statistics, including ``score`` if a model is given."""
    fields = [f"{name} long" for name in TextStatistics._fields] + (
        ["score double"] if model else []
    )

    @arrow_udf(", ".join(fields))
    def compute_quality(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [compute_statistics(text) for text in iter_values(texts)], np.int64
        ).reshape(-1, len(TextStatistics._fields))
        stats = pa.StructArray.from_arrays(list(counts.T), TextStatistics._fields)
        if model is None:
            return stats
        scores = model.probability(_feature_matrix(stats))
        return pa.StructArray.from_arrays(
            [*stats.flatten(), scores], [*TextStatistics._fields, "score"]
        )

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
    return compute_quality.asNondeterministic()(text_bytes())


def _feature_matrix(stats: pa.StructArray) -> np.ndarray:
    counts = {name: stats.field(name).to_numpy() for name in TextStatistics._fields}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts[denominator], 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _count_repeated_words(words: list[bytes]) -> int:
    def iter_windows():
        return zip(*[islice(words, start, None) for start in range(REPEAT_WINDOW)])

    counts = Counter(iter_windows())
    if len(counts) > len(words) - REPEAT_WINDOW:
        return 0
    starts = np.flatnonzero(
        np.fromiter(map(counts.__getitem__, iter_windows()), np.int64) > 1
    )
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


@cache
def _character_classes() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last code point is unassigned, and its entry is used for all higher code points.
    """
    by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT, "P": _PUNCTUATION}
    categories = [unicodedata.category(chr(code)) for code in range(0x10000)]
    classes = np.array(
        [
            _CAPITAL if name == "Lu" else by_category.get(name[0], _OTHER)
            for name in categories
        ]
    )
    classes[list(b" \t\n\v\f\r")] = _SPACE
    classes[list(SYMBOLS.encode())] = _SYMBOL
    return classes
