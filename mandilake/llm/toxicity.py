"""Toxicity scoring by compression distance.

Two zstandard dictionaries are trained, one for toxic and one for ordinary text. Every window of a document is
compressed with both, and the window's gain is the number of bytes the toxic dictionary saves. A calibration model
fitted on held-out labelled documents converts a document's gains into a probability.

Toxic text differs from ordinary text by only a few words, so a frequency-based trainer such as zstandard's own
produces two dictionaries that differ only by noise. This module selects discriminative content instead. The toxic
dictionary contains the words that occur mostly in toxic text. Both contain the ordinary words that partially match
those, so these matches cancel out.
"""

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exp,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from mandilake.llm.boosting import sigmoid
from mandilake.llm.corpus import (
    enrich_by_key,
    document_key,
    iter_values,
    valid_labels,
    labelled_sample,
    text_bytes,
)
from mandilake.session import get_task_count, configure_arrow_batch_size
from mandilake.sources.scratch import materialize, stored_result

MIN_MATCH = 5
STEM_BYTES = 6
MAX_GAIN = 12
BYTES_PER_INFORMATIVE_WINDOW = 400

# Prior for the calibration weights, used as is when there are no labels: a bias, then one weight per feature.
PRIOR_WEIGHTS = (-4.0, 0.0, 0.0, 1.0)
PRIOR_STRENGTH = 0.5

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
# zstandard stores a block uncompressed unless it shrinks by several bytes. This padding makes every window shrink.
_DICTIONARY_PADDING = b"\1" * 24


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for toxicity scoring. Documents scoring at least ``threshold`` are classified as toxic.

    The dictionaries are trained on at most ``max_training_rows`` labelled documents and their ``max_words`` most
    frequent words. A word is toxic if at least ``min_toxic_share`` of its occurrences are in toxic text, after adding
    ``smoothing`` pseudo-counts at the average ratio. One in ``calibration_folds`` labelled documents, plus any beyond
    the training limit, are held out for calibration.
    """

    threshold: float = 0.3
    window_bytes: int = 56
    window_step: int = 40
    max_training_rows: int = 12_000
    max_words: int = 300_000
    min_toxic_share: float = 0.58
    smoothing: float = 3.0
    calibration_folds: int = 4


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the toxic and ordinary zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to every row of ``docs``, training on ``labels.toxic``.

    A score depends only on the document's full text. Null text is treated as empty and scores like any text with no
    compression gain. Null labels are ignored, and without labels nothing is toxic. Duplicate rows are each scored.
    """

    def build_output_columns(match: Column) -> dict[str, Column]:
        return {
            "score": match["score"],
            "predicted": (match["score"] >= settings.threshold).cast("int"),
        }

    return enrich_by_key(
        docs, document_key(), _scores(docs, labels, settings), build_output_columns
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_toxicity`` predicts to be toxic, leaving the rest unchanged."""
    toxic_scores = _scores(docs, labels, settings).filter(
        col("score") >= settings.threshold
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return keyed_docs.join(toxic_scores, "key", "left_anti").select("row.*")


def train_dictionaries(
    sample: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> CompressionDictionaries:
    """Train both dictionaries on ``text`` and its 0/1 ``label``.

    A word is counted once per distinct pair of neighbouring words, so duplicate text does not inflate the counts.
    """

    @arrow_udf("array<struct<word: binary, context: binary>>")
    def extract_contexts(texts: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"word": pa.binary(), "context": pa.binary()}))
        return pa.concat_arrays(
            [
                pa.array([_extract_word_contexts(text)], arrow_type)
                for text in iter_values(texts)
            ]
        )

    configure_arrow_batch_size(sample.sparkSession)
    word_counts = (
        sample.repartition(get_task_count(sample.sparkSession), "doc_id")
        .select("label", inline(extract_contexts(text_bytes())))
        .select("label", "word", F.hash("context"))
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), count("*").alias("uses"))
        # The limit cuts through equally rare words. Breaking those ties by label would bias their stems towards toxic.
        .orderBy(desc("uses"), xxhash64("word"), "word")
        .limit(settings.max_words)
        .toArrow()
        .sort_by(
            [("uses", "descending"), ("toxic", "descending"), ("word", "ascending")]
        )
    )
    words, toxic_counts, total_counts = (
        column.to_pylist() for column in word_counts.columns
    )
    ratios = _compute_toxic_ratios(
        words, toxic_counts, total_counts, settings.smoothing
    )
    toxic_words = [
        word for word, ratio in ratios.items() if ratio >= settings.min_toxic_share
    ]
    ordinary_words = [
        word for word, ratio in ratios.items() if ratio < settings.min_toxic_share / 2
    ]
    toxic_part = _build_dictionary_content(toxic_words)
    shared_part = _build_dictionary_content(
        _find_partial_matches(ordinary_words, toxic_words)
    )
    # The padding gives a shared word the same offset, and so the same cost, in both dictionaries.
    return CompressionDictionaries(
        toxic_part + shared_part, bytes(len(toxic_part)) + shared_part
    )


def make_window_gain_scorer(
    dictionaries: CompressionDictionaries, settings: ToxicitySettings
) -> Callable[[bytes], np.ndarray]:
    """Return a function that computes the bytes saved by the toxic dictionary on each overlapping window of a text."""
    compress_toxic = _make_compressor(dictionaries.toxic)
    compress_ordinary = _make_compressor(dictionaries.ordinary)
    width = settings.window_bytes
    step = settings.window_step

    def compute_gains(text: bytes) -> np.ndarray:
        normalized = b" ".join([b"", *_words(text), b""])
        windows = (
            _DICTIONARY_PADDING + normalized[i : i + width]
            for i in range(0, max(len(normalized) - width + step, 1), step)
        )
        return np.array(
            [
                len(compress_ordinary(window)) - len(compress_toxic(window))
                for window in windows
            ]
        )

    return compute_gains


@stored_result
def _scores(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    doc_labels = materialize(
        valid_labels(labels, "toxic").join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    training_labels = doc_labels.filter(
        pmod(F.hash("doc_id"), lit(settings.calibration_folds)) != 0
    )
    sample = materialize(
        labelled_sample(docs, training_labels, settings.max_training_rows)
    )
    dictionaries = train_dictionaries(sample, settings)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        compute_gains = make_window_gain_scorer(dictionaries, settings)
        return pa.array(
            [
                _extract_gain_features(compute_gains(text), settings)
                for text in iter_values(texts)
            ],
            pa.list_(pa.float64()),
        )

    features = materialize(
        docs.select(
            "doc_id",
            document_key().alias("key"),
            extract_features(text_bytes()).alias("evidence"),
        )
    )
    bias, *weights = _fit_calibration(
        features.join(doc_labels.join(sample, "doc_id", "left_anti"), "doc_id")
    )
    logit = sum(
        (col("evidence")[i] * weight for i, weight in enumerate(weights)), lit(bias)
    )
    return features.select("key", (1 / (1 + exp(-logit))).alias("score")).distinct()


def _words(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _extract_word_contexts(text: bytes) -> list[tuple[bytes, bytes]]:
    """Pair each word with its two neighbours, skipping tokens too short to match or too long to be real words."""
    words = _words(text)
    trigrams = zip([b"", *words], words, [*words[1:], b""])
    return [
        (word, before + b" " + after)
        for before, word, after in trigrams
        if MIN_MATCH - 2 <= len(word) <= 40
    ]


def _compute_toxic_ratios(
    words: list[bytes],
    toxic_counts: list[int],
    total_counts: list[int],
    smoothing: float,
) -> dict[bytes, float]:
    """Return the fraction of each word's occurrences that are toxic, smoothing rare words towards their stem's ratio."""
    base_rate = min(sum(toxic_counts) / max(sum(total_counts), 1), 0.5)
    stem_toxic, stem_total = Counter(), Counter()
    for word, n_toxic, n_total in zip(words, toxic_counts, total_counts):
        stem_toxic[word[:STEM_BYTES]] += n_toxic
        stem_total[word[:STEM_BYTES]] += n_total

    def compute_ratio(word: bytes, n_toxic: int, n_total: int) -> float:
        stem = word[:STEM_BYTES]
        stem_prior = (stem_toxic[stem] - n_toxic + smoothing * base_rate) / (
            stem_total[stem] - n_total + smoothing
        )
        return (n_toxic + smoothing * stem_prior) / (n_total + smoothing)

    return dict(zip(words, map(compute_ratio, words, toxic_counts, total_counts)))


def _find_partial_matches(
    ordinary_words: Iterable[bytes], toxic_words: Iterable[bytes]
) -> list[bytes]:
    """Return the first ordinary word for each distinct sequence of byte n-grams shared with the toxic words."""

    def get_ngrams(word: bytes) -> list[bytes]:
        padded = b" " + word + b" "
        return [padded[i : i + MIN_MATCH] for i in range(len(padded) - MIN_MATCH + 1)]

    toxic_ngrams = {ngram for word in toxic_words for ngram in get_ngrams(word)}
    word_by_ngrams: dict[tuple[bytes, ...], bytes] = {}
    for word in ordinary_words:
        if shared_ngrams := tuple(
            ngram for ngram in get_ngrams(word) if ngram in toxic_ngrams
        ):
            word_by_ngrams.setdefault(shared_ngrams, word)
    return list(word_by_ngrams.values())


def _build_dictionary_content(words: list[bytes]) -> bytes:
    """Concatenate ``words`` in reverse order, so the first ones are at the end, where matches are cheapest to encode.

    The content is padded because zstandard ignores dictionaries shorter than eight bytes.
    """
    return bytes(8) + b"\0".join(b" " + word + b" " for word in reversed(words))


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # zstandard silently skips the start of a dictionary larger than its window or tables, so size those to fit.
    size_log = len(content).bit_length()
    sizes = {
        "window_log": max(20, size_log + 1),
        "hash_log": max(17, size_log),
        "chain_log": max(17, size_log + 1),
    }
    # A binary tree search finds a toxic word among many similar entries, where a hash chain hits its search limit.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2, min_match=MIN_MATCH, search_log=8, **sizes
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


def _extract_gain_features(
    gains: np.ndarray, settings: ToxicitySettings
) -> list[float]:
    """Return the two highest gains and the top-k mean, rounded to a quarter byte. k grows with the text length."""
    sorted_gains = np.sort(np.append(gains, [0, 0]).clip(0, MAX_GAIN))[::-1]
    top_k = max(2, len(gains) * settings.window_step // BYTES_PER_INFORMATIVE_WINDOW)
    return [
        float(sorted_gains[0]),
        float(sorted_gains[1]),
        round(4 * sorted_gains[:top_k].mean()) / 4,
    ]


def _fit_calibration(labelled: DataFrame) -> list[float]:
    """Fit a logistic regression of ``label`` on ``evidence``, using all rows aggregated into a few thousand bins."""
    bins = sorted(
        labelled.groupBy("evidence").agg(F.sum("label"), count("*")).collect()
    )
    prior = np.array(PRIOR_WEIGHTS)
    table = np.array(
        [[n_toxic, n_rows, 1, *features] for features, n_toxic, n_rows in bins]
    ).reshape(-1, 2 + len(prior))
    n_toxic = table[:, 0]
    n_rows = table[:, 1]
    inputs = table[:, 2:]
    weights = np.zeros(len(prior))
    for _ in range(50):
        probs = sigmoid(inputs @ weights)
        gradient = inputs.T @ (n_rows * probs - n_toxic) + PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = inputs.T * (
            n_rows * probs * (1 - probs)
        ) @ inputs + PRIOR_STRENGTH * np.eye(len(prior))
        weights -= np.linalg.solve(hessian, gradient)
    return weights.tolist()
