"""L2-normalised text embeddings with a pluggable model."""

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from mandilake.session import configure_arrow_batch_size

DIMENSIONS = 384

# Returns one vector per text. Runs on the executors, so a large model should be loaded once per process.
EmbeddingModel = Callable[[Sequence[str]], np.ndarray]

_TERM_PATTERN = re.compile(r"[^\W_]+")
_MODEL_BATCH_SIZE = 256
_REPEAT_DAMPING = 0.75


def hashed_words(texts: Sequence[str]) -> np.ndarray:
    """Embed texts by signed feature hashing of lowercased words (Weinberger et al., 2009). This is the default model.

    Term frequencies are damped only mildly, since stronger damping lets very short chunks dominate the results.
    The model is stateless, so embeddings remain comparable as the library grows.
    """
    terms = [_TERM_PATTERN.findall(text.lower()) or text.split() for text in texts]
    term_ids, vocabulary = pd.factorize(
        np.fromiter(chain.from_iterable(terms), dtype=object)
    )
    text_ids = np.repeat(
        np.arange(len(texts)), [len(text_terms) for text_terms in terms]
    )
    pair_ids, term_counts = np.unique(
        text_ids * len(vocabulary) + term_ids, return_counts=True
    )
    text_id, term_id = np.divmod(pair_ids, len(vocabulary))

    buckets, sign_bits = np.divmod(
        (pd.util.hash_array(vocabulary) % (2 * DIMENSIONS)).astype(int), 2
    )
    weights = (1 - 2 * sign_bits[term_id]) * term_counts**_REPEAT_DAMPING
    vectors = np.bincount(
        text_id * DIMENSIONS + buckets[term_id], weights, len(texts) * DIMENSIONS
    )
    return vectors.reshape(len(texts), DIMENSIONS)


def embed(text: Column | str, model: EmbeddingModel = hashed_words) -> Column:
    """Return the L2-normalised embedding of each text, or null for null and blank texts.

    Sets a small Arrow batch size on the active session, and converts only one model batch to Python objects at a time.
    """

    @arrow_udf("array<float>")
    def embed_udf(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _MODEL_BATCH_SIZE)
            for start in range(0, max(len(texts), 1), _MODEL_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [_embed_batch(batch.to_pylist(), model) for batch in batches]
        )

    configure_arrow_batch_size(SparkSession.active())
    return embed_udf(text)


def _embed_batch(texts: list[str | None], model: EmbeddingModel) -> pa.Array:
    unique_texts = [text for text in dict.fromkeys(texts) if text and text.strip()]
    embeddings = (
        dict(
            zip(
                unique_texts,
                _normalise_rows(np.array(model(unique_texts), dtype=float)),
                strict=True,
            )
        )
        if unique_texts
        else {}
    )
    return pa.array([embeddings.get(text) for text in texts], pa.list_(pa.float32()))


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    # Hashed terms can cancel out exactly. A zero vector cannot be normalised, so replace it with a constant vector.
    vectors[~vectors.any(axis=1)] = 1.0
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
