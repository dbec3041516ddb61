"""PII detection with base regex patterns, supplemented by spans from a character-level BiLSTM-CRF.

The tagger is trained on excerpts with labelled spans, by default the base pattern matches. To generalise beyond the
patterns, the training examples are augmented with synthetic values in other common formats and with non-PII numbers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from random import Random
from string import ascii_lowercase, digits, hexdigits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    try_mod,
    when,
    xxhash64,
)

from mandilake.llm.corpus import iter_values, text_bytes
from mandilake.llm.pii_rules import PII_KINDS, Span, base_spans, is_plausible
from mandilake.llm.tagger import (
    PAD_SYMBOL,
    Tagger,
    encode_text,
    tag_texts,
    train_tagger,
)
from mandilake.session import configure_arrow_batch_size

EXCERPT_CHARS = 80

# Augmentation templates by kind; None is non-PII. 9 is a digit, N a byte, H a group of hex digits and W a word.
VALUE_TEMPLATES = {
    "email": (
        "W@W.W",
        "W.99@W9.W.W",
        "W_W+W@W-W.W",
        "W [at] W [dot] W",
        "W.W(at)W.W",
        "W[at]W[dot]W",
        "W @ W.W",
    ),
    "ip": ("N.N.N.N", "N.N.N.N", "N[.]N[.]N[.]N", "H:H:H:H:H:H:H:H", "H:H::H:H:H"),
    "card": (
        "9999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
    ),
    None: (
        "9999-99-99",
        "99.99.9999",
        "99:99:99",
        "N.N.N",
        "9.9.",
        "N,999.99",
        "9999",
        "(N)",
        "HHHHHH",
        "@W",
        "W.W",
    ),
}

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learnt: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learnt": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training runs for ``steps`` batches, using one excerpt from each of at most ``max_training_rows`` texts."""

    max_training_rows: int = 10_000
    steps: int = 500
    seed: int = 3


def with_base_spans(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of base pattern matches, used as labels when there are no manual annotations."""

    @arrow_udf(_SPANS_TYPE)
    def match_patterns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [base_spans(text.decode(errors="replace")) for text in iter_values(texts)],
            _ARROW_SPANS_TYPE,
        )

    return docs.withColumn("spans", match_patterns(text_bytes()))


def train_pii_tagger(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> Tagger:
    """Train on ``text`` and its ``spans`` (``kind``, ``start``, ``end``). Empty input uses only synthetic examples."""
    sample_hash = pmod(xxhash64("text"), lit(2**31))
    sample_fraction = settings.max_training_rows / max(labelled_docs.count(), 1)
    span_offset = get("spans", try_mod(sample_hash, array_size("spans")).cast("int"))[
        "start"
    ] - sample_hash % (EXCERPT_CHARS // 2)
    offset = greatest(coalesce(span_offset, sample_hash % length("text")), lit(0)).cast(
        "int"
    )
    excerpt_spans = F.filter(
        "spans",
        lambda span: (span["end"] > offset) & (span["start"] < offset + EXCERPT_CHARS),
    )
    excerpts = (
        labelled_docs.filter(
            (col("text") != "") & (sample_hash < sample_fraction * 2**31)
        )
        .select(
            sample_hash,
            offset,
            substring("text", offset + 1, lit(EXCERPT_CHARS)),
            excerpt_spans,
        )
        .toDF("lot", "offset", "text", "spans")
        .distinct()
        .orderBy("lot", "text")
        .limit(settings.max_training_rows)
        .collect()
    )
    examples = _augment_excerpts(
        [_tag_excerpt(excerpt) for excerpt in excerpts] or [("", [])],
        Random(settings.seed),
    )
    return train_tagger(examples, len(PII_KINDS) + 1, settings.steps, settings.seed)


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` detected in the full ``text``, ordered by kind and then by start, without a shuffle.

    Base spans are always kept. Tagger spans are added, flagged as ``learnt``, if they overlap no base span and pass
    validation for their kind. Null and empty texts have no spans. Duplicate rows are preserved, each with its spans.
    """

    @arrow_udf(_SPANS_TYPE)
    def detect_spans(texts: pa.Array) -> pa.Array:
        decoded = [text.decode(errors="replace") for text in iter_values(texts)]
        return pa.array(
            list(map(_all_spans, decoded, tag_texts(tagger, decoded))),
            _ARROW_SPANS_TYPE,
        )

    configure_arrow_batch_size(docs.sparkSession)
    # Mark the UDF nondeterministic so that a downstream filter on the spans does not tag every text twice.
    return docs.withColumn("spans", detect_spans.asNondeterministic()(text_bytes()))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, e.g. ``<email>``. Overlapping spans are merged."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        chunk = when(
            span["start"] >= acc["end"],
            concat(prefix, lit("<"), span["kind"], lit(">")),
        )
        return struct(
            concat_ws("", acc["text"], chunk).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    sorted_spans = sort_array(
        transform(spans, lambda span: struct(span["start"], span["end"], span["kind"]))
    )
    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _all_spans(text: str, tags: np.ndarray) -> list[Span]:
    spans = base_spans(text)
    if not tags.any():
        return spans
    covered = np.zeros(len(text), bool)
    for span in spans:
        covered[span.start : span.end] = True
    boundaries = np.flatnonzero(np.diff(tags, prepend=0, append=0)).tolist()
    for start, end in zip(boundaries, boundaries[1:]):
        if (
            tags[start]
            and not covered[start:end].any()
            and is_plausible(kind := PII_KINDS[tags[start] - 1], text[start:end])
        ):
            spans.append(Span(kind, start, end, learnt=True))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span.kind), span.start))


def _tag_excerpt(excerpt: Row) -> tuple[str, list[int]]:
    tags = np.zeros(len(excerpt.text), int)
    for span in excerpt.spans or []:
        tags[max(span.start - excerpt.offset, 0) : span.end - excerpt.offset] = (
            PII_KINDS.index(span.kind) + 1
        )
    return excerpt.text, tags.tolist()


def _augment_excerpts(
    excerpts: list[tuple[str, list[int]]], rng: Random
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield random excerpts indefinitely, most with one or two synthetic values inserted at a word boundary."""
    while True:
        text, tags = rng.choice(excerpts)
        boundaries = [
            i + 1
            for i, char in enumerate(text[: EXCERPT_CHARS // 2])
            if char.isspace() and not tags[i]
        ]
        pos = rng.choice(
            boundaries if any(tags[:1]) and boundaries else [0, *boundaries]
        )
        for kind in rng.choices(list(VALUE_TEMPLATES), k=rng.choice((0, 1, 1, 2, 2))):
            value = _fill_template(rng.choice(VALUE_TEMPLATES[kind]), rng)
            separator = rng.choice((" ", " ", " ", ", ", ". ", "\n"))
            inserted_tags = [PII_KINDS.index(kind) + 1 if kind else 0] * len(value) + [
                0
            ] * len(separator)
            text, tags = (
                text[:pos] + value + separator + text[pos:],
                tags[:pos] + inserted_tags + tags[pos:],
            )
        symbols = encode_text(
            text[:EXCERPT_CHARS].ljust(EXCERPT_CHARS, chr(PAD_SYMBOL))
        )
        yield symbols, np.array((tags + [0] * EXCERPT_CHARS)[:EXCERPT_CHARS])


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "9": lambda: rng.choice(digits),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
        "H": lambda: "".join(
            rng.choices(hexdigits[:16], k=rng.choice((2, 3, 4, 4, 4)))
        ),
        "W": lambda: "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 8))),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
