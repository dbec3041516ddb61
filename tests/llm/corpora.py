"""Small synthetic corpora and brute-force reference helpers for testing the operators."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa

# Null and duplicate IDs, duplicate rows, null, empty and blank texts, non-ASCII text and one very long text.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \n\t\r\x0b\x0c ", "b"),
    (None, "a text whose id is missing", "a"),
    (904, "the same row, sent twice\nwith a second line", "b"),
    (904, "the same row, sent twice\nwith a second line", "b"),
    (904, "another text under the same id", None),
    (-905, "ÉTÉ été 漢字 \U0001f600 no break \x00 nul ▁mark", "é"),
    (906, " ".join(f"w{i * 7919 % 20011}" for i in range(20_000)), "a"),
]

# Column names the operators use internally. Input columns with these names must pass through unchanged.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "node",
    "root",
    "id",
    "version",
    "size",
    "label",
    "line",
    "start",
    "cell",
    "a.b",
)


def prose(random: Random, words: int) -> str:
    """Generate ``words`` random words from a small set of syllables."""
    syllables = [
        "ba",
        "ke",
        "lo",
        "mi",
        "nu",
        "ra",
        "sé",
        "to",
        "vi",
        "zu",
        "an",
        "or",
        "ph",
        "qua",
    ]
    return " ".join(
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(random: Random, text: str, num_replacements: int = 1) -> str:
    """Return ``text`` with randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_replacements):
        words[random.randrange(len(words))] = prose(random, 1)
    return " ".join(words)


def table(spark, rows: Sequence[tuple], **columns: pa.DataType):
    """Build a DataFrame of up to three partitions with the given columns plus ``CONFLICTING_COLUMN_NAMES``."""
    arrays = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(columns.items())
    }
    extra_arrays = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrays
    }
    return spark.createDataFrame(pa.table(arrays | extra_arrays)).coalesce(3)


def documents(spark, rows: Sequence[tuple]):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    return table(
        spark, padded_rows, doc_id=pa.int64(), text=pa.string(), source=pa.string()
    )


def assert_extra_columns_preserved(rows: Iterable, but: Sequence[str] = ()) -> None:
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
        if name not in but
    )


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    parent = list(range(num_nodes))

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return list(map(find, range(num_nodes)))
