"""An incremental index of fixed-length strings: suffix arrays under the logarithmic method (Bentley and Saxe, 1980).

The index stores each string as an offset into its text. Strings are materialized only one block at a time, so an index
of tens of millions of strings fits in a single task's memory.
"""

from typing import NamedTuple

import numpy as np

SUFFIXES_AT_ONCE = 65_536


class Level(NamedTuple):
    """A suffix array of offsets into ``text``, sorted by their ``depth``-byte prefixes, which are all distinct."""

    text: np.ndarray
    suffixes: np.ndarray
    depth: int

    def strings(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the ``depth``-byte strings that start at the given offsets."""
        return np.ndarray(
            len(self.text) - self.depth + 1, f"S{self.depth}", self.text, strides=(1,)
        )[suffixes]

    def size_class(self) -> int:
        """Return the power-of-two size class. Levels in the same class are within a factor of two in size."""
        return len(self.suffixes).bit_length()


class SuffixIndex:
    """An index of all ``depth``-byte strings added so far, with at most one level per size class."""

    def __init__(self, depth: int):
        self.depth = depth
        self.levels: list[Level] = []

    def add(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Add the strings of ``text`` at ``starts``. Return a mask of those seen earlier in this or any prior batch."""
        _, first_indices = np.unique(
            Level(text, starts, self.depth).strings(starts), return_index=True
        )
        for level in self.levels:
            _, is_indexed = _merge_scan(
                level, Level(text, starts[first_indices], self.depth)
            )
            first_indices = first_indices[~is_indexed]

        new_level = Level(text, starts[first_indices], self.depth)
        while self.levels and self.levels[-1].size_class() <= new_level.size_class():
            new_level = _merge_levels(self.levels.pop(), new_level)
        if len(new_level.suffixes):
            self.levels.append(new_level)

        is_duplicate = np.ones(len(starts), bool)
        is_duplicate[first_indices] = False
        return is_duplicate


def _merge_scan(old: Level, new: Level) -> tuple[np.ndarray, np.ndarray]:
    """Merge-scan both levels. For each suffix of ``new``, return its rank in ``old`` and whether it occurs there."""
    ranks = np.full(len(new.suffixes), len(old.suffixes))
    is_indexed = np.zeros(len(new.suffixes), bool)
    old_pos = new_pos = 0
    old_block = new_block = ()
    while old_pos < len(old.suffixes) and new_pos < len(new.suffixes):
        old_block = (
            old_block
            if len(old_block)
            else old.strings(old.suffixes[old_pos : old_pos + SUFFIXES_AT_ONCE])
        )
        new_block = (
            new_block
            if len(new_block)
            else new.strings(new.suffixes[new_pos : new_pos + SUFFIXES_AT_ONCE])
        )
        probe_keys, new_block = np.split(
            new_block, new_block.searchsorted(old_block[-1:], "right")
        )
        positions = old_block.searchsorted(probe_keys)
        ranks[new_pos : new_pos + len(probe_keys)] = old_pos + positions
        is_indexed[new_pos : new_pos + len(probe_keys)] = (
            old_block[positions] == probe_keys
        )
        new_pos += len(probe_keys)
        if len(new_block):
            old_pos, old_block = old_pos + len(old_block), ()
    return ranks, is_indexed


def _merge_levels(old: Level, new: Level) -> Level:
    ranks, _ = _merge_scan(old, new)
    suffixes = np.insert(old.suffixes, ranks, new.suffixes + len(old.text))
    return Level(np.concatenate([old.text, new.text]), suffixes, old.depth)
