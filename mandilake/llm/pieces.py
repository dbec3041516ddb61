"""Encoding and decoding with a SentencePiece BPE model, without replaying merges over the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's concatenated text encodes to exactly those two pieces. Each prefix of a text therefore has one possible last
piece: the one that ends there and is compatible with the last piece of the preceding prefix. An Aho-Corasick automaton
finds the pieces ending at each position, a dynamic programming table stores the compatible one, and the token ids are
recovered by backtracking through the table.
"""

import os
import re
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from mandilake.llm.corpus import iter_values, text_bytes, with_derived_columns
from mandilake.session import configure_arrow_batch_size

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"
REMEMBERED_WORDS = 400_000
PAIR_CACHE_SIZE = 400_000

# In scripts without spaces, a word can be a whole paragraph. Charge one extra cache unit per this many characters.
CHARS_PER_WORD = 24

_NO_PIECE = -1
_NO_MERGE_SCORE = float("-inf")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_NORMALISATION_PROBE = "  \ufb01ne \uff21  b\t\U0010fffd "


class _BoundedCache(dict):
    """A memoization cache that is cleared once the total size of its keys, per ``size_fn``, reaches ``limit``."""

    def __init__(
        self, function: Callable, limit: int, size_fn: Callable = lambda key: 1
    ):
        self.function = function
        self.limit = limit
        self.room = size_fn
        self.taken = 0

    def __missing__(self, key):
        if self.taken >= self.limit:
            self.clear()
            self.taken = 0
        self.taken += self.room(key)
        result = self[key] = self.function(key)
        return result


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model.

    Raises ``ValueError`` unless the model uses byte fallback and applies no normalisation. The sentencepiece library
    is used only to load the model and to check once that its encoding matches this implementation.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._size = processor.get_piece_size()
        self._texts = [
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            for piece_id in range(self._size)
        ]
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._surfaces = np.empty(self._size, object)
        self._scores: dict[str, float] = {}
        self._automaton = ahocorasick.Automaton()
        for piece_id, text in enumerate(self._texts):
            if processor.is_byte(piece_id):
                self._surfaces[piece_id] = bytes.fromhex(text[3:5])
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self._surfaces[piece_id] = processor.decode([piece_id]).encode()
            else:
                self._surfaces[piece_id] = text.encode()
                self._scores[text] = processor.get_score(piece_id)
                self._automaton.add_word(text, (piece_id, len(text)))
        self._automaton.make_automaton()
        self._histories = _BoundedCache(self._history, self._size)
        self._compatible = _BoundedCache(
            lambda pair: self._stay_apart(*divmod(pair, self._size)), PAIR_CACHE_SIZE
        )
        self._encoded = _BoundedCache(
            self._encode_word,
            REMEMBERED_WORDS,
            lambda word: 1 + len(word) // CHARS_PER_WORD,
        )

        # Pieces never cross a word boundary, so each word is encoded and cached independently.
        self._words = re.compile(" *[^ \n]+| +|\n").findall
        within_words = all(len(self._words(text)) == 1 for text in self._scores)
        probe = _NORMALISATION_PROBE + "".join(list(self._scores)[::50])
        if not within_words or self.encode(probe).tolist() != processor.encode(probe):
            raise ValueError(
                "need a BPE model with byte fallback, no normalisation and no pieces across words"
            )

    def encode(self, text: str) -> np.ndarray:
        """Encode ``text`` as token ids, without BOS or EOS tokens."""
        words = self._words(" " + text.replace(SPACE_MARK, " ")) if text else []
        return np.frombuffer(b"".join(map(self._encoded.__getitem__, words)), np.int32)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        raw_bytes = b"".join(self._surfaces.take(ids).tolist())
        if raw_bytes and self._texts[
            next(piece_id for piece_id in ids if self._surfaces[piece_id])
        ].startswith(" "):
            raw_bytes = raw_bytes[1:]
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return _ESCAPED_BYTE_PATTERN.sub(
                "\ufffd", raw_bytes.decode(errors="surrogateescape")
            )

    def _encode_word(self, word: str) -> bytes:
        last_piece = [_NO_PIECE] * (len(word) + 1)
        compatible = self._compatible
        vocab_size = self._size
        matched_end = -1
        for end, (piece_id, length) in self._automaton.iter(word):
            if (
                end != matched_end
                and compatible[last_piece[end + 1 - length] * vocab_size + piece_id]
            ):
                last_piece[end + 1], matched_end = piece_id, end

        ids, end = array("i"), len(word)
        while end:
            if (piece_id := last_piece[end]) == _NO_PIECE:
                end -= 1
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
            else:
                end -= len(self._texts[piece_id])
                ids.append(piece_id)
        ids.reverse()
        return ids.tobytes()

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether two adjacent pieces are compatible: both form before any merge crosses their boundary."""
        right_history = self._histories[right_id]
        if left_id == _NO_PIECE or not right_history:
            return bool(right_history)
        left_history = self._histories[left_id]
        i = 0
        j = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            # Break score ties in favour of the leftmost merge.
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return a piece's merge steps as (first symbol, last symbol, next merge score), or [] if it is unreachable."""
        symbols, steps = list(self._texts[piece_id]), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            steps.append((symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return steps if len(symbols) == 1 else []
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def load_model(path: str | None = None) -> bytes:
    """Read and validate a model file, by default from ``$TOKENIZER_DIR``.

    The returned bytes are shipped with the tasks, so executors do not need access to the file.
    """
    model = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    _get_codec(model)
    return model


def encode_documents(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full ``text`` of every row, including duplicates, without a shuffle.

    If ``decode`` is true, the same pass adds the round-tripped text as ``decoded``. Null or empty text has no tokens.
    """

    @arrow_udf("token_ids array<int>, decoded string")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model)
        ids = [
            codec.encode(text.decode(errors="replace")) for text in iter_values(texts)
        ]
        token_ids = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        )
        decoded = pa.array(
            [codec.decode(row) if decode else None for row in ids], pa.string()
        )
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        token_cols = {
            "token_ids": result["token_ids"],
            "n_tokens": size(result["token_ids"]).cast("long"),
        }
        return token_cols | {"decoded": result["decoded"]} if decode else token_cols

    configure_arrow_batch_size(docs.sparkSession)
    # Mark the UDF as nondeterministic so a downstream filter on the token ids does not encode every text twice.
    return with_derived_columns(
        docs, encode.asNondeterministic()(text_bytes()), build_output_columns
    )


def decoded_text(token_ids: Column | str, model: bytes) -> Column:
    """Decode an array column of token ids to text. Null input returns null."""

    @arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        codec = _get_codec(model)
        return pa.array(
            [
                codec.decode(ids.values.to_numpy()) if ids.is_valid else None
                for ids in rows
            ],
            pa.string(),
        )

    return decode(token_ids)


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> PieceCodec:
    """Return the Python worker's shared codec, so its caches are reused across tasks."""
    return PieceCodec(model)
