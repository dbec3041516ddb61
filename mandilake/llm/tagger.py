"""A character-level BiLSTM-CRF tagger, small enough to run over every character of a corpus.

The gates use piecewise linear activations, which cost a tenth as much as sigmoid and tanh in numpy. The batch is the
last axis of each array, and the two directions are stacked on a separate axis and computed together.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np

EMBEDDING_DIM = 8
HIDDEN_DIM = 16
WINDOW_SIZE = 512
WINDOW_MARGIN = 32
WINDOW_BATCH_SIZE = 384

# Each ASCII character has its own token ID. All other characters map to the last ID.
VOCAB_SIZE = 129
PAD_SYMBOL = ord("\n")

_INPUT, _FORGET, _OUTPUT, _CANDIDATE = (
    np.s_[:, gate * HIDDEN_DIM : (gate + 1) * HIDDEN_DIM] for gate in range(4)
)
_GATE_FLOOR = np.repeat(np.float32([0, 0, 0, -1]), HIDDEN_DIM)[:, None]


class Tagger(NamedTuple):
    """Model weights. ``transitions[a, b]`` scores tag b following tag a, and tag 0 means outside any span."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    transitions: np.ndarray


class _LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    earlier_cell: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def encode_text(text: str) -> np.ndarray:
    """Encode ``text`` as one token ID per code point."""
    return np.minimum(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), VOCAB_SIZE - 1
    ).astype(np.uint8)


def tag_texts(tagger: Tagger, texts: Sequence[str]) -> list[np.ndarray]:
    """Predict a tag for every character of each text.

    Overlapping windows are decoded independently. Each character takes its tag from the window in which it is
    farthest from an edge, so spans that cross window boundaries stay intact. Texts never share a window.
    """
    stride = WINDOW_SIZE - 2 * WINDOW_MARGIN
    counts = [-(-len(text) // stride) for text in texts]
    windows = np.empty((sum(counts), WINDOW_SIZE), np.uint8)
    starts = np.cumsum([0, *counts])
    for text, start, count in zip(texts, starts, counts):
        padded = np.full(count * stride + 2 * WINDOW_MARGIN, PAD_SYMBOL, np.uint8)
        padded[WINDOW_MARGIN : WINDOW_MARGIN + len(text)] = encode_text(text)
        windows[start : start + count] = np.ndarray(
            (count, WINDOW_SIZE), np.uint8, padded, strides=(stride, 1)
        )

    tags = np.empty((len(windows), stride), np.uint8)
    for start in range(0, len(windows), WINDOW_BATCH_SIZE):
        tokens = windows[start : start + WINDOW_BATCH_SIZE].T
        path = viterbi_decode(
            _emissions(tagger, _lstm_forward(tagger, tokens)), tagger.transitions
        )
        tags[start : start + WINDOW_BATCH_SIZE] = path[WINDOW_MARGIN:-WINDOW_MARGIN].T
    return [
        tags[start : start + count].ravel()[: len(text)]
        for text, start, count in zip(texts, starts, counts)
    ]


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode scores of shape (position, tag, batch) into tags of shape (position, batch). Overwrites ``emissions``."""
    for pos in range(1, len(emissions)):
        emissions[pos] += (emissions[pos - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    path = np.empty(emissions[:, 0].shape, np.intp)
    path[-1] = emissions[-1].argmax(axis=0)
    for pos in range(len(emissions) - 2, -1, -1):
        path[pos] = (emissions[pos] + transitions.take(path[pos + 1], axis=1)).argmax(
            axis=0
        )
    return path


def train_tagger(
    examples: Iterator[tuple[np.ndarray, np.ndarray]],
    num_tags: int,
    num_steps: int,
    seed: int,
    batch_size: int = 48,
) -> Tagger:
    """Maximise the CRF likelihood with Adam, given an infinite iterator of equal-length (tokens, tags) examples."""
    tagger = init_tagger(num_tags, seed)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in tagger] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = islice(examples, batch_size)
        _, grads = loss_and_gradient(
            tagger, *(np.stack(arrays, axis=1) for arrays in zip(*batch))
        )
        clip_scale = min(
            1.0, 5 / (np.sqrt(sum(np.square(grad).sum() for grad in grads)) + 1e-9)
        )
        lr = (
            0.02
            * min(1.0, 2.05 - 2 * step / num_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(tagger, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return tagger


def init_tagger(num_tags: int, seed: int) -> Tagger:
    """Initialise small random weights, with gate biases of 0.5 and a higher forget bias to retain the cell state."""
    rng = np.random.default_rng(seed)
    recurrent = rng.normal(0, 0.06, (2, 4 * HIDDEN_DIM, EMBEDDING_DIM + HIDDEN_DIM + 1))
    recurrent[:, :, -1] = np.repeat([0.5, 0.7, 0.5, 0.0], HIDDEN_DIM)
    embedding = rng.normal(0, 0.8, (EMBEDDING_DIM, VOCAB_SIZE))
    # Give characters of the same class similar embeddings, so rare ones need no training examples of their own.
    for first, last in ("09", "az", "AZ"):
        char_class = np.s_[:, ord(first) : ord(last) + 1]
        embedding[char_class] = embedding[:, [ord(first)]] + 0.1 * embedding[char_class]
    weights = (
        embedding,
        recurrent,
        rng.normal(0, 0.2, (2, num_tags, HIDDEN_DIM)),
        np.zeros((num_tags, num_tags)),
    )
    return Tagger(*(array.astype(np.float32) for array in weights))


def loss_and_gradient(
    tagger: Tagger, tokens: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the mean negative log-likelihood and its gradient. ``tokens`` and ``tags`` are both (position, batch)."""
    steps = list(_lstm_forward(tagger, tokens))
    loss, emission_grad, transition_grad = _crf_loss_and_gradients(
        _emissions(tagger, steps), tagger.transitions, tags
    )
    grads = Tagger(*map(np.zeros_like, tagger[:-1]), transition_grad)
    input_grads = []
    hidden_grad = cell_grad = 0
    for step, step_emission_grad in zip(
        reversed(steps), _stack_directions(emission_grad)[::-1]
    ):
        grads.output[...] += step_emission_grad @ step.hidden.mT
        hidden_grad = hidden_grad + tagger.output.mT @ step_emission_grad
        cell_grad = (cell_grad + hidden_grad * step.gates[_OUTPUT]) * (
            np.abs(step.cell) < 1
        )
        per_gate_grads = [
            cell_grad * step.gates[_CANDIDATE],
            cell_grad * step.earlier_cell,
            hidden_grad * step.cell,
            cell_grad * step.gates[_INPUT],
        ]
        gate_grad = np.concatenate(per_gate_grads, axis=1) * (
            (step.gates > _GATE_FLOOR) & (step.gates < 1)
        )
        grads.recurrent[...] += gate_grad @ step.inputs.mT
        input_grad = tagger.recurrent.mT @ gate_grad
        input_grads.append(input_grad[:, :EMBEDDING_DIM])
        hidden_grad = input_grad[:, EMBEDDING_DIM:-1]
        cell_grad = cell_grad * step.gates[_FORGET]
    token_grads = _sum_directions(np.stack(input_grads[::-1]))
    grads.embedding[...] = [
        np.bincount(tokens.ravel(), row.ravel(), VOCAB_SIZE)
        for row in token_grads.swapaxes(0, 1)
    ]
    return loss, grads


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(stacked: np.ndarray) -> np.ndarray:
    return stacked[:, 0] + stacked[::-1, 1]


def _lstm_forward(tagger: Tagger, tokens: np.ndarray) -> Iterator[_LstmStep]:
    hidden = cell = np.zeros((2, HIDDEN_DIM, tokens.shape[1]), tagger.recurrent.dtype)
    bias = np.ones_like(hidden[:, :1])
    for step_tokens in _stack_directions(tokens).astype(np.intp, order="C"):
        inputs = np.concatenate(
            [tagger.embedding.take(step_tokens, axis=1).swapaxes(0, 1), hidden, bias],
            axis=1,
        )
        gates = tagger.recurrent @ inputs
        for gate_slice, floor in (
            (gates[:, : 3 * HIDDEN_DIM], 0),
            (gates[_CANDIDATE], -1),
        ):
            gate_slice.clip(floor, 1, out=gate_slice)
        prev_cell, cell = cell, gates[_FORGET] * cell
        cell += gates[_INPUT] * gates[_CANDIDATE]
        hidden = gates[_OUTPUT] * cell.clip(-1, 1, out=cell)
        yield _LstmStep(inputs, gates, prev_cell, cell, hidden)


def _emissions(tagger: Tagger, steps: Iterable[_LstmStep]) -> np.ndarray:
    return _sum_directions(np.stack([tagger.output @ step.hidden for step in steps]))


def _crf_loss_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its gradients with the forward-backward algorithm, rescaling at every position."""
    batch_size = tags.shape[1]
    scores = emissions.astype(np.float64) - emissions.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    backward = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for pos in range(len(exp_scores)):
        unscaled = exp_scores[pos] * (
            exp_transitions.T @ forward[pos - 1] if pos else 1
        )
        scales[pos] = unscaled.sum(axis=0)
        forward[pos] = unscaled / scales[pos]
    exp_scores /= scales
    for pos in range(len(exp_scores) - 2, -1, -1):
        backward[pos] = exp_transitions @ (exp_scores[pos + 1] * backward[pos + 1])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        np.float64
    )
    observed_transitions = (one_hot_tags[:-1] @ one_hot_tags[1:].mT).sum(axis=0)
    expected_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    loss = (
        np.log(scales).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_transitions).sum()
    )
    grads = (
        forward * backward - one_hot_tags,
        expected_transitions - observed_transitions,
    )
    return float(loss / batch_size), *(
        (grad / batch_size).astype(emissions.dtype) for grad in grads
    )
