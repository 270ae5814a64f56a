"""A logistic context-mixing model of bytes (Mahoney, 2005), in the steps that tasks run.

A byte is eight binary decisions. For each, one predictor per context length looks up how the
decision fell before in that very context. Their log-odds are mixed by a set of weights, chosen by a
gate that sees how much evidence the longest contexts have. An adaptive map then corrects what the
mix gets wrong systematically. A byte with its context is an event; equal events are worked out
once. An event cut to one predictor's context length is a gram, and each gram has its own count.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierwise.llm import arrays

# Two bytes that UTF-8 never uses: what precedes every text, and what ends it.
_BEFORE, _END = 0xFE, 0xFF
_PSEUDO_COUNT = 0.4
_EVIDENCE_LEVELS = 8
_NUM_GATES = _EVIDENCE_LEVELS**2
_MAX_LOG_ODDS = 12
_CALIBRATION_CELLS = 256 * (2 * _MAX_LOG_ODDS + 1)
_CALIBRATION_PRIOR_WEIGHT = 20.0
_EVENTS_PER_STEP = 1024
_EVENTS_PER_LOOKUP = 128 * _EVENTS_PER_STEP
_LEARNING_RATE = 0.05
_SHIFTS = np.arange(8, 0, -1)[:, None]


@dataclass(frozen=True)
class Counts:
    """Sorted ``grams``, and the running total of their counts from 0."""

    grams: np.ndarray
    running: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, times: np.ndarray) -> "Counts":
        """Take grams in any order; the counts of equal ones add up."""
        grams = grams.view(np.uint64)
        order = np.argsort(grams)
        return cls(grams[order], arrays.counts_to_offsets(times[order]))

    def decisions(self, grams: np.ndarray) -> np.ndarray:
        """How often each of the eight decisions of each gram was 0 and 1 in its context.

        The bytes that share their leading bits are a range of grams, which every decision halves.
        """
        distinct, places = np.unique(grams, return_inverse=True)
        low = self.running[np.searchsorted(self.grams, distinct >> 8 << 8)]
        high = self.running[np.searchsorted(self.grams, distinct | 255, "right")]
        found = np.empty((len(distinct), 8, 2), np.float32)
        for decision, shift in enumerate(range(7, -1, -1)):
            middle = self.running[
                np.searchsorted(self.grams, (distinct >> shift | 1) << shift)
            ]
            found[:, decision, 0], found[:, decision, 1] = middle - low, high - middle
            is_one = distinct >> shift & 1 == 1
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return found.take(places, axis=0)


@dataclass(frozen=True)
class Contexts:
    """The predictors: one per context length in ``orders``."""

    orders: tuple[int, ...] = (0, 1, 2, 3, 4)

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or list(self.orders) != sorted(
            set(self.orders) & set(range(8))
        ):
            raise ValueError(
                "give two or more context lengths from 0 to 7, in ascending order"
            )

    def events(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each byte, below the bytes before it, as one number; and the offsets of the texts."""
        history = self.orders[-1]
        texts = pc.ascii_lower(column).cast(pa.binary()).fill_null(b"")
        framed = pc.binary_join_element_wise(
            bytes([_BEFORE] * history), texts, bytes([_END]), b""
        )
        offsets, data = arrays.from_binary_column(framed)
        padded = np.concatenate([data, np.full(history, _BEFORE, np.uint8)])
        return (
            arrays.sliding_uint64(padded, ">")[: len(data)]
            >> np.uint64(56 - 8 * history),
            offsets,
        )

    def distinct_events(
        self, column: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The distinct events of some texts, and how often each occurs."""
        events, times = np.unique(self.events(column)[0], return_counts=True)
        real = events & 255 != _BEFORE
        return events[real], times[real]

    def grams(self, events: np.ndarray) -> np.ndarray:
        """The gram for each predictor and event, filled up with ends, which no context holds."""
        fillers = [2**64 - 256 ** (order + 1) for order in self.orders]
        return events | np.array(fillers, np.uint64)[:, None]

    def count(self, columns: Iterable[pa.Array]) -> Counts:
        """How often each gram occurs in the texts."""
        events, times = self.distinct_events(pa.chunked_array(columns))
        grams, places = np.unique(self.grams(events).ravel(), return_inverse=True)
        totals = _weighted_bincount(
            places, np.tile(times, len(self.orders)), len(grams)
        )
        return Counts(grams, arrays.counts_to_offsets(totals))

    @property
    def state_shape(self) -> tuple[int, int]:
        """The shape of what ``Mixer.learn`` returns."""
        return _NUM_GATES + _CALIBRATION_CELLS, len(self.orders) + 1


@dataclass(frozen=True)
class Mixer:
    """The whole model: the predictors' counts, the gated weights and the map's running sums."""

    contexts: Contexts
    counts: Counts
    weights: np.ndarray
    energy: np.ndarray
    evidence: np.ndarray
    map_errors: np.ndarray
    map_evidence: np.ndarray

    @classmethod
    def of(
        cls, contexts: Contexts, counts: Counts, state: np.ndarray | None = None
    ) -> "Mixer":
        """Start from equal weights, or from a sum of the states that ``learn`` returned."""
        state = np.zeros(contexts.state_shape) if state is None else state
        gates = state[:_NUM_GATES]
        cells = state[_NUM_GATES:]
        weights = (gates[:, 1:] + 1 / len(contexts.orders)) / (gates[:, :1] + 1)
        weights = weights.T.astype(np.float32, order="C")
        energy = np.full(weights.shape, 1e-3)
        evidence = np.zeros(_NUM_GATES)
        return cls(contexts, counts, weights, energy, evidence, *cells.T[:2].copy())

    def learn(self, columns: Iterable[pa.Array]) -> np.ndarray:
        """Go through counted texts online: predict a portion, then adapt to its errors.

        Each decision is taken out of the counts before it is predicted, so the weights suit unseen
        text. The returned state is weighted by its evidence, so those of many tasks can be added.
        A further call goes on from here, and its state covers this one too.
        """
        for events, times, found in self._steps(columns):
            inputs, gates, mixed, cells = self._mix(events, found, leave_out=True)
            chances = 1 / (1 + np.exp(-mixed))
            times = np.broadcast_to(times, chances.shape)
            errors = (_to_bit_decisions(events)[1] - chances) * times
            seen = _weighted_bincount(gates, times, _NUM_GATES)
            slopes = np.array(
                [_weighted_bincount(gates, errors * row, _NUM_GATES) for row in inputs]
            ) / (seen + 20)
            self.energy[:] += slopes**2
            self.evidence[:] += seen
            self.weights[:] += _LEARNING_RATE * slopes / np.sqrt(self.energy)
            self.map_errors[:] += _weighted_bincount(cells, errors, _CALIBRATION_CELLS)
            self.map_evidence[:] += _weighted_bincount(
                cells, chances * (1 - chances) * times, _CALIBRATION_CELLS
            )

        state = np.zeros(self.contexts.state_shape)
        state[:_NUM_GATES] = np.vstack([self.evidence, self.weights * self.evidence]).T
        state[_NUM_GATES:, :2] = np.stack([self.map_errors, self.map_evidence], axis=1)
        return state

    def code_lengths(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """The bits that each text takes, its end included."""
        events, offsets = self.contexts.events(column)
        encoded = pa.array(events).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        costs = self.event_bits(distinct)
        costs[distinct & 255 == _BEFORE] = 0
        return arrays.row_sums(costs[encoded.indices.to_numpy()], offsets)

    def event_bits(self, events: np.ndarray) -> np.ndarray:
        """The bits that the last byte of each event takes."""
        bits = np.empty(len(events))
        for rows, found in self._look_up(events):
            _, _, mixed, cells = self._mix(events[rows], found, leave_out=False)
            correction = self.map_errors[cells] / (
                self.map_evidence[cells] + _CALIBRATION_PRIOR_WEIGHT
            )
            against = (mixed + correction.clip(-1, 1)) * (
                1 - 2 * _to_bit_decisions(events[rows])[1]
            )
            bits[rows] = np.log2(1 + np.exp(against)).sum(axis=0)
        return bits

    def _steps(self, columns: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, ...]]:
        """Each column's distinct events, their times and counts, in small shuffled portions."""
        for column in columns:
            events, times = self.contexts.distinct_events(column)
            order = np.argsort(arrays.mix64(events))
            for rows, found in self._look_up(events[order]):
                yield events[order[rows]], times[order[rows]], found

    def _look_up(self, events: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Small portions of events, with the zeros and ones by predictor, decision and event."""
        for first in range(0, len(events), _EVENTS_PER_LOOKUP):
            grams = self.contexts.grams(events[first : first + _EVENTS_PER_LOOKUP])
            found = [self.counts.decisions(row) for row in grams]
            for start in range(0, grams.shape[1], _EVENTS_PER_STEP):
                stop = start + _EVENTS_PER_STEP
                portion = np.array([row[start:stop].swapaxes(0, 1) for row in found])
                yield slice(first + start, first + stop), portion

    def _mix(
        self, events: np.ndarray, found: np.ndarray, leave_out: bool
    ) -> tuple[np.ndarray, ...]:
        """The predictors' log-odds, the gate, the mixed log-odds and the cell of the map."""
        nodes, outcomes = _to_bit_decisions(events)
        own_ones = outcomes.astype(np.float32) * leave_out
        zeros = np.maximum(found[..., 0] - (leave_out - own_ones), 0)
        ones = np.maximum(found[..., 1] - own_ones, 0)
        inputs = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        levels = np.minimum(
            np.log(1 + 2 * (zeros[-2:] + ones[-2:])), _EVIDENCE_LEVELS - 1
        )
        second, first = levels.astype(np.int64)
        gates = first * _EVIDENCE_LEVELS + second
        mixed = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        mixed = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return (
            inputs,
            gates,
            mixed,
            (mixed + _MAX_LOG_ODDS + 0.5).astype(np.int64) * 256 + nodes,
        )


def _to_bit_decisions(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each event's eight decisions: the bits so far behind a leading 1, and the outcome."""
    marked = (events & 255 | 256).view(np.int64)
    return marked >> _SHIFTS, marked >> (_SHIFTS - 1) & 1


def _weighted_bincount(cells: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(cells.ravel(), values.ravel(), size)
