"""Adaptive context-mixing model that predicts the next token ID from order-0, order-1 and order-2 contexts.

    P(x | a, b) = w * [x is the most recent successor of a, b] + (1 - w) * P(x | b)
    P(x | b)    = (count(b, x) - DISCOUNT) / count(b) + (DISCOUNT * successors(b) / count(b)) * P(x)

Order-2 predictions are updated after every token. A separate weight `w` is learned for each history of recent hits
and misses. Order-1 and order-0 counts are refreshed between rounds by calling `recount`.

The model's symbols are *entries*: either an observed bigram or a context's escape symbol, which represents all IDs
not yet seen in that context. An escaped ID is coded with the order-0 model alone. A lane's previous entry identifies
its last two IDs, so it serves as the order-2 context without hashing. All lanes in a block share one model.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_VOCABULARY = 1 << 19
DISCOUNT = 0.75

# Together with MAX_VOCABULARY, these keep every total frequency within the range coder's limit.
_SLOTS_PER_ENTRY = 16
_MAX_ODDS, _ODDS_BITS = 63, 8

_RECORD_BITS = 4
_RECORDS = 1 << _RECORD_BITS
_STEPS_PER_WEIGHT_UPDATE = 16


class ContextModel:
    """Next-token model. At each step, both encoder and decoder call `predict`, `observe` and `advance` in order."""

    def __init__(self, vocab_size: int, n_lanes: int):
        self.escape = vocab_size
        self._key_type = np.uint32 if vocab_size < 1 << 16 else np.uint64
        self._escape_keys = self._pair_keys(
            np.arange(vocab_size, dtype=np.uint32), np.uint32(self.escape)
        )
        self._keys = self._escape_keys
        # Each entry's most recent successor, with the hit history packed into the low bits.
        self._followers = np.arange(vocab_size) << _RECORD_BITS
        self._state = np.zeros(n_lanes, np.int64)
        self._previous = np.zeros(n_lanes, np.int64)
        self._surplus = np.zeros(_RECORDS)
        self._misses = np.ones(_RECORDS)
        self._odds = np.zeros(_RECORDS, np.int64)
        self._steps = 0

    def _pair_keys(self, prev_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
        keys = np.multiply(prev_ids, self.escape + 1, dtype=self._key_type)
        keys += ids
        return keys.ravel()

    def recount(self, history: np.ndarray) -> None:
        """Rebuild the order-0 and order-1 mixture from all IDs seen so far, given as one row per step."""
        bigram_keys = np.concatenate(
            [self._escape_keys, self._pair_keys(history[:-1], history[1:])]
        )
        keys, counts = np.unique(bigram_keys, return_counts=True)
        contexts = (keys // self._key_type(self.escape + 1)).astype(np.int64)
        self.ids = keys.astype(np.int64) - contexts * (self.escape + 1)
        self._escapes = np.flatnonzero(self.ids == self.escape)
        counts[self._escapes] = 0
        self._lay_out(contexts, counts)

        remap = np.searchsorted(keys, self._keys)
        successors = (
            self._escapes[np.where(self.ids == self.escape, contexts, self.ids)]
            << _RECORD_BITS
        )
        successors[remap] = remap[
            self._followers >> _RECORD_BITS
        ] << _RECORD_BITS | self._followers & (_RECORDS - 1)
        self._keys, self._followers, self._state = keys, successors, remap[self._state]

    def _lay_out(self, contexts: np.ndarray, counts: np.ndarray) -> None:
        """Quantize the mixed probabilities into a cumulative frequency table, ordered by context."""
        offsets = np.concatenate([[0], self._escapes[:-1] + 1])
        # Order 0 uses continuation counts (distinct contexts per ID), which best predict an ID in a new context.
        order0 = 1 + _SLOTS_PER_ENTRY * np.bincount(self.ids)
        order0[self.escape] = 0
        self.order0_edges = np.cumsum(order0) - order0
        backoff_freqs = order0[self.ids]
        backoff_freqs[self._escapes] = self.order0_edges[-1] - np.add.reduceat(
            backoff_freqs, offsets
        )

        n_successors = self._escapes - offsets
        order0_weight = DISCOUNT * n_successors / self.order0_edges[-1]
        slots_per_count = (
            _SLOTS_PER_ENTRY
            * (n_successors + 1)
            / np.maximum(np.add.reduceat(counts, offsets), 1)
        )
        smoothed_counts = (
            np.maximum(counts - DISCOUNT, 0) + order0_weight[contexts] * backoff_freqs
        )
        self._sizes = (smoothed_counts * slots_per_count[contexts]).astype(np.int64) + 1
        cum_freqs = np.concatenate([[0], np.cumsum(self._sizes)])
        self._starts, self._ends = cum_freqs[:-1], cum_freqs[1:]
        self._bases = self._starts[offsets]
        self._totals = self._ends[self._escapes] - self._bases
        self._owners = None

    def entries_of(
        self, prev_ids: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry for each bigram and a mask marking the escapes. Used by the encoder."""
        pool = pa.system_memory_pool()
        index = pc.index_in(
            pa.array(self._pair_keys(prev_ids, ids)),
            pa.array(self._keys),
            memory_pool=pool,
        )
        entries = (
            pc.coalesce(index, pa.scalar(-1, index.type), memory_pool=pool)
            .to_numpy()
            .reshape(ids.shape)
            .copy()
        )
        is_escape = entries < 0
        entries[is_escape] = self._escapes[prev_ids[is_escape]]
        return entries, is_escape

    def predict(self) -> np.ndarray:
        """Add extra slots for the entry predicted by order 2, and return each lane's total slot count."""
        successors = self._followers.take(self._state)
        self._guess, self._record = successors >> _RECORD_BITS, successors & (
            _RECORDS - 1
        )
        self._base, self._total = self._bases.take(self._previous), self._totals.take(
            self._previous
        )
        self._extra = self._total * self._odds.take(self._record) >> _ODDS_BITS
        return self._total + self._extra

    def entries_at(self, slots: np.ndarray) -> np.ndarray:
        """Return the entry whose interval contains each lane's slot. Used by the decoder."""
        if self._owners is None:
            self._owners = np.repeat(
                np.arange(len(self._sizes), dtype=np.int32), self._sizes
            )
        slots = slots + self._base
        order1_slots = np.minimum(
            slots, np.maximum(self._starts.take(self._guess), slots - self._extra)
        )
        return self._owners.take(order1_slots).astype(np.int64)

    def observe(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with the observed entries, and return the start and size of their slot intervals."""
        is_hit = entries == self._guess
        self._followers[self._state] = entries << _RECORD_BITS | (
            self._record << 1 | is_hit
        ) & (_RECORDS - 1)
        self._steps += 1
        if self._steps % _STEPS_PER_WEIGHT_UPDATE == 0:
            self._reweigh(is_hit)
        start = self._starts.take(entries)
        size = self._ends.take(entries) - start + self._extra * is_hit
        return start - self._base + self._extra * (entries > self._guess), size

    def _reweigh(self, is_hit: np.ndarray) -> None:
        """Update the odds w / (1 - w) so that the expected number of order-2 hits matches the observed number."""
        expected_hits = self._sizes[self._guess] / self._total
        self._surplus += np.bincount(self._record, is_hit - expected_hits, _RECORDS)
        self._misses += np.bincount(self._record, ~is_hit, _RECORDS)
        self._odds = (
            np.clip(self._surplus / self._misses, 0, _MAX_ODDS) * (1 << _ODDS_BITS)
        ).astype(np.int64)

    def advance(
        self, entries: np.ndarray, ids: np.ndarray, escaped_lanes: np.ndarray
    ) -> None:
        """Advance the context to `ids`. After an unseen bigram, the new ID's escape entry is the order-2 context."""
        entries[escaped_lanes] = self._escapes[ids[escaped_lanes]]
        self._state, self._previous = entries, ids
