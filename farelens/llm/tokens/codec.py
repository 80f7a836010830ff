"""Compress a block of token IDs, starting from fresh model and range coder state.

The block is split into lanes of about a thousand consecutive IDs, which are encoded in lockstep, in rounds of
increasing length. Each round stores the escaped IDs (those unseen in their context) using the order-0 model,
followed by every lane's entries.
"""

import struct
from itertools import pairwise

import numpy as np

from farelens.llm.tokens.context_model import MAX_VOCABULARY, ContextModel
from farelens.llm.tokens.range_coder import RangeDecoder, RangeEncoder

MAX_BLOCK_IDS = 1 << 24

# The starting step of each round; the last value is the maximum lane length.
_ROUND_EDGES = (0, 2, 8, 32, 96, 224, 512, 1024)
# Token count, vocabulary size, and the escape count for each round.
_HEADER = struct.Struct(f"<II{len(_ROUND_EDGES) - 1}I")


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // _ROUND_EDGES[-1]))
    return n_lanes, -(-n_ids // n_lanes)


def _get_round_ranges(n_steps: int) -> list[tuple[int, int]]:
    return [
        (start, min(end, n_steps))
        for start, end in pairwise(_ROUND_EDGES)
        if start < n_steps
    ]


def compress(ids: np.ndarray) -> bytes:
    """Compress up to MAX_BLOCK_IDS token IDs, each in the range [0, MAX_VOCABULARY)."""
    vocab_size = int(ids.max(initial=0)) + 1
    if (
        len(ids) > MAX_BLOCK_IDS
        or vocab_size > MAX_VOCABULARY
        or ids.min(initial=0) < 0
    ):
        raise ValueError(
            f"A block holds at most {MAX_BLOCK_IDS} ids, each from 0 to {MAX_VOCABULARY - 1}"
        )
    n_lanes, n_steps = _get_lane_shape(len(ids))
    # One row per step, plus a leading row of zeros as the context for the first step.
    grid = np.zeros((n_steps + 1, n_lanes), np.min_scalar_type(vocab_size))
    grid[1:] = (
        np.pad(ids.astype(grid.dtype), (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T
    )
    model = ContextModel(vocab_size, n_lanes)
    encoder = RangeEncoder(n_lanes)
    escape_counts = [0] * (len(_ROUND_EDGES) - 1)
    for round_index, (start, end) in enumerate(_get_round_ranges(n_steps)):
        model.recount(grid[: start + 1])
        round_ids = grid[start + 1 : end + 1]
        entries, escape_mask = model.entries_of(grid[start:end], round_ids)
        escaped_ids = round_ids[escape_mask]
        cum_freqs = model.order0_edges
        escape_counts[round_index] = len(escaped_ids)
        for offset in range(0, len(escaped_ids), n_lanes):
            batch = escaped_ids[offset : offset + n_lanes]
            encoder.encode(
                cum_freqs[batch], cum_freqs[batch + 1] - cum_freqs[batch], cum_freqs[-1]
            )
        for step in range(end - start):
            total_freq = model.predict()
            step_entries = entries[step].astype(np.int64)
            encoder.encode(*model.observe(step_entries), total_freq)
            model.advance(
                step_entries,
                round_ids[step].astype(np.int64),
                escape_mask[step].nonzero()[0],
            )
    return _HEADER.pack(len(ids), vocab_size, *escape_counts) + encoder.finish()


def _decode_novel(
    decoder: RangeDecoder, cum_freqs: np.ndarray, n_escapes: int, n_lanes: int
) -> np.ndarray:
    escaped_ids = np.empty(n_escapes, np.int64)
    for offset in range(0, n_escapes, n_lanes):
        batch = escaped_ids[offset : offset + n_lanes]
        batch[:] = (
            np.searchsorted(
                cum_freqs, decoder.slot(np.full(len(batch), cum_freqs[-1])), "right"
            )
            - 1
        )
        decoder.consume(cum_freqs[batch], cum_freqs[batch + 1] - cum_freqs[batch])
    return escaped_ids


def decompress(data: bytes) -> np.ndarray:
    """Decode the output of `compress` into token IDs, as little-endian unsigned 32-bit integers."""
    n_ids, vocab_size, *escape_counts = _HEADER.unpack_from(data)
    n_lanes, n_steps = _get_lane_shape(n_ids)
    grid = np.zeros((n_steps + 1, n_lanes), np.min_scalar_type(vocab_size))
    model = ContextModel(vocab_size, n_lanes)
    decoder = RangeDecoder(n_lanes, data[_HEADER.size :])
    for (start, end), n_escapes in zip(_get_round_ranges(n_steps), escape_counts):
        model.recount(grid[: start + 1])
        escaped_ids = _decode_novel(decoder, model.order0_edges, n_escapes, n_lanes)
        for step in range(start, end):
            entries = model.entries_at(decoder.slot(model.predict()))
            decoder.consume(*model.observe(entries))
            ids = model.ids.take(entries)
            (escaped_lanes,) = (ids == model.escape).nonzero()
            ids[escaped_lanes], escaped_ids = (
                escaped_ids[: len(escaped_lanes)],
                escaped_ids[len(escaped_lanes) :],
            )
            model.advance(entries, ids, escaped_lanes)
            grid[step + 1] = ids
    return grid[1:].T.ravel()[:n_ids].astype("<u4")
