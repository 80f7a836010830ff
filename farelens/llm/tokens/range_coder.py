"""Vectorized range coding, in which one NumPy call advances thousands of independent coders (lanes).

Each lane maintains its own 62-bit interval and emits 32-bit words. A step with n inputs narrows the first n lanes to
the subinterval `[start, start + size)` of `total` equal slots. `total` must not exceed `MAX_TOTAL`.
"""

import numpy as np

_WORD_BITS, _REST_BITS = 32, 30
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = 1 << (_WORD_BITS + _REST_BITS)
MAX_TOTAL = 1 << _REST_BITS


class RangeEncoder:
    def __init__(self, n_lanes: int):
        self._low = np.zeros(n_lanes, np.int64)
        self._range = np.full(n_lanes, _FULL_RANGE, np.int64)
        self._words: list[np.ndarray] = []
        self._owners: list[np.ndarray] = []

    def encode(
        self, start: np.ndarray, size: np.ndarray, total: np.ndarray | int
    ) -> None:
        low = self._low[: len(start)]
        span = self._range[: len(start)]
        span //= total
        low += span * start
        span *= size
        (renorm_lanes,) = (span < MAX_TOTAL).nonzero()
        renorm_low = low[renorm_lanes]
        self._words.append(renorm_low >> _REST_BITS)
        self._owners.append(renorm_lanes)
        low[renorm_lanes] = (renorm_low & (MAX_TOTAL - 1)) << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS

    def finish(self) -> bytes:
        """Flush the encoder and return the per-lane word counts, followed by the words grouped by lane."""
        # The last word identifies a point in the final interval whose remaining bits are all zero.
        last_words = (self._low + (MAX_TOTAL - 1)) >> _REST_BITS
        lane_ids = np.concatenate([*self._owners, np.arange(len(last_words))]).astype(
            np.uint16
        )
        words = np.concatenate([*self._words, last_words])[
            np.argsort(lane_ids, kind="stable")
        ]
        while len(carries := np.flatnonzero(words > _WORD_MASK)):
            words[carries] &= _WORD_MASK
            words[carries - 1] += 1
        return (
            np.bincount(lane_ids).astype("<u2").tobytes()
            + words.astype("<u4").tobytes()
        )


class RangeDecoder:
    """Decoder for `RangeEncoder` output. `slot` locates the code value, then `consume` narrows to its subinterval."""

    def __init__(self, n_lanes: int, data: bytes):
        lengths = np.frombuffer(data, "<u2", n_lanes).astype(np.int64)
        words = np.frombuffer(data, "<u4", offset=2 * n_lanes).astype(np.int64)
        words = np.insert(words, np.cumsum(lengths), 0)
        lane_offsets = np.cumsum(lengths + 1) - (lengths + 1)
        # A lane's window ends two bits before a word boundary, so each refill spans two words.
        spare_bits = _WORD_BITS - _REST_BITS
        self._feed = (words[:-1] << _REST_BITS | words[1:] >> spare_bits) & _WORD_MASK
        self._code = (
            words[lane_offsets] << _REST_BITS | words[lane_offsets + 1] >> spare_bits
        )
        self._next = lane_offsets + 1
        self._range = np.full(n_lanes, _FULL_RANGE, np.int64)

    def slot(self, total: np.ndarray) -> np.ndarray:
        span = self._range[: len(total)]
        span //= total
        return self._code[: len(total)] // span

    def consume(self, start: np.ndarray, size: np.ndarray) -> None:
        code = self._code[: len(start)]
        span = self._range[: len(start)]
        code -= span * start
        span *= size
        (renorm_lanes,) = (span < MAX_TOTAL).nonzero()
        read_offsets = self._next[renorm_lanes]
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | self._feed[read_offsets]
        span[renorm_lanes] <<= _WORD_BITS
        self._next[renorm_lanes] = read_offsets + 1
