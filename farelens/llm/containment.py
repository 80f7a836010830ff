"""A size-partitioned MinHash index that finds short items inside long texts.

MinHash estimates Jaccard similarity, which says little about containment unless both set sizes are known (Zhu et
al., "LSH Ensemble", 2016). Items are therefore partitioned by shingle count, in powers of two. For each partition,
a text is split into windows of that partition's size, each with its own signature.

Suppose a text contains a fraction t of an item's q shingles, at any positions, and the window size is w. For one
hash function, the probability that some window has the item's MinHash value is at least t q / (q + w), regardless
of text length. Each partition uses enough hash functions to keep the false negative rate below `miss_probability`.
Hash matches are only candidates: exact containment is then computed on the shingles themselves.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
from xxhash import xxh3_64_intdigest

from farelens.llm.batches import concat_ranges

_SMALLEST_WINDOW = 16
_FILTER_SLOTS_PER_VALUE = 32

Shingle = tuple[bytes, ...]


def shingles(words: Sequence[bytes], shingle_words: int) -> Iterator[Shingle]:
    """Yield every n-gram of `shingle_words` words. A shorter text yields a single shingle."""
    return zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )


def _hash_multiplier(purpose: bytes, seed: int) -> np.uint64:
    return np.uint64(xxh3_64_intdigest(purpose, seed) | 1)


def _hashed_shingles(
    texts: Sequence[bytes], shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the shingle count of each text."""
    # Pad short texts with empty words, which never occur in real input.
    padded = [
        words + [b""] * (shingle_words - len(words)) if words else []
        for words in map(bytes.split, texts)
    ]
    n_words = np.array([len(words) for words in padded], np.int64)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(padded)), np.uint64, n_words.sum()
    )
    counts = np.maximum(n_words - shingle_words + 1, 0)
    starts = concat_ranges(np.cumsum(n_words) - n_words, counts)
    sums = sum(
        hashes[offset:].take(starts) * _hash_multiplier(b"place", offset)
        for offset in range(shingle_words)
    )
    return sums ^ sums >> np.uint64(32), counts


def _chunk_indices(
    chunk_size: int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Chunk each text's values, returning a column of `chunk_size` indices per chunk and each text's chunk count."""
    ends = np.cumsum(counts)
    n_chunks = -(-counts // chunk_size)
    indices = (
        concat_ranges(ends - counts, n_chunks, chunk_size)
        + np.arange(chunk_size)[:, None]
    )
    return np.minimum(indices, np.repeat(ends - 1, n_chunks)), n_chunks


@dataclass(frozen=True)
class _Partition:
    """MinHash signatures for the items in one size range, stored as sorted values with their item indices."""

    n_functions: int
    values: np.ndarray
    items: np.ndarray
    may_hold: np.ndarray

    @classmethod
    def of(
        cls, items: np.ndarray, hashes: list[np.ndarray], n_functions: int
    ) -> "_Partition":
        flat = np.concatenate(hashes)
        starts = np.cumsum([0, *map(len, hashes)])[:-1]
        minhashes = [
            np.minimum.reduceat(flat * _hash_multiplier(b"order", seed), starts)
            for seed in range(n_functions)
        ]
        values = np.concatenate(minhashes).view(np.int64)
        prefilter = np.zeros(
            1 << (_FILTER_SLOTS_PER_VALUE * len(values)).bit_length() - 1, bool
        )
        prefilter[values & len(prefilter) - 1] = True
        order = np.argsort(values)
        return cls(
            n_functions,
            values[order],
            np.tile(items.astype(np.int32), n_functions)[order],
            prefilter,
        )

    def hits(self, minhashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        """Return a two-row array with the text index and MinHash value of each window that matches an item."""
        values = minhashes.view(np.int64)
        (windows,) = self.may_hold.take(values & len(self.may_hold) - 1).nonzero()
        nearest = self.values.take(
            np.searchsorted(self.values, values[windows]), mode="clip"
        )
        windows = windows[nearest == values[windows]]
        return np.stack([text_indices[windows], values[windows]])

    def items_with(self, values: np.ndarray) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self.values, values, side) for side in ("left", "right")
        )
        return self.items[concat_ranges(starts, ends - starts)]


class ContainmentIndex:
    """Containment search index. Items and texts come from `batches.normalise_texts` and are identified by position."""

    def __init__(
        self,
        items: Sequence[bytes],
        shingle_words: int,
        threshold: float,
        miss_probability: float,
    ):
        self._items = items
        self._shingle_words = shingle_words
        self._threshold = threshold
        flat, counts = _hashed_shingles(items, shingle_words)
        by_item = [
            np.unique(hashes) for hashes in np.split(flat, np.cumsum(counts))[:-1]
        ]
        sizes = np.array([len(hashes) for hashes in by_item], np.int64)
        self._hashes = np.concatenate([flat[:0], *by_item])
        self._sizes = sizes
        self._firsts = np.cumsum(sizes) - sizes
        windows = np.array(
            [
                max(_SMALLEST_WINDOW, 1 << (len(hashes) - 1).bit_length())
                for hashes in by_item
            ],
            np.int64,
        )
        self.partitions: dict[int, _Partition] = {}
        for window in np.unique(windows[sizes > 0]).tolist():
            (members,) = ((windows == window) & (sizes > 0)).nonzero()
            min_size = sizes[members].min()
            match_probability = threshold * min_size / (min_size + window)
            n_functions = math.ceil(
                math.log(miss_probability) / math.log1p(-match_probability)
            )
            self.partitions[window] = _Partition.of(
                members, [by_item[item] for item in members], n_functions
            )

    def _hits(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return all partitions' distinct `hits`, sorted by text. A window's MinHash is the minimum over its halves."""
        levels = []
        window = _SMALLEST_WINDOW
        chunk_size = _SMALLEST_WINDOW
        while window <= max(self.partitions):
            indices, counts = _chunk_indices(chunk_size, counts)
            levels.append(
                (
                    self.partitions.get(window),
                    indices,
                    np.repeat(np.arange(len(counts)), counts),
                )
            )
            window, chunk_size = 2 * window, 2
        chunks, hits = hashes.take(levels[0][1]), []
        for seed in range(
            max(partition.n_functions for partition in self.partitions.values())
        ):
            minhashes = None
            for partition, indices, text_indices in levels:
                minhashes = (
                    chunks * _hash_multiplier(b"order", seed)
                    if minhashes is None
                    else minhashes.take(indices)
                ).min(axis=0)
                if partition and seed < partition.n_functions:
                    hits.append(partition.hits(minhashes, text_indices))
        return np.unique(np.concatenate(hits, axis=1), axis=1)

    def _promising(self, items: np.ndarray, text_hashes: np.ndarray) -> np.ndarray:
        """Keep candidates whose hash containment meets the threshold, as one common phrase can match thousands."""
        sizes = self._sizes[items]
        in_text = np.isin(
            self._hashes[concat_ranges(self._firsts[items], sizes)], text_hashes
        )
        return items[
            np.add.reduceat(in_text, np.cumsum(sizes) - sizes) / sizes
            >= self._threshold
        ]

    def search(self, texts: Sequence[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, shared shingle count, item shingle count) for pairs meeting the threshold."""
        if not self.partitions:
            return
        hashes, counts = _hashed_shingles(texts, self._shingle_words)
        by_text = np.split(hashes, np.cumsum(counts))
        for text_idx, hits in groupby(
            self._hits(hashes, counts).T.tolist(), key=lambda hit: hit[0]
        ):
            values = np.array([value for _, value in hits])
            candidates = np.unique(
                np.concatenate(
                    [part.items_with(values) for part in self.partitions.values()]
                )
            )
            candidates = self._promising(candidates, by_text[text_idx])
            by_item = {
                item: set(shingles(self._items[item].split(), self._shingle_words))
                for item in candidates
            }
            shared = (
                set()
                .union(*by_item.values())
                .intersection(shingles(texts[text_idx].split(), self._shingle_words))
            )
            for item, item_shingles in by_item.items():
                if (n_shared := len(item_shingles & shared)) / len(
                    item_shingles
                ) >= self._threshold:
                    yield text_idx, int(item), n_shared, len(item_shingles)
