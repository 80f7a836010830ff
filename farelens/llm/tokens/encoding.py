"""Encode text as token IDs using a tokenizer file from the `tokenizers` library."""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from farelens.llm.batches import map_texts, concat_ranges

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 6 << 20
REMEMBERED_PIECES = 300_000
MAX_CACHE_BYTES = 8 << 20

_WORDS_PER_STRING = 32
_STRINGS_PER_CALL = 64
_PIECES_PER_COPY = 1 << 16
_SPACE, _NEWLINE, _FIRST_MARK, _LAST_MARK = b" \n!."
# Pattern for pieces the byte-level pre-tokenizer would not split, and the delimiter used to join them into one string.
_PLAIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"
_SEPARATOR = "\0"
# Mask of bytes that cannot start a Unicode whitespace character or a special token.
_BEGINS_WORD = np.arange(256) > _SPACE
_BEGINS_WORD[list(b"<\xc2\xe1\xe2\xe3")] = False
_UNCUT_SPECIAL_TOKEN = re.compile(r"<[^\n -.]*")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level tokenizer in TOKENIZER_DIR."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


def _build_byte_pre_tokenizer() -> pre_tokenizers.ByteLevel:
    return pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)


def _never_merges_across_words(tokenizer: Tokenizer) -> bool:
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    ((separator, _),) = _build_byte_pre_tokenizer().pre_tokenize_str(_SEPARATOR)
    return (
        config["normalizer"] is None
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model["type"] == "BPE"
        and not any(
            model[key]
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not model["ignore_merges"]
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(
            _UNCUT_SPECIAL_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


@lru_cache(maxsize=1)
def _load_tokenizers(definition: str) -> tuple[Tokenizer, Tokenizer | None]:
    """Load the tokenizer and, if piecewise encoding is safe, a faster variant for pre-split words."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _never_merges_across_words(tokenizer):
        return tokenizer, None
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = _build_byte_pre_tokenizer()
    return tokenizer, word_tokenizer


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = [np.zeros(0, np.uint32)], []
    for start in range(0, len(texts), _STRINGS_PER_CALL):
        batch = texts.slice(start, _STRINGS_PER_CALL).to_pylist()
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        counts += map(len, encoded)
    return np.concatenate(ids), np.array(counts, np.int64)


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode plain words like `_encode_whole`, packing several into each string to reduce per-string overhead."""
    data, offsets = _to_string_buffers(
        pc.binary_join_element_wise(words, "", _SEPARATOR)
    )
    ids, _ = _encode_whole(
        tokenizer,
        _from_string_buffers(
            data, np.append(offsets[:-1:_WORDS_PER_STRING], offsets[-1])
        ),
    )
    is_separator = ids == tokenizer.encode(_SEPARATOR).ids[0]
    return ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1


def _to_string_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their zero-based offsets, including the final end offset."""
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _from_string_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offset_buffer = pa.py_buffer(offsets.astype(np.int32, copy=False))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offset_buffer, pa.py_buffer(data)
    )


def _find_piece_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits and both sides tokenize independently.

    Boundaries fall before a word's leading space, between a letter and punctuation, and around a single newline.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == _SPACE)
    is_boundary[spaces] = _BEGINS_WORD.take(data[1:].take(spaces))
    is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= (
        is_letter & (data[1:] >= _FIRST_MARK) & (data[1:] <= _LAST_MARK)
    )
    newlines = np.flatnonzero(data[1:-1] == _NEWLINE) + 1
    newlines = newlines[
        (data[newlines - 1].view(np.int8) > _SPACE) & _BEGINS_WORD[data[newlines + 1]]
    ]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    # A text's trailing space must not be treated as the leading space of the next text's first word.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary).astype(np.int32)


class TextEncoder:
    """Caching encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    Byte-level BPE never merges across words, so only uncached pieces are passed to the library.
    Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._known = pa.array([], pa.string())
        self._ids = np.zeros(0, np.uint32)
        self._id_edges = np.zeros(1, np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        tokenizer, word_tokenizer = _load_tokenizers(self._definition)
        if word_tokenizer is None:
            return _encode_whole(tokenizer, texts)[1]
        return self._look_up(texts)[1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        tokenizer, word_tokenizer = _load_tokenizers(self._definition)
        if word_tokenizer is None:
            return _encode_whole(tokenizer, texts)
        piece_indices, counts = self._look_up(texts)
        lengths = np.diff(self._id_edges)
        chunks = np.split(
            piece_indices, range(_PIECES_PER_COPY, len(piece_indices), _PIECES_PER_COPY)
        )
        ids = [
            self._ids.take(
                concat_ranges(self._id_edges.take(chunk), lengths.take(chunk))
            )
            for chunk in chunks
        ]
        return np.concatenate(ids), counts

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into pieces, cache new ones, and return each piece's cache index and each text's token count."""
        self._forget_overflow()
        data, text_offsets = _to_string_buffers(texts.cast(pa.string()))
        offsets = _find_piece_boundaries(data, text_offsets)
        # Arrow's default allocator would retain the hash table's memory, making it unavailable to NumPy.
        pool = pa.system_memory_pool()
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._known, _from_string_buffers(data, offsets)], pool),
            memory_pool=pool,
        )
        piece_indices = encoded.indices.to_numpy()[len(self._known) :]
        if len(encoded.dictionary) > len(self._known):
            self._learn(encoded.dictionary[len(self._known) :])
            self._known = encoded.dictionary
        token_offsets = np.zeros(len(offsets), np.int32)
        np.cumsum(np.diff(self._id_edges)[piece_indices], out=token_offsets[1:])
        return piece_indices, np.diff(
            token_offsets[np.searchsorted(offsets, text_offsets)]
        )

    def _learn(self, pieces: pa.StringArray) -> None:
        """Encode new pieces and append their token IDs to the cache."""
        tokenizer, word_tokenizer = _load_tokenizers(self._definition)
        is_word = pc.match_substring_regex(pieces, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        counts = np.zeros(len(pieces), np.int32)
        word_ids, counts[is_word] = _encode_words(
            word_tokenizer, pieces.filter(is_word)
        )
        other_ids, counts[~is_word] = _encode_whole(tokenizer, pieces.filter(~is_word))
        ids = np.zeros(counts.sum(), np.uint32)
        is_word_token = np.repeat(is_word, counts)
        ids[is_word_token], ids[~is_word_token] = word_ids, other_ids
        self._id_edges = np.concatenate(
            [self._id_edges, len(self._ids) + np.cumsum(counts)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids])

    def _forget_overflow(self) -> None:
        """Trim the cache to its limits, keeping the earliest pieces because they tend to be the most frequent."""
        cumulative_bytes = np.cumsum(
            pc.binary_length(self._known[:REMEMBERED_PIECES]).to_numpy()
        )
        n_retained = int(np.searchsorted(cumulative_bytes, MAX_CACHE_BYTES, "right"))
        self._known, self._id_edges = (
            self._known[:n_retained],
            self._id_edges[: n_retained + 1],
        )
        self._ids = self._ids[: self._id_edges[-1]]


def count_tokens(
    docs: DataFrame,
    keep_cols: list[str | Column],
    text: str = "text",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return `keep_cols` and `n_tokens`, which includes the end-of-document token. Null text is treated as empty."""
    encoder = TextEncoder(read_tokenizer(tokenizer_path))
    return map_texts(
        docs,
        keep_cols,
        text,
        "n_tokens bigint",
        lambda texts: [encoder.count(texts) + 1],
        SLICE_BYTES,
    )
