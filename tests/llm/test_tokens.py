import io
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from farelens.llm import queries
from farelens.llm.storage import publish_file
from farelens.llm.tokens import blocks, codec, encoding, store
from farelens.llm.tokens.context_model import MAX_VOCABULARY
from farelens.llm.tokens.range_coder import MAX_TOTAL, RangeDecoder, RangeEncoder
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    make_documents_df,
    read_stored_rows,
    with_clashing_columns,
)

TOKENIZER_JSON = encoding.read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
RNG = np.random.default_rng(1)
FRAGMENTS = [
    *"ab Z  ,.!'s1<\n\t\r\x00\x1c\x7f\x85\xa0  　é语\U0001f600",
    "'ll",
    " the",
    "<|endoftext|>",
]


def library_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def expected_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        text_hash = int.from_bytes(
            xxhash.xxh64((row[1] or "").encode(), seed=42).digest(), signed=True
        )
        return row[0] is not None, row[0] or 0, text_hash

    expected, offset = [], 0
    for doc_id, text, *_ in sorted(rows, key=sort_key):
        ids = [*library_ids(text), 0]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        )
        offset += len(ids)
    return expected


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(st.integers(0, 2**32), st.sampled_from([2, 3, 1000, MAX_TOTAL]))
def test_range_coder_round_trip(seed, total):
    rng = np.random.default_rng(seed)
    # Intervals at the top of the range force carries to propagate across many words.
    starts = np.where(
        rng.random((200, 5)) < 0.6, total - 1, rng.integers(0, total, (200, 5))
    )
    sizes = rng.integers(1, total - starts + 1)
    totals = np.full(5, total)
    encoder = RangeEncoder(5)
    for start, size in zip(starts, sizes):
        encoder.encode(start, size, totals)
    decoder = RangeDecoder(5, encoder.finish())
    for start, size in zip(starts, sizes):
        slots = decoder.slot(totals)
        assert ((start <= slots) & (slots < start + size)).all()
        decoder.consume(start, size)


@pytest.mark.parametrize("length", [0, 1, 2, 1023, 1024, 1025, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 65_535, 65_536, MAX_VOCABULARY])
def test_block_compression_round_trip(length, vocabulary):
    ids = np.maximum(vocabulary - RNG.zipf(1.2, length), 0)
    assert np.array_equal(codec.decompress(codec.compress(ids)), ids)


def make_markov_sequence(order: int) -> np.ndarray:
    """Generate token IDs below 64 that look uniform but are 90% predictable from the previous `order` IDs."""
    ids = [0, 0]
    transitions = RNG.permutation(64).tolist()
    for is_noise, random_id in zip(
        RNG.random(400_000) < 0.1, RNG.integers(0, 64, 400_000).tolist()
    ):
        ids.append(
            random_id if is_noise else transitions[sum(ids[len(ids) - order :]) % 64]
        )
    return np.array(ids)


@pytest.mark.parametrize(("order", "most_bits"), [(0, 1.3), (1, 1.3), (2, 2.3)])
def test_each_context_order_contributes_to_compression(order, most_bits):
    ids = make_markov_sequence(order)
    assert 8 * len(codec.compress(ids)) / len(ids) < most_bits


@pytest.mark.parametrize("bad_id", [-1, MAX_VOCABULARY])
def test_rejects_out_of_range_token_ids(bad_id):
    with pytest.raises(ValueError, match="at most"):
        codec.compress(np.array([bad_id]))


def make_small_file() -> bytes:
    stream = io.BytesIO()
    assert blocks.write_documents(
        stream, [(1, np.arange(4)), (2, np.arange(7)), (3, np.arange(1))], 4
    ) == (3, 12)
    return stream.getvalue()


def test_block_is_readable_without_preceding_blocks():
    content = make_small_file()
    ((ids, completed_docs),) = blocks.read_blocks(
        io.BytesIO(content[content.rindex(b"FLT1") :])
    )
    assert (ids.tolist(), completed_docs) == ([4, 5, 6, 0], [[2, 7], [3, 1]])


def test_detects_corruption_at_any_byte_offset():
    content = make_small_file()
    for offset in range(len(content)):
        # Flip one bit to simulate corruption.
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset + 1 :]
        )
        with pytest.raises(blocks.CorruptTokenFileError):
            list(blocks.read_documents(io.BytesIO(corrupted)))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        ),
        max_size=3,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(batches):
    encoder = encoding.TextEncoder(TOKENIZER_JSON)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "REMEMBERED_PIECES", 5)
        for texts in batches:
            ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
            assert [
                token_ids.tolist()
                for token_ids in np.split(ids, np.cumsum(counts))[:-1]
            ] == list(map(library_ids, texts))


def test_trailing_whitespace_is_tokenized_independently_of_next_text():
    tokenizer_config = json.loads(TOKENIZER_JSON) | {"added_tokens": []}
    tokenizer_config["model"]["vocab"]["ĠĠ"] = 50_257
    tokenizer_config["model"]["merges"] = [["Ġ", "Ġ"]]
    ids, _ = encoding.TextEncoder(json.dumps(tokenizer_config)).encode(
        pa.array(["a  ", "b"])
    )
    assert ids.tolist() == [*library_ids("a"), 50_257, *library_ids("b")]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = encoding.read_tokenizer(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    ids, counts = encoding.TextEncoder(tokenizer_json).encode(
        pa.array(["Hello,  World.", ""])
    )
    assert (
        ids.tolist()
        == Tokenizer.from_str(tokenizer_json)
        .encode("Hello,  World.", add_special_tokens=False)
        .ids
    )
    assert counts.tolist() == [len(ids), 0]


def test_query_matches_reference_tokenizer(spark, medium):
    expected = [
        row[:-1] for row in expected_rows(read_stored_rows(medium, "documents"))
    ]
    assert sort_rows(
        queries.tokenize_documents(spark, medium).drop("file")
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_round_trip(spark, tmp_path, rows):
    output_dir = str(tmp_path / "token files")
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    store.write_token_files(docs_df, output_dir, n_files=3, block_ids=100_000)
    assert sort_rows(
        store.read_token_files(spark, output_dir).drop("file")
    ) == sort_rows(expected_rows(rows))
    assert sort_rows(encoding.count_tokens(docs_df, ["doc_id"])) == sort_rows(
        (row[0], row[2]) for row in expected_rows(rows)
    )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    docs_df = spark.range(0, 400, 1, 4).selectExpr("7 AS doc_id", "'a' AS text")
    manifest_df = store.write_token_files(docs_df, str(tmp_path), n_files=4)
    assert manifest_df.count() > 2 and sort_rows(
        store.read_token_files(spark, str(tmp_path)).select("start")
    ) == sort_rows(zip(range(0, 800, 2)))


def test_publish_file_is_atomic_and_idempotent(tmp_path):
    with pytest.raises(OSError, match="went away"), publish_file(
        f"file:{tmp_path}", "part.tokens"
    ) as stream:
        stream.write(b"half")
        raise OSError("The machine went away")
    assert not list(tmp_path.glob("part*"))
    for _attempt in range(2):
        with publish_file(f"file:{tmp_path}", "part.tokens") as stream:
            stream.write(b"whole")
    assert [file.read_bytes() for file in tmp_path.glob("part*")] == [b"whole"]


def test_read_fails_on_missing_block_and_write_fails_on_existing_output(
    spark, tmp_path
):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    store.write_token_files(docs_df, str(tmp_path), n_files=1, block_ids=2)
    with pytest.raises(FileExistsError):
        store.write_token_files(docs_df, str(tmp_path))
    (file,) = Path(tmp_path).glob("*.tokens")
    file.write_bytes(file.read_bytes().rpartition(b"FLT1")[0])
    with pytest.raises(PythonException, match="does not hold what the manifest lists"):
        store.read_token_files(spark, str(tmp_path)).collect()
