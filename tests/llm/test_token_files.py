import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from storytide.llm.direct_codes import ShardReader, encode_shard
from storytide.llm.queries import load_default_vocabulary, build_token_stream_index
from storytide.llm.token_files import TokenFiles
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, table


class ByteCountingFile:
    def __init__(self, data: bytes) -> None:
        self.data, self.fetched = data, 0

    def read_at(self, size: int, offset: int) -> bytes:
        self.fetched += size
        return self.data[offset : offset + size]


def make_shard_file(ids):
    return ByteCountingFile(
        b"".join(encode_shard(pa.array([1]), ids, np.array([0, len(ids)])))
    )


def encode_text(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


@pytest.mark.parametrize("symbols", [1, 256, 257, 512, 1025, 70_000])
def test_shard_reader_reads_arbitrary_ranges(symbols):
    rng = np.random.default_rng(symbols)
    ids = rng.permutation(np.arange(2 * symbols, dtype=np.uint32) % symbols * 3)
    reader = ShardReader(make_shard_file(ids))
    ranges = [
        (0, len(ids)),
        (len(ids), len(ids)),
        *np.sort(rng.integers(0, len(ids), (50, 2))),
    ]
    assert all(
        np.array_equal(reader.read(start, end), ids[start:end]) for start, end in ranges
    )
    assert all(reader.read(i, i + 1) == ids[i] for i in range(min(len(ids), 1100)))
    with pytest.raises(IndexError):
        reader.read(0, len(ids) + 1)


def test_point_lookup_reads_few_bytes_and_storage_is_under_two_bytes_per_token():
    ids = (49_000 - np.random.default_rng(1).zipf(1.3, 500_000) % 49_000).astype(
        np.uint32
    )
    reader = ShardReader(file := make_shard_file(ids))
    rare_position, file.fetched = int(ids.argmin()), 0
    assert reader.read(rare_position, rare_position + 1) == ids[rare_position]
    assert file.fetched < 80 and len(file.data) < 2 * len(ids)


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError):
        ShardReader(ByteCountingFile(b"something else"))


def test_edge_case_rows_round_trip(spark, tokenizer, tmp_path, monkeypatch):
    monkeypatch.setattr("storytide.llm.tokenizing.TEXT_BYTES", 100_000)
    rng = random.Random(6)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng, 900)) for doc_id in rng.sample(range(800), 250)),
    ]
    files = TokenFiles(spark, str(tmp_path / "token files"))
    files.write(documents(spark, rows), load_default_vocabulary(spark, 2))
    (tmp_path / "token files" / "tokens-of-a-failed-attempt.dac").write_bytes(b"DAC")

    actual = sorted(files.documents().collect(), key=lambda row: row.start)
    expected = sort_rows(
        (doc_id, encode_text(tokenizer, text).tobytes()) for doc_id, text in rows
    )
    assert (
        files.manifest().count()
        > files.manifest().select("file").distinct().count()
        > 1
    )
    assert sort_rows((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(r.n_tokens for r in actual)
    ]

    stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4")
    valid_positions = {0, len(stream) - 1, *rng.sample(range(len(stream)), 200)}
    positions_df = table(
        spark, zip([*valid_positions, 0, -1, None, len(stream)]), "position long"
    )
    assert rows_of(files.tokens_at(positions_df)) == [
        (i, stream[i]) for i in sorted(valid_positions)
    ]


def test_empty_input_writes_empty_stream_that_cannot_be_overwritten(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    vocabulary = load_default_vocabulary(spark, 2)
    files.write(documents(spark, []), vocabulary)
    assert files.documents().collect() == []
    with pytest.raises(FileExistsError):
        files.write(documents(spark, []), vocabulary)


def test_query_returns_offsets_and_checksums(spark, small_sample, tokenizer):
    source_rows = (
        pq.read_table(f"{small_sample}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected, start = [], 0
    for row in source_rows:
        ids = encode_text(tokenizer, row["text"])
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert rows_of(build_token_stream_index(spark, small_sample)) == expected
