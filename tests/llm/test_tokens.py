import os
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from storepulse.llm import encoder, packing, simple8b, token_files
from storepulse.llm.textbytes import text_bytes
from tests.llm.rows import SCHEMA, documents


def vocabulary(name: str) -> str:
    return token_files.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def plain_ids(vocabulary: str, text: str | None, end_id: int) -> list[int]:
    return Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids + [end_id]


def test_hashes_that_share_a_place_keep_their_own_numbers():
    index = encoder.HashIndex()
    assert (index.find(np.array([0, 7], np.uint64)) == -1).all()
    hashes = np.append(np.arange(90_000, dtype=np.uint64) << np.uint64(12), np.arange(1, 500, dtype=np.uint64))
    for part in np.array_split(hashes, 40):
        index.add(part)
    assert (index.find(hashes) == np.arange(len(hashes))).all()
    assert (index.find(hashes + np.uint64(1 << 50)) == -1).all()


def test_simple8b_returns_every_id():
    rng = np.random.default_rng(0)
    texts = [np.zeros(0, np.uint32), np.zeros(1000, np.uint32), np.array([0, 1, 2 ** 32 - 1, 5] * 100, np.uint32),
             rng.integers(0, 49000, 5001).astype(np.uint32), (2 ** rng.integers(0, 32, 999)).astype(np.uint32)]
    sizes = np.array([len(t) for t in texts])
    words, starts, _ = simple8b.encode(np.concatenate(texts), np.append(0, np.cumsum(sizes)))
    assert (simple8b.decode(words, starts[:-1], simple8b.block_sizes(sizes)) == np.concatenate(texts)).all()
    assert len(words) < sizes.sum()


def test_token_files_equal_plain_encoding(spark, tmp_path):
    rows, words = documents(), vocabulary("word_bpe_49k.json")
    token_files.write_token_ids(spark.createDataFrame(rows, SCHEMA), words, 1, str(tmp_path / "ids"))
    found = token_files.read_token_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    start = 0
    for (doc_id, text, _), row in zip(rows, found, strict=True):
        ids = plain_ids(words, text, 1)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, np.uint32).tolist() == ids
        start += len(ids)


def test_packed_pieces_hold_every_id_once(spark):
    rows, words = documents(), vocabulary("byte_bpe_50k.json")
    pieces = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), words, 0, capacity=128).collect()
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == np.array(plain_ids(words, text, 0), np.uint32).tobytes()
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end and zlib.crc32(p.ids) >= 0
            end += p.length
        assert end <= 128


def test_differencing_wastes_little():
    for n, capacity in ((1000, 1024), (3, 100), (1, 7), (40, 1500)):
        sizes = np.random.default_rng(n).integers(1, capacity, n).tolist()
        windows = packing.pack_sizes(sizes, capacity)
        covered = sorted((k, begin + j) for window in windows for k, begin, size in window for j in range(size))
        assert covered == [(k, j) for k, size in enumerate(sizes) for j in range(size)]
        assert max(sum(size for _, _, size in window) for window in windows) <= capacity
        assert len(windows) <= 1 + sum(sizes) // capacity + n // 20
    assert packing.pack_sizes([], 1024) == []


def test_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    words = vocabulary("word_bpe_49k.json")
    assert packing.pack_documents(none, words, 0).count() == 0
    token_files.write_token_ids(none, words, 1, str(tmp_path / "none"))
    assert token_files.read_token_ids(spark, str(tmp_path / "none")).count() == 0


def test_known_words_serve_other_cases_of_them():
    """Capitals, blanks, accents that compose and the mark itself keep their ids."""
    texts = ["the cat", " The\tcat", "\nTHE cat\r\nThe Cat", " J̌oy joy Joy", " ǰoy", " <|endOfText|> <|endoftext|>",
             "<|EndOfText|>", " A", " a", "A", " İ İ i", "a  B\n\nb"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        words = vocabulary(name)
        encode = encoder.Encoder(words)
        for batch in (texts, texts[::-1]):
            ids, offsets = encode(*text_bytes(pa.array(batch)))
            for k, text in enumerate(batch):
                assert ids[offsets[k]:offsets[k + 1]].tolist() == plain_ids(words, text, 0)[:-1], text
