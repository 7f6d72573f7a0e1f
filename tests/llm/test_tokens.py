"""Token ids: packed files and byte-level BPE against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyarrow.fs import FileSystem
from tokenizers import Tokenizer

from agrospark.llm import byte_bpe, pieces
from agrospark.llm.jobs import tokenizer_file
from agrospark.llm.token_files import ShardReader, pack_ids, read_token_files, unpack_ids, write_token_files

ODD = ["", "   ", "a  b", "a   b ", "\n\n x\t y", "a\x1cb \x1d c", "don't I'll 's", "<|endoftext|> x", "é   ü　",
       "日本語 テキスト", "a" * 5000, " " * 3000 + "x", "\x85 a\x85\x85b", "\U0001f469‍\U0001f467 x\r\n  y", "ab " * 30_000]


def mixed_texts(count=3000):
    draw = random.Random(2)
    return ODD + ["".join(draw.choice(" \n\t'sdlaé日1.,!\x1c ") for _ in range(draw.randint(1, 60))) for _ in range(count)]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype("<u4")
    data = pack_ids(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (unpack_ids(data, 1001, bits) == ids).all()


def test_pieces_join_to_the_text():
    for text in mixed_texts():
        assert "".join(pieces.cut(text)) == text


def test_workers_give_back_unused_arrow_memory():
    def held():
        with open("/proc/self/smaps_rollup") as file:
            return next(int(line.split()[1]) for line in file if line.startswith("Anonymous:")) / 1024

    cache = pieces.PieceCache(lambda new: [b"\1\0\0\0"] * len(new))
    draw = random.Random(4)
    texts = [" ".join(str(draw.randrange(10**6)) for _ in range(300)) for _ in range(5000)]
    for group in pieces.in_groups(texts):
        cache.encode(group)
    before = held()
    pa.default_memory_pool().release_unused()
    assert before - held() < 10


def test_cache_is_bounded():
    cache = pieces.PieceCache(lambda new: [p.encode("utf-32-le") for p in new], most=50)
    texts = [" ".join(str(j) for j in range(i, i + 30)) + "   end." for i in range(100)]
    for text in texts:
        ids, lengths = cache.encode([text, "", text])
        assert ids.tobytes().decode("utf-32-le") == text * 2 and lengths.tolist() == [len(text), 0, len(text)]
        assert len(cache._young) + len(cache._old) <= 100


def test_token_files_hold_every_document(spark):
    rows = list(enumerate(mixed_texts(300), start=-20)) + [(10_000, None), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id bigint, text string, start string, ids int")
    model = tokenizer_file("byte_bpe_50k.json")
    manifest = write_token_files(docs.repartition(4), model, end_id=2)
    found = {r["doc_id"]: r for r in read_token_files(manifest).collect()}
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in sorted(r for r in rows if r[0] is not None):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        row = found.pop(doc_id)
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found

    path = manifest.orderBy("shard").first()["path"]
    store, inner = FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        reader = ShardReader(file)
        last = len(reader.doc_ids) - 1
        whole = np.concatenate([reader.document(i) for i in range(last + 1)])
        assert (reader.document(last) == whole[reader.ends[last - 1]:]).all()


def test_empty_table_writes_no_file(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert read_token_files(write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 2)).count() == 0


def test_bpe_equals_the_library(spark):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks),
                                special_tokens={})
    texts = mixed_texts()
    docs = spark.createDataFrame([*((i, t, 1) for i, t in enumerate(texts)), (-1, None, 1), (None, "x", 1), (None, "x", 1)],
                                 "doc_id bigint, text string, n_tokens int")
    found = byte_bpe.encode_texts(docs, ranks).collect()
    assert len(found) == len(texts) + 3
    for row in found:
        text = "x" if row["doc_id"] is None else texts[row["doc_id"]] if row["doc_id"] >= 0 else ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (bytes(row["ids"]), row["n_tokens"], bytes(row["decoded"])) == (ids.tobytes(), len(ids), text.encode())


def test_long_runs_merge_like_the_library():
    ranks = byte_bpe.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", os.environ["TOKENIZER_DIR"]))
    library = tiktoken.Encoding("own", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(4)
    for size in (1, 2, 3, 17, 1000, 20_000):
        text = "".join(draw.choice("abct heinér") for _ in range(size))
        assert byte_bpe.merge_bytes(text.encode(), ranks) == library.encode_ordinary(text)
