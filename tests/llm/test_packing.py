"""Packed sequences: every id in one piece, all limits kept, no padding."""

import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from agrospark.llm import jobs, packing
from agrospark.llm.jobs import tokenizer_file
from tests.llm.test_tokens import mixed_texts

MODEL = "word_bpe_49k.json"


def sequences_of(pieces):
    found = defaultdict(list)
    for p in pieces:
        found[p["sequence_id"]].append(p)
    return [sorted(s, key=lambda p: p["offset"]) for s in found.values()]


def assert_packed(pieces, expected, limits):
    """``expected`` lists (doc_id, ids, loss marks) of every example, ids being unique."""
    for sequence in sequences_of(pieces):
        total = sum(p["length"] for p in sequence)
        assert [p["offset"] for p in sequence] == np.cumsum([0, *(p["length"] for p in sequence)])[:-1].tolist()
        assert len(sequence) <= limits.segments and sum(p["loss_tokens"] for p in sequence) <= limits.loss_tokens
        assert total == limits.tokens or total & (total - 1) == 0 and total < limits.tokens
    of = defaultdict(list)
    for p in pieces:
        of[p["doc_id"]].append(p)
    for doc_id, ids, loss in expected:
        parts = sorted(of.pop(doc_id, []), key=lambda p: p["start"])
        assert b"".join(p["ids"] for p in parts) == np.array(ids, "<u4").tobytes()
        assert all(p["doc_tokens"] == len(ids) for p in parts)
        assert all(p["loss_tokens"] == sum(loss[p["start"]:p["start"] + p["length"]]) for p in parts)
    assert not of


def test_texts_are_encoded_and_packed(spark):
    texts = mixed_texts(2000) + [None, "ÉCOLE É Straße ΑΣ <|endoftext|>", "don't we'll stop!yes 3am it's", "word " * 50_000]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, sequence_id bigint").repartition(3)
    pieces = packing.pack_texts(docs, tokenizer_file(MODEL), 1).collect()
    tokenizer = Tokenizer.from_str(tokenizer_file(MODEL))
    tokenizer.encode_special_tokens = True
    encoded = [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert_packed(pieces, [(i, ids, [1] * len(ids)) for i, ids in enumerate(encoded)], packing.Limits())


def test_instruction_data_keeps_all_limits(spark):
    draw = random.Random(5)
    limits, examples = packing.Limits(tokens=256, segments=5, loss_tokens=100), []
    for i in range(3000):
        size = draw.choice([1, 3, 20, 100, 256, 700])
        asked = draw.randint(0, size)  # an answer behind its question bears the loss
        examples.append((i, [i * 1000 + j for j in range(size)], [0] * asked + [1] * (size - asked)))
    rows = [(i, np.array(ids, "<u4").tobytes(), bytes(loss), "x") for i, ids, loss in examples]
    rows += [(-1, None, None, None), (-2, b"", b"", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, ids binary, loss binary, offset string")
    assert_packed(packing.pack_examples(table, limits).collect(), examples, limits)
    assert packing.pack_examples(table.limit(0), limits).count() == 0


def test_whole_examples_are_cut_seldom(spark):
    draw = random.Random(6)
    rows = [(i, bytes(4 * draw.randint(20, 1500)), None) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id bigint, ids binary, loss binary").coalesce(1)
    assert packing.pack_examples(table).count() < 1.25 * len(rows)


def test_documents_job_gives_checksums(spark, tmp_path):
    rows = [(7, "Some words here."), (3, None), (5, "more " * 3000)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = defaultdict(list)
    for p in sorted(jobs.packed_sequences(spark, str(tmp_path)).collect(), key=lambda p: p["start"]):
        found[p["doc_id"]].append(p)
    tokenizer = Tokenizer.from_str(tokenizer_file(MODEL))
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for p in found[doc_id]:
            assert p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes())
