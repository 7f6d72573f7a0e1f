"""Token-id files: fixed-width bit packing with random access to blocks and documents."""

from __future__ import annotations

import json
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agrospark.llm.common import id_and_text
from agrospark.llm.pieces import PieceCache, in_groups
from agrospark.session import materialize, run_dir

MAGIC = b"IDPACK01"
BLOCK_IDS = 65_536
# Last bytes of a file: bits per id, ids per block, ids, documents, start of the index, magic.
_TAIL = struct.Struct("<IIQQQ8s")


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2**bits, most significant bit first, without gaps between them."""
    raw = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return np.ascontiguousarray(raw[:, 4 - bits // 8:]).tobytes()
    return np.packbits(np.unpackbits(raw, axis=1)[:, 32 - bits:]).tobytes()


def unpack_ids(data: bytes, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of packed bytes, as little-endian uint32."""
    raw = np.frombuffer(data, np.uint8)
    wide = np.zeros((count, 4), np.uint8)
    if bits % 8 == 0:
        wide[:, 4 - bits // 8:] = raw[:count * bits // 8].reshape(count, -1)
    else:
        cells = np.zeros((count, 32), np.uint8)
        cells[:, 32 - bits:] = np.unpackbits(raw, count=count * bits).reshape(count, bits)
        wide = np.packbits(cells, axis=1)
    return np.ascontiguousarray(wide).view(">u4").ravel().astype("<u4")


class ShardWriter:
    """Packs documents one after another into blocks of BLOCK_IDS ids.

    The index behind the blocks holds the byte offset of each block, and the id and end position
    of each document.
    """

    def __init__(self, stream, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting: list[np.ndarray] = []
        self._held = self.ids = 0
        self._offsets = [stream.tell()]
        self.doc_ids: list[int] = []
        self._ends: list[int] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._waiting.append(ids)
        self._held += len(ids)
        self.ids += len(ids)
        self.doc_ids.append(doc_id)
        self._ends.append(self.ids)
        if self._held >= BLOCK_IDS:
            joined = np.concatenate(self._waiting)
            whole = self._held - self._held % BLOCK_IDS
            for at in range(0, whole, BLOCK_IDS):
                self._put(joined[at:at + BLOCK_IDS])
            self._waiting, self._held = [joined[whole:].copy()], self._held - whole

    def _put(self, ids: np.ndarray) -> None:
        self._stream.write(pack_ids(ids, self._bits))
        self._offsets.append(self._stream.tell())

    def close(self) -> None:
        if self._held:
            self._put(np.concatenate(self._waiting))
        at = self._offsets[-1]
        for part in (self._offsets, self.doc_ids, self._ends):
            self._stream.write(np.array(part, "<i8").tobytes())
        self._stream.write(_TAIL.pack(self._bits, BLOCK_IDS, self.ids, len(self.doc_ids), at, MAGIC))
        self._stream.close()


class ShardReader:
    """Random access to the documents of one token-id file."""

    def __init__(self, file):
        self._file = file
        self._bits, self._block, self.ids, docs, at, magic = _TAIL.unpack(
            file.read_at(_TAIL.size, file.size() - _TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a token-id file")
        blocks = -(-self.ids // self._block)
        index = np.frombuffer(file.read_at(8 * (blocks + 1 + 2 * docs), at), "<i8")
        self._offsets, self.doc_ids, self.ends = np.split(index, [blocks + 1, blocks + 1 + docs])
        self._last: tuple[int, np.ndarray] = (-1, np.zeros(0, "<u4"))

    def _ids_of_block(self, block: int) -> np.ndarray:
        if self._last[0] != block:
            start, end = int(self._offsets[block]), int(self._offsets[block + 1])
            count = min(self._block, self.ids - block * self._block)
            self._last = block, unpack_ids(self._file.read_at(end - start, start), count, self._bits)
        return self._last[1]

    def document(self, position: int) -> np.ndarray:
        """Ids of the document at ``position``, reading only the blocks it lies in."""
        start, end = int(self.ends[position - 1]) if position else 0, int(self.ends[position])
        parts = []
        for block in range(start // self._block, -(-end // self._block)):
            base = block * self._block
            parts.append(self._ids_of_block(block)[max(start - base, 0):end - base])
        return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable in Latin-1, else from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def _piece_cache(tokenizer_json: str) -> PieceCache:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    model, letters = tokenizer.model, _byte_letters()

    def learn(pieces: list[str]) -> list[bytes]:
        """A word of letters is one pretoken and goes straight to the tokenizer's model, the rest through all its steps."""
        found = {p: array("I", [t.id for t in model.tokenize(p.encode().decode("latin-1").translate(letters))]).tobytes()
                 for p in pieces if p.removeprefix(" ").isalpha()}
        others = [p for p in pieces if p not in found]
        for piece, encoding in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            found[piece] = array("I", encoding.ids).tobytes()
        return [found[p] for p in pieces]

    return PieceCache(learn)


def _write_shard(tokenizer_json: str, folder: str, end_id: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _piece_cache(tokenizer_json)
        ending = np.array([end_id], "<u4")
        shard, writer, path = TaskContext.get().partitionId(), None, ""
        for batch in batches:
            if batch.num_rows and writer is None:
                # A name of its own for each attempt: only files listed in the result count.
                path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.ids"
                store, inner = FileSystem.from_uri(path)
                store.create_dir(inner.rpartition("/")[0], recursive=True)
                writer = ShardWriter(store.open_output_stream(inner), bits)
            ids = iter(batch["doc_id"].to_pylist())
            for group in in_groups(t.as_py() for t in batch["text"]):
                encoded, lengths = cache.encode(group)
                for part in np.split(encoded, np.cumsum(lengths)[:-1]):
                    writer.add(next(ids), np.append(part, ending))
        if writer is not None:
            writer.close()
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([path]), pa.array([writer.ids], pa.int64()),
                                   pa.array([len(writer.doc_ids)], pa.int64())], ["shard", "path", "ids", "documents"])
    return run


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", folder: str | None = None) -> DataFrame:
    """Encode texts and write their ids to packed files in ascending id order.

    ``tokenizer_json`` is the content of a tokenizer file with byte-level BPE; each id takes the fewest bits
    that hold the vocabulary and ``end_id``. Files go to ``folder`` (any address that pyarrow and the
    executors reach; by default a new folder in the session's shared folder).

    Returns the manifest, one row per file: shard, path, ids, documents, start (ids in the files
    before it). Null text is encoded as empty text, which leaves the end id; rows without an id are left out, as a
    file has no place for them. Repeated ids are written one after another. An empty table writes no file.
    """
    model = json.loads(tokenizer_json)
    largest = max([end_id, *model["model"]["vocab"].values(), *(t["id"] for t in model["added_tokens"])])
    folder = folder or run_dir(docs.sparkSession, "token_files")
    texts = id_and_text(docs, id_col, text_col).where("doc_id is not null")
    written = (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .mapInArrow(_write_shard(tokenizer_json, folder, end_id, int(largest).bit_length()),
                           "shard int, path string, ids bigint, documents bigint"))
    manifest = materialize(written)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)).cast("bigint"))


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "start", "n_tokens", "ids"]
    for batch in batches:
        for path, first in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
            store, inner = FileSystem.from_uri(path)
            with store.open_input_file(inner) as file:
                reader = ShardReader(file)
                rows: list[tuple] = []
                size = 0
                for i, doc_id in enumerate(reader.doc_ids.tolist()):
                    ids = reader.document(i)
                    rows.append((doc_id, first + int(reader.ends[i]) - len(ids), len(ids), ids.tobytes()))
                    size += len(ids)
                    if size > 1_000_000:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], names)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the files in a manifest: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""
    manifest = materialize(manifest.select("path", "start"))
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        _read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
