"""Byte-level BPE over a whole corpus, encoding each distinct word once.

1. Each block of documents lists its distinct words and keeps, for every
   document, the positions in that list: the corpus with its words replaced.
2. The word lists are dealt out by a hash of the word, so equal words of all
   blocks meet, and each distinct word is encoded once. A very frequent word
   comes once per block, not once per occurrence.
3. The ids go back to their blocks, where the positions turn into token ids.

Between the steps travel packed columns, which are several times smaller than
one row per word. The positions, the bulk of it, don't travel: each block leaves
them in a file of the shared folder and picks them up in the last step. Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweave.llm.common import checkpointed, small_batches, storage, text_of
from logweave.llm.words import spaced_words
from logweave.session import fresh_work_dir

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text after which a block ends.
BLOCK_CHARS = 1 << 25
#: Words whose ids are put in place at once.
STRETCH = 1 << 18
PACKED = "block long, part int, packed binary"


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(path), special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and where each token begins."""
    ranks = _ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _pack(**columns: pa.Array) -> bytes:
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts``, one after another."""
    ends = lengths.cumsum()
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]


class _Places(dict):
    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class _Block:
    def __init__(self) -> None:
        self.places, self.ids, self.codes, self.chars = _Places(), [], [], 0

    def add(self, doc_id: int | None, text: str) -> None:
        words = spaced_words(text) if text else []
        self.ids.append(doc_id)
        self.codes.append(np.fromiter(map(self.places.__getitem__, words), np.uint32, len(words)))
        self.chars += len(text)

    def rows(self, block: int, parts: int, folder: str) -> Iterator[tuple[int, int, bytes]]:
        """The word lists by part, and as part -1 the file with the documents.

        High and low bytes are packed apart. Each attempt of a task writes
        files of its own, and only its own rows name them.
        """
        words = np.array([*self.places, None], dtype=object)[:-1]
        part = np.fromiter((crc32(w.encode("utf-8", "surrogatepass")) % parts for w in words), np.int32, len(words))
        codes = np.concatenate([*self.codes, np.empty(0, np.uint32)])
        planes = {f"byte{k}": pa.array([(codes >> np.uint32(8 * k)).astype(np.uint8).tobytes()], pa.large_binary()) for k in range(4)}
        packed = _pack(
            doc_ids=pa.array([self.ids], pa.list_(pa.int64())), lengths=pa.array([[len(c) for c in self.codes]], pa.list_(pa.int64())),
            parts=pa.array([part], pa.list_(pa.int32())), **planes)
        store, path = storage(folder)
        name = f"{block}-{uuid.uuid4().hex}"
        with store.open_output_stream(f"{path}/{name}") as out:
            out.write(packed)
        yield block, -1, name.encode()
        order = np.argsort(part, kind="stable")
        for mine in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(mine):
                yield block, int(part[mine[0]]), _pack(words=pa.array(words[mine], pa.string()))


def _rows_to_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    block, part, packed = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), pa.array(part, pa.int32()), pa.array(packed, pa.binary())], ["block", "part", "packed"])


def _to_blocks(parts: int, folder: str):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, block = TaskContext.get().partitionId() << 32, _Block()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(doc_id, text.as_py())
                if block.chars >= BLOCK_CHARS:
                    yield from (_rows_to_batch([row]) for row in block.rows(number, parts, folder))
                    number, block = number + 1, _Block()
        if block.ids:
            yield from (_rows_to_batch([row]) for row in block.rows(number, parts, folder))

    return split


def _encode_words(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known, current = _encoding(path), {}, None
        for batch in batches:
            for block, part, packed in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if part != current:
                    known, current = {}, part
                words = _unpack(packed).column("words").to_pylist()
                for word in words:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word), np.uint32).tobytes()
                ids = [known[w] for w in words]
                lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
                yield _rows_to_batch([(block, part, _pack(
                    ids=pa.array([np.frombuffer(b"".join(ids), np.uint32)], pa.list_(pa.uint32())), lengths=pa.array([lengths], pa.list_(pa.int32()))))])

    return encode


def _numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False)


def _assemble(folder: str):
    """Each block's ids come by ascending part and the name of its documents last."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        ids, lengths = [], []
        for batch in batches:
            for part, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if part >= 0:
                    row = _unpack(packed)
                    ids.append(_numbers(row, "ids"))
                    lengths.append(_numbers(row, "lengths"))
                    continue
                with store.open_input_stream(f"{path}/{packed.decode()}") as file:
                    row = _unpack(file.read())
                values = np.concatenate([*ids, np.empty(0, np.uint32)]).astype(np.int32)
                sizes = np.concatenate([*lengths, np.empty(0, np.int32)]).astype(np.int64)
                order = np.argsort(_numbers(row, "parts"), kind="stable")
                starts, size = np.empty_like(sizes), np.empty_like(sizes)
                starts[order], size[order] = sizes.cumsum() - sizes, sizes
                planes = [np.frombuffer(row.column(f"byte{k}")[0].as_py(), np.uint8) for k in range(4)]
                yield from _documents(row.column("doc_ids").flatten(), _numbers(row, "lengths"), planes, values, starts, size)
                ids, lengths = [], []

    return assemble


def _documents(doc_ids: pa.Array, words: np.ndarray, planes: list[np.ndarray], values: np.ndarray, starts: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    ends = words.cumsum()
    first = 0
    while first < len(words):
        begin = ends[first] - words[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + STRETCH, side="right")))
        at = slice(begin, ends[last - 1])
        codes = sum(plane[at].astype(np.int64) << 8 * k for k, plane in enumerate(planes))
        sums = np.concatenate([[0], size[codes].cumsum()])
        offsets = sums[np.concatenate([[0], ends[first:last] - begin])].astype(np.int32)
        tokens = _gather(values, starts[codes], size[codes])
        yield pa.RecordBatch.from_arrays([doc_ids[first:last], pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens, pa.int32()))], ["doc_id", "ids"])
        first = last


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """The token ids of every text: ``doc_id, ids``, one row per input row.

    ``ranks`` is the path of a rank file that every machine can read. The ids
    are those of the tiktoken library without special tokens. A null or empty
    text has no ids; repeated rows are encoded as often as they occur. One
    block of documents (about ``BLOCK_CHARS`` characters, or one longer text)
    is all that a task holds at a time.
    """
    spark = docs.sparkSession
    small_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fresh_work_dir(spark, "word-places")
    store, path = storage(folder)
    store.create_dir(path, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    blocks = checkpointed(texts.mapInArrow(_to_blocks(parts, folder), PACKED))
    by_word = blocks.filter("part >= 0").repartition(parts, "part").sortWithinPartitions("part")
    ids = by_word.mapInArrow(_encode_words(ranks), PACKED)
    back = ids.unionByName(blocks.filter("part < 0")).repartition(parts, "block")
    last = F.when(F.col("part") < 0, F.lit(2**31 - 1)).otherwise(F.col("part"))
    return back.sortWithinPartitions("block", last).mapInArrow(_assemble(folder), "doc_id long, ids array<int>")


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that a column of token id arrays stands for; null ids give no bytes."""

    @F.pandas_udf("binary")
    def of(rows: pd.Series) -> pd.Series:
        table, starts = _token_bytes(ranks)
        sizes = np.diff(starts)
        return pd.Series([b"" if row is None else _gather(table, starts[row], sizes[row]).tobytes() for row in rows], dtype=object)

    return of(ids)


@F.pandas_udf(StringType())
def ids_sha256(ids: pd.Series) -> pd.Series:
    """SHA-256 of an array of ids written as little-endian unsigned 32-bit integers."""
    from hashlib import sha256

    return ids.map(lambda row: sha256(np.asarray(row, "<u4").tobytes()).hexdigest())
