"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers cut a text into tokens. Where tokens of both end at the same byte,
the text falls into groups, and within a group each token of one is linked with each
of the other. An inverted index keeps the documents of every linked pair of ids:

1. A block of documents lists its distinct words, since no token and so no
   group reaches over the space before a word, and aligns each word once.
2. For every 64 documents, a pair of ids has a bitmap of the documents that hold it,
   in planes: plane ``k`` has the documents in which bit ``k`` of the number of links is
   set. Only bitmaps with a bit set are kept. The planes merged by OR give the
   pair's documents, and their bits are counted.
3. The counts of all blocks are added up and go back to the blocks, whose
   bitmaps hand them to the documents.

The bitmaps don't travel: each block leaves them in a file of the shared folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logweave.llm.common import checkpointed, small_batches, storage, text_of
from logweave.llm.vocabulary import byte_level_vocabulary
from logweave.llm.words import spaced_words
from logweave.session import fresh_work_dir

#: Characters of text after which a block ends, documents of a bitmap, and words aligned at once.
BLOCK_CHARS, DOCUMENTS, WORDS = 1 << 24, 64, 1 << 16
ROWS = "block long, name string, pair int, a int, b int, documents long, links long"
SCORES = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
OWN = ("n_a", "n_b", "n_groups", "n_links")


@dataclass(frozen=True)
class Alignment:
    """``pairs``: the linked ids ``a, b`` with their ``documents`` and ``links``; ``documents``: one row for each document."""

    pairs: DataFrame
    documents: DataFrame


class _Tokens:
    """What is needed of a vocabulary: each token's length in bytes, and its id as text with the mark that follows it."""

    def __init__(self, tokens: list[bytes], within: str, last: str) -> None:
        self.bytes = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.named = np.array([[f"{i}{mark}" for i in range(len(tokens))] for mark in (within, last)], dtype=object)


class _Tokenizers:
    def __init__(self, byte_level: str, pieces: str) -> None:
        vocabulary = byte_level_vocabulary(byte_level)
        self.encoding = vocabulary.encoding
        self.a = _Tokens(vocabulary.tokens, ",", "|")
        self.model = SentencePieceProcessor(model_file=pieces)
        names = list(map(self.model.id_to_piece, range(self.model.get_piece_size())))
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.b = _Tokens([bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in names], ",", ";")
        #: Without pieces that reach over the space before a word, words can be encoded one by one.
        self.by_word = not any(re.search("[^▁]▁", p) for p in names)

    def words(self, text: str) -> list[str]:
        """The text with a space before it, in parts that both tokenizers cut alone."""
        first, *rest = spaced_words(text) if self.by_word else [text]
        return [f" {first}", *rest]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers; none where their bytes differ from the word."""
        ids = list(map(self.encoding.encode_ordinary, words)), self.model.encode([w[1:] for w in words], num_threads=1)
        for k, word in enumerate(words):
            raw = word.encode()
            if b"".join(map(self.b.bytes.__getitem__, ids[1][k])) != raw or b"".join(map(self.a.bytes.__getitem__, ids[0][k])) != raw:
                ids[0][k] = ids[1][k] = []
        return ids


@lru_cache(maxsize=1)
def _tokenizers(byte_level: str, pieces: str) -> _Tokenizers:
    return _Tokenizers(byte_level, pieces)


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter((i for row in ids for i in row), np.int64, int(sizes.sum())), sizes


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run after another."""
    ends = sizes.cumsum()
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sums of their values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(values[order], starts)


class _Words:
    """Some distinct words, aligned: their groups as text, counts, and linked pairs of ids with the number of links."""

    def __init__(self, known: _Tokenizers, words: list[str]) -> None:
        ids = known.encode(words)
        (a, sizes_a), (b, sizes_b) = map(_flat, ids)
        ends_a, ends_b = known.a.lengths[a].cumsum(), known.b.lengths[b].cumsum()
        # Tokens without bytes would end where the one before them does; there are none in an encoded text.
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(borders, ends_a), np.searchsorted(borders, ends_b)
        per_a, per_b = (np.bincount(g, minlength=len(borders)) for g in (group_a, group_b))
        word_of = np.repeat(np.arange(len(words)), sizes_a)[per_a.cumsum() - 1]
        self.counts = np.array([sizes_a, sizes_b, np.bincount(word_of, minlength=len(words)), np.bincount(word_of, per_a * per_b, len(words)).astype(np.int64)])

        marks = np.empty(len(a) + len(b), dtype=object)
        last_a, last_b = (np.isin(ends, borders, assume_unique=True).astype(int) for ends in (ends_a, ends_b))
        marks[np.arange(len(a)) + (per_b.cumsum() - per_b)[group_a]] = known.a.named[last_a, a]
        marks[np.arange(len(b)) + per_a.cumsum()[group_b]] = known.b.named[last_b, b]
        ends = (sizes_a + sizes_b).cumsum().tolist()
        marks = marks.tolist()
        self.texts = ["".join(marks[start:end]) for start, end in zip([0, *ends], ends)]

        # A group links all its tokens, so equal ones are counted first: there may be very many in a long run of letters.
        keys_a, times_a = _summed(group_a << 32 | a, np.ones(len(a), np.int64))
        keys_b, times_b = _summed(group_b << 32 | b, np.ones(len(b), np.int64))
        distinct_b = np.bincount(keys_b >> 32, minlength=len(borders))
        partners = distinct_b[keys_a >> 32]
        at = _runs((distinct_b.cumsum() - distinct_b)[keys_a >> 32], partners)
        left = np.repeat(np.arange(len(keys_a)), partners)
        self.pairs = (keys_a[left] & 0xFFFFFFFF) << 32 | (keys_b[at] & 0xFFFFFFFF)
        self.links = times_a[left] * times_b[at]
        self.sizes = np.bincount(word_of[keys_a[left] >> 32], minlength=len(words))


class _Places(dict):
    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class _Block:
    def __init__(self, known: _Tokenizers) -> None:
        self.known, self.places, self.ids, self.codes, self.chars = known, _Places(), [], [], 0

    def add(self, doc_id: int | None, text: str) -> None:
        words = self.known.words(text) if text else []
        self.ids.append(doc_id)
        self.codes.append(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        self.chars += len(text)

    def write(self, block: int, folder: str) -> Iterator[pa.RecordBatch]:
        """Leave documents and bitmaps in a file; return its name and the pairs with their counts."""
        every = list(self.places)
        aligned = [_Words(self.known, every[at : at + WORDS]) for at in range(0, len(every), WORDS)]
        if not aligned:
            aligned = [_Words(self.known, [])]
        join = lambda name, axis=0: np.concatenate([getattr(w, name) for w in aligned], axis=axis)
        texts = [t for w in aligned for t in w.texts]
        counts, sizes, links = join("counts", 1), join("sizes"), join("links")
        pairs, pair_of = np.unique(join("pairs"), return_inverse=True)
        starts = sizes.cumsum() - sizes
        documents, total = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
        store, path = storage(folder)
        # Each attempt of a task writes a file of its own, and only its own rows name it.
        name = f"{block}-{uuid.uuid4().hex}"
        with store.open_output_stream(f"{path}/{name}") as out:
            writer = None
            for at in range(0, len(self.ids), DOCUMENTS):
                codes = [c if (counts[0][c] > 0).all() else c[:0] for c in self.codes[at : at + DOCUMENTS]]
                whole = np.concatenate(codes)
                document = np.repeat(np.arange(len(codes)), list(map(len, codes)))
                keys, times = _summed(whole << 6 | document, np.ones(len(whole), np.int64))
                word, runs = keys >> 6, sizes[keys >> 6]
                places = _runs(starts[word], runs)
                keys, times = _summed(pair_of[places] << 6 | np.repeat(keys & 63, runs), links[places] * np.repeat(times, runs))
                planes = list(_planes(keys >> 6, keys & 63, times))
                present = np.zeros(len(pairs), np.uint64) if planes else None
                for plane, own, bits in planes:
                    present[own] |= bits
                    total[own] += np.bitwise_count(bits).astype(np.int64) << plane
                if planes:
                    documents += np.bitwise_count(present)
                sums = [[int(row[c].sum()) for c in codes] for row in counts]
                digests = [sha256("".join(map(texts.__getitem__, c.tolist()))[:-1].encode()).hexdigest() if len(c) else "" for c in codes]
                batch = pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([self.ids[at : at + DOCUMENTS]], pa.list_(pa.int64())), "digest": [digests],
                    "plane": pa.array([np.repeat([p for p, _, _ in planes], [len(o) for _, o, _ in planes])], pa.list_(pa.int8())),
                    "pair": pa.array([np.concatenate([keys[:0], *(o for _, o, _ in planes)])], pa.list_(pa.int32())),
                    "bits": pa.array([np.concatenate([np.empty(0, np.uint64), *(b for _, _, b in planes)])], pa.list_(pa.uint64())),
                    **{n: pa.array([s], pa.list_(pa.int64())) for n, s in zip(OWN, sums)}})
                writer = writer or pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
                writer.write_batch(batch)
            writer.close()
        yield _rows(block, [name], [-1], [None], [None], [None], [None])
        yield _rows(block, [None] * len(pairs), np.arange(len(pairs)), pairs >> 32, pairs & 0xFFFFFFFF, documents, total)


def _rows(block: int, *columns) -> pa.RecordBatch:
    types = (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
    arrays = [pa.array(c, t) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(arrays[0]), block)), *arrays], ["block", "name", "pair", "a", "b", "documents", "links"])


def _planes(pair: np.ndarray, document: np.ndarray, times: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bit of the number of links: the pairs, in ascending order, and the bitmaps of their documents."""
    bit = np.uint64(1) << document.astype(np.uint64)
    for plane in range(int(times.max(initial=0)).bit_length()):
        held = np.flatnonzero(times >> plane & 1)
        if len(held):
            own = pair[held]
            starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
            yield plane, own[starts], np.bitwise_or.reduceat(bit[held], starts)


def _index(byte_level: str, pieces: str, folder: str):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        known = _tokenizers(byte_level, pieces)
        number, block = TaskContext.get().partitionId() << 32, _Block(known)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block.add(doc_id, text.as_py())
                if block.chars >= BLOCK_CHARS:
                    yield from block.write(number, folder)
                    number, block = number + 1, _Block(known)
        if block.ids:
            yield from block.write(number, folder)

    return index


def _scored(row: pa.RecordBatch, documents: np.ndarray, best: np.ndarray) -> pa.RecordBatch:
    """Documents of a few bitmaps with the sums that their pairs hand them."""
    values = lambda name: row.column(name).flatten()
    numbers = lambda name: values(name).to_numpy(zero_copy_only=False)
    ids, pair, plane = values("doc_id"), numbers("pair"), numbers("plane").astype(np.float64)
    held = np.unpackbits(numbers("bits").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    links = np.exp2(plane)
    sums = np.stack([links * best[pair], links * documents[pair]]) @ held
    columns = [ids, *map(values, OWN), *(pa.array(s[: len(ids)].astype(np.int64)) for s in sums), values("digest")]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", *OWN, "n_best", "count_sum", "groups_sha256"])


def _score(folder: str):
    """Each block's pairs come in order and the name of its file last."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = storage(folder)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            names = batch.column(0)
            begin = 0
            for end in [*np.flatnonzero(names.is_valid().to_numpy(zero_copy_only=False)).tolist(), len(names)]:
                parts.append(tuple(batch.column(k).slice(begin, end - begin).to_numpy(zero_copy_only=False).astype(np.float64) for k in (1, 2)))
                if end < len(names):
                    documents, best = map(np.concatenate, zip(*parts))
                    with store.open_input_stream(f"{path}/{names[end].as_py()}") as file:
                        for row in pa.ipc.open_stream(file):
                            yield _scored(row, documents, best)
                    parts = []
                begin = end + 1

    return score


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> Alignment:
    """Link the tokens of a byte-level BPE (``a``) with those of a sentencepiece model (``b``).

    ``byte_level`` is a tokenizers file whose ids ascend in the order of merges,
    ``pieces`` a sentencepiece model that puts a space before the text; all
    machines can read both paths. ``a`` encodes the text after a space,
    special tokens are plain text.

    ``documents`` has one row for each input row: ``doc_id``, the numbers of tokens,
    groups and links, ``n_best`` (links whose pair occurs in as many documents as
    any pair of that ``a``), ``count_sum`` (the documents of each link's pair, added
    up) and ``groups_sha256``, of ids as in ``a1,a2|b1;a3|b2``. A null or
    empty text, or one whose tokens don't give its bytes, has zeros and an empty
    digest. A repeated row counts each time. An empty table gives two empty ones.
    Sums are exact up to 2^53.
    """
    spark = docs.sparkSession
    small_batches(spark)
    folder = fresh_work_dir(spark, "pair-bitmaps")
    store, path = storage(folder)
    store.create_dir(path, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    rows = checkpointed(texts.mapInArrow(_index(byte_level, pieces, folder), ROWS))
    held = rows.filter("name is null")
    pairs = checkpointed(held.groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    counts = pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    back = held.select("block", "pair", "a", "b").join(counts, ["a", "b"]).select("block", "pair", F.lit(None).cast("string").alias("name"), "documents", "best")
    names = rows.filter("name is not null").select("block", F.lit(2**31 - 1).alias("pair"), "name", "documents", F.lit(None).cast("int").alias("best"))
    together = back.unionByName(names).repartition("block").sortWithinPartitions("block", "pair")
    # Words of texts without tokens have pairs too, which no document holds.
    return Alignment(pairs.filter("documents > 0"), together.select("name", "documents", "best").mapInArrow(_score(folder), SCORES))
