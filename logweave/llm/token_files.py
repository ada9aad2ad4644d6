"""Token ids in flat binary files that training jobs map into memory.

A folder holds, for each part ``p``, three files of little-endian integers:

- ``p.tokens``: the ids of its documents in a row, unsigned, 16 bits each if
  the vocabulary allows, else 32;
- ``p.offsets``: where each document begins in the part, and where the last
  ends, 64 bits each;
- ``p.docs``: the ``doc_id`` of each document, 64 bits, the smallest integer
  standing for null.

``index`` is a small Parquet table of the parts. Its ``first_token`` and
``first_doc``, the sums over all earlier parts, turn places within a part into
places within the whole corpus.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.common import small_batches, storage, text_of
from logweave.llm.vocabulary import byte_level_vocabulary
from logweave.llm.words import spaced_words

NO_ID = -(2**63)
INDEX = "part int, docs long, tokens long, width int, first_doc long, first_token long"
#: Distinct words whose ids a worker remembers.
REMEMBERED = 1_000_000
#: Punctuation that the split pattern always parts from a letter before it.
TAIL = string.punctuation.replace("'", "")


class _Words(dict):
    """The ids of words in file format, encoded when they first occur."""

    def __init__(self, path: str, special_tokens: bool) -> None:
        vocabulary = byte_level_vocabulary(path)
        self.encoding = vocabulary.encoding
        self.special = re.compile("|".join(map(re.escape, vocabulary.special))) if special_tokens and vocabulary.special else None
        self.dtype = np.dtype("<u2" if len(vocabulary.tokens) <= 1 << 16 else "<u4")

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(TAIL)
        if core != word and core[-1:].isalpha():
            found = self[core] + self[word[len(core) :]]
        else:
            found = np.array(self.encoding.encode_ordinary(word), self.dtype).tobytes()
        self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self) > REMEMBERED:
            self.clear()
        return [b"".join(map(self.__getitem__, spaced_words(t))) if not (self.special and self.special.search(t)) else self._with_special(t) for t in texts]

    def _with_special(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), self.dtype).tobytes()


@lru_cache(maxsize=1)
def _words(path: str, special_tokens: bool) -> _Words:
    return _Words(path, special_tokens)


def _writer(folder: str, tokenizer: str, end_id: int, special_tokens: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words, part = _words(tokenizer, special_tokens), TaskContext.get().partitionId()
        store, path = storage(folder)
        end = np.array([end_id], words.dtype).tobytes()
        # A repeated attempt writes files of its own, and the last to finish puts them in place.
        attempt = f"{path}/{part}-{uuid.uuid4().hex}"
        ids, offsets = [], [np.zeros(1, np.int64)]
        tokens = None
        for batch in batches:
            tokens = tokens or store.open_output_stream(f"{attempt}.tokens")
            encoded = words.encode(batch.column(1).to_pylist())
            for one in encoded:
                tokens.write(one + end)
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // words.dtype.itemsize + 1
            offsets.append(offsets[-1][-1] + sizes.cumsum())
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
        if tokens is None:
            return
        tokens.close()
        for name, parts in (("offsets", offsets), ("docs", ids)):
            with store.open_output_stream(f"{attempt}.{name}") as out:
                out.write(np.concatenate(parts).astype("<i8").tobytes())
        for name in ("tokens", "offsets", "docs"):
            store.move(f"{attempt}.{name}", f"{path}/{part}.{name}")
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "docs": [sum(map(len, ids))], "tokens": [int(offsets[-1][-1])], "width": pa.array([words.dtype.itemsize], pa.int32())})

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, special_tokens: bool = True) -> None:
    """Encode every text, end it with ``end_id`` and write the files of this module to ``folder``.

    ``folder`` is new and on storage that all machines share; ``tokenizer`` is
    the path of a tokenizer file that every machine can read, of a byte-level
    BPE without normalisation. The ids are those that the tokenizers library gives for
    whole texts: the name of a special token in a text becomes its id, unless
    ``special_tokens`` is off. Documents lie in ascending order of ``doc_id``,
    nulls first, those of one id by their text. A null or empty text has its
    end id alone. An empty table gives an index without parts.
    """
    spark = docs.sparkSession
    small_batches(spark)
    store, path = storage(folder)
    store.create_dir(path, recursive=True)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(ordered.mapInArrow(_writer(folder, tokenizer, end_id, special_tokens), "part int, docs long, tokens long, width int").collect())
    first = np.cumsum([[0, 0], *[[p.docs, p.tokens] for p in parts]], axis=0).tolist()
    spark.createDataFrame([(*p, *start) for p, start in zip(parts, first)], INDEX).coalesce(1).write.parquet(f"{folder}/index")


def _open(store: fs.FileSystem, path: str) -> pa.NativeFile:
    """A file mapped into memory where the storage is mounted, else read by ranges."""
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)


def _documents(folder: str, part: int, width: int, rows: int = 1000) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, offsets (one more) and tokens of some documents of a part at a time."""
    store, path = storage(folder)
    with _open(store, f"{path}/{part}.docs") as docs, _open(store, f"{path}/{part}.offsets") as offsets, _open(store, f"{path}/{part}.tokens") as tokens:
        for at in range(0, docs.size(), 8 * rows):
            ids = np.frombuffer(docs.read_at(min(8 * rows, docs.size() - at), at), "<i8")
            bounds = np.frombuffer(offsets.read_at(8 * len(ids) + 8, at), "<i8")
            size = int(bounds[-1] - bounds[0]) * width
            yield ids, bounds, np.frombuffer(tokens.read_at(size, int(bounds[0]) * width), f"<u{width}")


def _reader(folder: str, checksums: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for ids, bounds, tokens in _documents(folder, row["part"], row["width"]):
                    places = bounds - bounds[0]
                    if checksums:
                        wide = tokens.astype("<u4")
                        last = pa.array([crc32(wide[a:b]) for a, b in zip(places, places[1:])], pa.int64())
                    else:
                        last = pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), pa.array(tokens.astype(np.int64).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NO_ID), pa.array(bounds[:-1] + row["first_token"]), pa.array(np.diff(bounds)), last],
                        ["doc_id", "start", "n_tokens", "ids_crc32" if checksums else "ids"])

    return read


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    return index.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``doc_id, start, n_tokens, ids``; ``start`` counts all tokens before."""
    return _parts(spark, folder).mapInArrow(_reader(folder, False), "doc_id long, start long, n_tokens long, ids array<int>")


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """As ``read_token_files``, but with ``ids_crc32``, the CRC-32 of the ids as 32-bit integers, to compare copies by."""
    return _parts(spark, folder).mapInArrow(_reader(folder, True), "doc_id long, start long, n_tokens long, ids_crc32 long")
