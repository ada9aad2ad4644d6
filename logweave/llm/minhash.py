"""Compact document fingerprints by one-permutation MinHash.

Each word shingle is hashed once; the top bits of the hash choose one of
``BINS`` bins and the rest compete for the bin's minimum. A bin left empty
copies the first filled bin in an order of its own (optimal densification), so
short texts give full fingerprints too. Only the lowest ``LOW_BITS`` bits of
each minimum are stored, packed and written as hexadecimal digits; the chance
agreement of so few bits is taken out when two fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from logweave.llm.common import mixed, shingle_hashes, small_batches, text_of, word_hashes

BINS, LOW_BITS = 256, 4
#: For each bin, all bins in the order in which it looks for one to copy.
DONORS = np.argsort(mixed(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1).astype(np.uint16)
EMPTY = np.uint64(2**64 - 1)


def fingerprint(text: str, shingle_words: int = 5) -> str:
    """The packed fingerprint of a text: ``BINS * LOW_BITS / 4`` hexadecimal digits.

    A text of fewer words than a shingle is one shingle; one without words has
    an empty fingerprint.
    """
    hashes = shingle_hashes(word_hashes(text.split()), shingle_words)
    if not len(hashes):
        return ""
    lowest = np.full(BINS, EMPTY)
    np.minimum.at(lowest, (hashes >> np.uint64(56)).astype(np.intp), hashes & np.uint64(2**56 - 1))
    filled = lowest != EMPTY
    if not filled.all():
        bare = np.flatnonzero(~filled)
        lowest[bare] = lowest[DONORS[bare, filled[DONORS[bare]].argmax(axis=1)]]
    low = (lowest & np.uint64(2**LOW_BITS - 1)).astype(np.uint8)
    return (low[::2] << LOW_BITS | low[1::2]).tobytes().hex()


def similarity(a: str, b: str) -> float:
    """Estimated share of common shingles, 0 to 1, of two fingerprints.

    Unrelated bins agree in one case of ``2 ** LOW_BITS``, which is corrected
    for. Two texts without words are alike, and unlike any other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    differ = int(a, 16) ^ int(b, 16)
    same = f"{differ:0{BINS}x}".count("0") / BINS
    chance = 2.0**-LOW_BITS
    return max(0.0, (same - chance) / (1 - chance))


@F.pandas_udf(StringType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """``fingerprint`` of a column of texts without nulls."""
    return texts.map(fingerprint)


@F.pandas_udf(DoubleType())
def similarity_column(a: pd.Series, b: pd.Series) -> pd.Series:
    """``similarity`` of two columns of fingerprints."""
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype="float64")


def fingerprint_documents(docs: DataFrame, text_columns: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with a fingerprint column for each text column, in one pass without a shuffle.

    ``text_columns`` maps text columns to the names of their fingerprints, by
    default ``text`` to ``fingerprint``; a column of such a name is replaced. A
    null text counts as empty. Equal texts have equal fingerprints.
    """
    small_batches(docs.sparkSession)
    names = text_columns or {"text": "fingerprint"}
    prints: dict[str, Column] = {new: fingerprint_column(text_of(docs, old)) for old, new in names.items()}
    return docs.withColumns(prints)
