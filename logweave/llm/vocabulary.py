"""Byte-level BPE vocabularies of tokenizers files, for fast encoding of single words."""

from __future__ import annotations

import json
from dataclasses import dataclass

import tiktoken

from logweave.llm.bpe import PATTERN


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """``tokens`` has each id's bytes; ``encoding`` gives the ids that the tokenizers library gives; ``special`` names special tokens."""

    tokens: list[bytes]
    encoding: tiktoken.Encoding
    special: dict[str, int]


def _visible_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes: visible Latin-1 as it is, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def byte_level_vocabulary(path: str) -> ByteLevelVocabulary:
    """Read a tokenizers file of a byte-level BPE without normalisation, whose ids ascend in the order of merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    to_byte, vocabulary = _visible_bytes(), content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if content["normalizer"] or merged != sorted(merged):
        raise ValueError(f"{path}: not a byte-level BPE without normalisation whose ids ascend in the order of merges")
    ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
    tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        tokens[i] = token
    return ByteLevelVocabulary(tokens, tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), special)
