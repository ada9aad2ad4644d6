"""Tokenizer alignment against whole texts encoded by both libraries; all texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logweave.llm.queries import tokenizer_file
from logweave.llm.token_alignment import align_tokenizers

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, block string, pair int"


def groups_of(text, ours, theirs):
    """Ids of both tokenizers between the bytes where both end a token."""
    encoded = ours.encode(f" {text}", add_special_tokens=False)
    a, b = encoded.ids, theirs.encode(text)
    a_ends = list(accumulate(map(len, encoded.tokens)))  # a byte-level token has one character for each byte
    piece = lambda i: 1 if re.fullmatch("<0x..>", p := theirs.id_to_piece(i)) else len(p.replace("▁", " ").encode())
    b_ends = list(accumulate(map(piece, b)))
    if not text or b_ends[-1] != len(f" {text}".encode()) or "▁" in text:
        return []
    groups, at = [], (0, 0)
    for end in sorted(set(a_ends) & set(b_ends)):
        to = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((a[at[0] : to[0]], b[at[1] : to[1]]))
        at = to
    return groups


def expected(docs):
    ours, theirs = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    ours.encode_special_tokens = True
    every, holders, total = [], Counter(), Counter()
    for doc_id, text in docs:
        groups = groups_of(text or "", ours, theirs)
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        every.append((doc_id, groups, links))
        holders.update(links.keys())
        total.update(links)
    most = defaultdict(int)
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    rows = []
    for doc_id, groups, links in every:
        name = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(links.values()),
                     sum(n for pair, n in links.items() if holders[pair] == most[pair[0]]), sum(n * holders[pair] for pair, n in links.items()),
                     sha256(name.encode()).hexdigest() if groups else ""))
    return rows, [(*pair, n, total[pair]) for pair, n in holders.items()]


def test_alignment_matches_whole_texts(spark):
    rng = random.Random(4)
    words = ["the", "thing", "Überraschung", "naïve,", "12,5%", "x\ty", "(s)", "日本語", "\U0001f600", "don't", "a b", "end.\n", "ab" * 40, "x" + "ab" * 40]
    texts = [None, "", " ", "\n", "  two  spaces ", "▁mark", "all ▁ but", "<|endoftext|> <s> </s> <0x41>", "a\0b", "one", "one", " ".join(words), "the " * 5000]
    texts += ["many copies of one text"] * 150 + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    docs = [*enumerate(texts), (3, "same id"), (None, "no id")]
    found = align_tokenizers(spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA).repartition(3), *FILES)
    documents, pairs = expected(docs)
    assert sorted(map(repr, map(tuple, found.documents.collect()))) == sorted(map(repr, documents))
    assert sorted(map(tuple, found.pairs.select("a", "b", "documents", "links").collect())) == sorted(pairs)


def test_no_documents(spark):
    found = align_tokenizers(spark.createDataFrame([], SCHEMA), *FILES)
    assert found.documents.count() == found.pairs.count() == 0
