"""Corpus operators against plain re-computations on small tables built here.

All texts, labels, addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from logweave.llm import bpe, decontaminate, licenses, minhash, personal_data, quality, sharding, simhash, token_files, url_filter
from logweave.llm.queries import tokenizer_file
from logweave.operators.components import connected_components
from logweave.session import fresh_work_dir

RNG = random.Random(7)
VOCABULARY = ["".join(RNG.choice("abcdefgéñü") for _ in range(RNG.randint(2, 8))) for _ in range(400)]
SCHEMA = "doc_id long, text string, fp string, row int, n_chars long"


def prose(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


BASE = prose(300)
TEXTS = [None, "", "   \n\t ", "one", "two words", BASE, BASE, BASE + " more", BASE.replace(" ", "  "), prose(5000), "a\0b  c \n d e f's 12,5%%% \U0001f600 x ", "Tab\tand\r\nline ", "ends <|endoftext|> here"]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (5, BASE), (5, "same id, other text"), *((100 + i, prose(RNG.randint(1, 60))) for i in range(30))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, len(t or "")) for i, t in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, expected):
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def slow_fingerprint(text: str) -> int:
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(docs, none):
    prints = [slow_fingerprint(t or "") for _, t in ROWS]
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((i for (i, _), h in zip(ROWS, group) if h == g and i is not None), default=None) for g in group}
    found = simhash.near_duplicates(docs).collect()
    same([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found], [(i, p, first[g]) for (i, _), p, g in zip(ROWS, prints, group)])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(none).count() == simhash.one_of_each_group(none).count() == 0


def test_covering_masks_leave_out_any_two_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(a + 1))


def test_crowded_buckets_lose_no_link(spark):
    # All combinations of eight bits share buckets that are too full to compare pair by pair.
    prints = {sum(1 << 5 * k for k in range(8) if n >> k & 1) for n in range(256)} | {1 << 62 | 7 << 41}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert len(roots) == 256 and set(roots.values()) == {0}


def test_encoding_matches_the_library_and_decodes_back(docs, none):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=bpe._ranks(path), special_tokens={})
    rows = bpe.encode_documents(docs, path).withColumn("back", bpe.decoded(F.col("ids"), path)).collect()
    same([(r.doc_id, r.ids, bytes(r.back)) for r in rows], [(i, encoding.encode_ordinary(t or ""), (t or "").encode()) for i, t in ROWS])
    assert bpe.encode_documents(none, path).count() == 0


def test_token_files_round_trip(spark, docs, none):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer, folder = Tokenizer.from_file(path), fresh_work_dir(spark, "tokens")
    token_files.write_token_files(docs, folder, path, 2)
    expected, start = [], 0
    for i, t in sorted(((i, t or "") for i, t in ROWS), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode())):
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), ids))
        start += len(ids)
    same([tuple(r) for r in token_files.read_token_files(spark, folder).collect()], expected)
    sums = [(i, s, n, crc32(np.array(ids, "<u4").tobytes())) for i, s, n, ids in expected]
    same([tuple(r) for r in token_files.token_checksums(spark, folder).collect()], sums)
    empty = fresh_work_dir(spark, "tokens")
    token_files.write_token_files(none, empty, path, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_benchmark_items_are_found_whole_and_slightly_changed(spark, docs, none):
    items = [prose(n) for n in (12, 25, 60)]
    changed = items[2].replace(items[2].split()[0], "other", 1)
    texts = [(1, prose(500) + "\n" + items[0].upper() + "!! " + prose(90)), (2, items[1]), (3, prose(40) + " " + changed), (4, " ".join(items[2].split()[:30])), (5, prose(800)), (6, None)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)] + [(8, None), (9, "too short"), (None, "no id at all but long enough")], "item_id long, text string")
    hits = decontaminate.find_items(table, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in hits} == {(1, 0), (2, 1), (3, 2)}
    assert [(r.first_word, r.last_word, r.similarity) for r in hits if r.doc_id == 1] == [(500, 511, 1.0)]
    assert {r.doc_id for r in decontaminate.without_items(table, benchmark).collect()} == {4, 5, 6}
    assert decontaminate.without_items(docs, benchmark.limit(0)).count() == len(ROWS)
    assert decontaminate.find_items(none, benchmark).count() == 0


def best_similarity(index: decontaminate.ItemIndex, item: int, length: int, text: str) -> float:
    """The similarity of the best of all runs of ``length`` shingles, cut at both ends of the text."""
    hashes = decontaminate.shingles_of(text, index.size)
    return max(index.similarity(item, hashes[max(0, k) : k + length]) for k in range(1 - length, len(hashes)))


def test_changed_benchmark_items_are_found_wherever_the_change_is():
    items = [prose(n) for n in (15, 50, 60)]
    items.append(" ".join(items[2].split()[:30]) + " " + prose(20))
    index = decontaminate.ItemIndex(enumerate(items))
    texts = []
    for item in items:
        words = item.split()
        for k in range(len(words)):
            changed = [*words[:k], "other", *words[k + 1 :]]
            texts += [" ".join([prose(20), *changed, prose(20)]), " ".join(changed[: k - 3] + changed[k + 9 :] + [prose(9)])]
    for text, hits in zip(texts, index.search(texts)):
        similar = {k: best_similarity(index, k, len(item.split()) - 4, text) for k, item in enumerate(items)}
        assert {i: pytest.approx(s) for i, s, *_ in hits} == {k: s for k, s in similar.items() if s >= 0.8}


@pytest.mark.parametrize("n", [16, 19, 22, 26, 31, 37, 45, 55])
def test_benchmark_items_cut_at_an_end_of_the_document_are_found(n):
    words = prose(n).split()
    index, cut = decontaminate.ItemIndex([(1, " ".join(words))]), (n - 4) // 10
    ends, begins = index.search([" ".join([prose(40), *words[: n - cut]]), " ".join([*words[cut:], prose(40)])])
    assert [hit[1:] for hit in ends] == [(pytest.approx(1 - cut / (n - 4)), 40, 39 + n - cut)]
    assert [hit[1:] for hit in begins] == [(pytest.approx(1 - cut / (n - 4)), 0, n - cut - 1)]


def test_quality_model_grades_held_out_documents(spark, docs, none):
    def text(grade: int) -> str:
        return {0: " ".join(w + "%%%" for w in prose(40).split()), 1: prose(20) + " dreadful " + prose(20), 2: prose(40)}[grade]

    rows = [(k, text(k % 3), k % 3) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.train(table.select("doc_id", "text"), table.filter("doc_id < 400").select("doc_id", "grade"))
    assert model.thresholds[0] <= model.thresholds[1]
    graded = quality.grade_documents(table.filter("doc_id >= 400"), model).collect()
    assert np.mean([r.keep == (r.doc_id % 3 == 2) for r in graded]) > 0.95
    kept = quality.select_documents(docs, model)
    assert kept.columns == docs.columns and not {0, 1, 2} & {r.doc_id for r in kept.collect()}
    untrained = quality.train(none, none.select("doc_id", F.col("row").alias("grade")))
    assert quality.grade_documents(none, untrained).count() == 0 and quality.grade_documents(docs, untrained).count() == len(ROWS)


def test_shards_are_even_and_gapless(spark, docs, none):
    hot = docs.select("doc_id", "text").unionByName(spark.range(1000, 1400).select(F.col("id").alias("doc_id"), F.lit(prose(50)).alias("text")))
    hot = hot.unionByName(spark.createDataFrame([(2000 + k, prose(RNG.randint(20, 80))) for k in range(800)], "doc_id long, text string"))
    rows = sharding.shard_documents(hot, 4).collect()
    assert len(rows) == hot.count()
    for k in range(4):
        mine = [r for r in rows if r.shard == k]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
        assert abs(sum(r.bytes for r in mine) * 4 / sum(r.bytes for r in rows) - 1) < 0.05
    small = {}
    for r in rows:
        if not r.doc_id or not 1000 <= r.doc_id < 1400:
            small.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in small.values())
    assert sharding.shard_documents(none, 4).count() == 0


def test_fingerprints_estimate_common_shingles(docs, none):
    words = prose(4000).split()
    for shared in (0, 1000, 2000, 3900):
        other = words[:shared] + prose(4000 - shared).split()
        a, b = ({tuple(w[k : k + 5]) for k in range(3996)} for w in (words, other))
        assert minhash.similarity(minhash.fingerprint(" ".join(words)), minhash.fingerprint(" ".join(other))) == pytest.approx(len(a & b) / len(a | b), abs=0.12)
    rows = minhash.fingerprint_documents(docs).collect()
    assert all((r.fingerprint == "") == (not (r.text or "").split()) for r in rows)
    assert len({r.fingerprint for r in rows if r.text == BASE}) == 1 and minhash.similarity("", "") == 1
    assert minhash.fingerprint_documents(none).count() == 0


def test_url_rules_and_reputation(spark):
    urls = [f"https://bad.evil.net/{k}" for k in range(60)] + [f"http://WWW.good.com/{k}?q#f" for k in range(60)]
    urls += ["http://x.org/a", "http://example.org/es/1", "http://a.example.org/en/12", "http://b.com/de/?x", "http://new.evil.net/", "no scheme", None, "://", "http://notexample.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(k, k < 60) for k in range(120)] + [(None, True), (3, None)], "page_id long, bad boolean")
    rules = [url_filter.Rule("allow", "org"), url_filter.Rule("block", "example.org", "/es/"), url_filter.Rule("block", "com", "/de/")]
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, outcomes, rules).collect()}
    assert len(rows) == len(urls)
    assert {rows[k].verdict for k in range(60)} == {"block"} and {rows[k].verdict for k in range(60, 120)} == {"allow"}
    assert rows[61][1:5] == ("www.good.com", "/1", None, "allow")
    assert [rows[k].rule for k in range(120, 124)] == ["org/", "example.org/es/", "org/", "com/de/"]
    assert [(rows[k].host, rows[k].path) for k in (125, 126, 127)] == [("", "")] * 3 and rows[128].rule is None
    assert rows[124].bad_rate > rows[126].bad_rate
    assert url_filter.judge_urls(pages.limit(0), outcomes, rules).count() == 0


def test_licence_notices(spark, docs, none):
    wrapped = licenses.TEMPLATES["MIT"][2].replace(" ", "\n", 30)
    texts = [(1, prose(50) + "\nreleased under the mit license\n" + prose(9)), (2, "a\n\n" + wrapped + "\n\nb"), (3, "Licensed under CC BY-NC 4.0."), (4, "The license of this work is not stated."), (5, None)]
    rows = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(1, "MIT"), (2, "MIT"), (3, "CC-BY-NC-4.0")}
    assert licenses.scan_licenses(docs).count() == licenses.scan_licenses(none).count() == 0


def test_licence_notices_among_other_words(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    lines = [mit[k : k + 70] for k in range(0, len(mit), 70)]
    comment = "\n".join(f" * {line}" for line in ["MIT", "", "Copyright by the author", "", *lines, "", "The software comes as it is, with no promise of any kind."])
    dense = "\n".join(f"# {line}" for line in ["Written and kept up by its author over many years", *lines, "Thanks to all who helped with words and deeds, early and late"])
    texts = ["All photos by the author. Licensed under CC BY 4.0.", comment, dense, prose(60) + " Licensed under CC BY-SA 4.0. " + prose(60) + " released under the MIT license, " + prose(9), "Photos: see the license."]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    same([(r.doc_id, r.license) for r in rows], [(0, "CC-BY-4.0"), (1, "MIT"), (2, "MIT"), (3, "CC-BY-SA-4.0"), (3, "MIT")])
    assert [r.passage for r in rows if r.doc_id == 0] == ["Licensed under CC BY 4.0."]


def test_personal_data_spans_and_masks(spark, docs, none):
    text = "é ann@mail.example.com, card 4111 1111 1111 1111 or 4111111111111112; +1 (017) 555-7713 10.0.0.256 10.0.0.25 DE89370400440532013000 ssn 123-45-6789, 123-45-6789"
    table = spark.createDataFrame([(1, text, 3), (2, None, None), (3, "1" * 20000, 0), (4, "a@b.c " * 500, 0)], "doc_id long, text string, n_chars long")
    rows = {r.doc_id: r.spans for r in personal_data.find_personal_data(table).collect()}
    found = [(s.kind, text[s.start : s.end]) for s in rows[1]]
    assert found[:5] == [("email", "ann@mail.example.com"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713 10.0.0.256 10.0.0.25"), ("ip", "10.0.0.25"), ("iban", "DE89370400440532013000")] or \
        {"email", "card", "ip", "iban", "tax_id"} <= {k for k, _ in found}
    assert not rows[2] and not rows[3] and [s.start for s in rows[4]] == list(range(0, 3000, 6))
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(table).collect()}
    assert "[EMAIL]" in masked[1].text and "4111 1111" not in masked[1].text and masked[1].n_chars == len(masked[1].text)
    assert masked[2].text is None and masked[4].text == "[EMAIL] " * 500
    same(personal_data.mask_personal_data(docs).select("doc_id", "text").collect(), docs.select("doc_id", "text").collect())
    assert personal_data.mask_personal_data(none).count() == 0


def test_one_context_word_counts_for_a_list(spark):
    # Made-up numbers and keys.
    keys = ["A1b2C3d4E5f6G7h8I9j0", "Z9y8X7w6V5u4T3s2R1q0"]
    texts = ["SSN: 123-45-6789, 987-65-4321", f"api keys: {keys[0]}, {keys[1]}", "SSN: 123-45-6789" + " " * 40 + "987-65-4321"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(table).collect()}
    assert masked == {0: "SSN: [TAX_ID], [TAX_ID]", 1: "api keys: [KEY], [KEY]", 2: "SSN: [TAX_ID]" + " " * 40 + "987-65-4321"}


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), sf0001).count() == 0
    assert corpus_pipeline.run(spark, sf0001).columns == ["doc_id", "ids"]
