"""Ready-to-run corpus jobs over a folder of tables.

Each takes a Spark session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``pages`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import bpe, decontaminate, licenses, personal_data, quality, sharding, simhash, token_alignment, token_files, url_filter, vector_search
from logweave.session import fresh_work_dir

SHARDS = 8
END_ID = 2
#: Sites with a fixed verdict for themselves or some of their pages.
URL_RULES = [
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Grades from the labels: 0 for poor writing, 1 for good but toxic writing, 2 for fit to train on."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return _table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """The expected grade of every document and whether it is fit to train on."""
    docs = _table(spark, folder, "documents")
    return quality.grade_documents(docs, quality.train(docs, ratings(spark, folder)))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in shards of nearly equal bytes."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url allowed or blocked. A page is a bad outcome if the label of its id is poor or toxic."""
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    outcomes = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    return url_filter.judge_urls(_table(spark, folder, "pages"), outcomes, URL_RULES)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every text's byte-level BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), bpe.ids_sha256("ids").alias("ids_sha256"),
                          F.sha2(bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as binary token files, and every document's place and checksum as read back from them."""
    files = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), files, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.token_checksums(spark, files)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in a document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the highest inner product, in whole steps of 1/64."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.whole_steps("embedding").alias("vector"))
    found = vector_search.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how common their links are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    return token_alignment.align_tokenizers(_table(spark, folder, "documents"), *files).documents


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: how many spans of each common kind, and where all of them are."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    names = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(names(base), 256).alias("base_sha256"), names(F.col("spans")).alias("spans"))
