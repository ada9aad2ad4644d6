"""From raw documents to token ids, in stages that each read what the last one kept.

Each stage takes a Spark session, the documents it works on and the folder of
tables, and returns a DataFrame. ``run`` writes the result of every stage to
the shared checkpoint folder and reads it back for the next, so a lost executor
costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.llm import bpe, decontaminate, personal_data, quality, simhash
from logweave.llm.queries import ratings, tokenizer_file
from logweave.session import fresh_work_dir


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model finds fit to train on."""
    rated = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return quality.select_documents(docs, quality.train(rated, ratings(spark, sf_dir)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=3, radius=2)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("select by quality", select_quality),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark items", drop_benchmark_items),
    ("mask personal data", mask_personal_data),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
