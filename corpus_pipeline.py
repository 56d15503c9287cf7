"""From raw documents to token counts of a training mix, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kharcha.llm import language, mixing, pieces, repeats, simhash
from kharcha.llm.components import stored

#: Words of a repeated passage that goes, and a length in bytes that so many words hardly ever stay below.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 200


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.with_known_language(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of over 50 words that occur more than once; ``n_chars`` follows the text."""
    left = repeats.without_repeats(docs, PASSAGE_BYTES, PASSAGE_WORDS)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def in_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.mixture(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents as tokens."""
    return pieces.encode_documents(docs, pieces.read_model(), digests_only=True)


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("repeats", without_repeats),
    ("mix", in_target_mix),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
