"""From raw documents to token ids, in stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame.
Its result is written as Parquet and read again as the next stage's documents,
so a run goes on after the last stage that an earlier one finished on the same
tables.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattgrid.llm import benchmark, exact, language, near, tokens, work
from wattgrid.sources.published import published


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without words go."""
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return benchmark.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of what they decode to."""
    return tokens.round_trip(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the table ``documents``; those that a stopped run has finished aren't run again."""
    inputs = [f"{data_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    docs = spark.read.parquet(inputs[0])
    for k, (name, stage) in enumerate(STAGES):
        folder = published(spark, f"corpus-{k}-{name.replace(' ', '-')}", inputs,
                           lambda folder: work.stored(stage(spark, docs, data_dir), folder), code=("llm", Path(__file__)))
        docs = spark.read.parquet(folder)
    return docs
