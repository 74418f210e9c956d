"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows the one before it kept, written as Parquet, and works on all of them.
All but the last return the columns of `documents`; the last returns the packed pieces with their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.llm.decontamination import without_benchmark
from cadenza.llm.language import with_known_language
from cadenza.llm.packing import packed_documents
from cadenza.llm.simhash import without_near_duplicates
from cadenza.llm.storage import stored, table
from cadenza.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents like those that `labels` marks as toxic go; all stay if the labels teach nothing."""
    return without_toxic(docs, table(spark, folder, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without a letter go, and those unlike every language that `lang` names."""
    return with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a passage of `benchmark` go."""
    return without_benchmark(docs, table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of full token sequences; a null text counts as empty."""
    return packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each result is stored and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
