"""From raw documents to packed training sequences.

Each stage takes what the one before it kept. ``run`` writes every stage's result below the
shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.llm.decontamination import benchmark, drop_contaminated
from ridgeline.llm.near_duplicates import drop_near_duplicates
from ridgeline.llm.packing import pack_documents
from ridgeline.llm.personal_data import mask_personal_data
from ridgeline.llm.quality import drop_low_quality, training_labels
from ridgeline.llm.tables import documents, saved
from ridgeline.llm.tokens import default_tokenizer


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return drop_low_quality(docs, training_labels(spark, base_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, benchmark(spark, base_dir))


def hide_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1024 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The packed sequences of all documents below ``base_dir`` that pass the stages."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)
