"""From raw documents to training windows, in five stages.

Each stage takes what the one before kept: low-quality documents go, then exact
copies, then near copies; personal data is masked, and the remaining texts are
packed into windows of tokens. Every stage's result is written before the next one
reads it, so a lost executor costs at most work within one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.llm.common import read_documents, store_scratch, tokenizer_file
from claimstar.llm.exact_duplicates import drop_exact_duplicates
from claimstar.llm.near_duplicates import drop_near_duplicates
from claimstar.llm.packing import pack_documents
from claimstar.llm.personal_data import mask_personal_data
from claimstar.llm.quality import drop_low_quality


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass every quality rule."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return drop_near_duplicates(docs, shingle=3, max_distance=3)


def mask_personal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with personal data masked."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in windows, a row for each piece of a document."""
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = store_scratch(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
