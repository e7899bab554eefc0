"""From raw documents to packed training sequences.

``STAGES`` are applied in turn: toxic documents go; of each group of near duplicates one stays; documents that
leak a benchmark go; personal data is replaced; what is left is packed. Each stage is written as Parquet
and read again as the next one's documents, so a lost executor costs no more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import decontamination, jaccard_join, packing, redaction, tokens, toxicity
from barwise.plans.common import write_and_read
from barwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the stored labels' toxicity model does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose sets of five-word runs overlap by at least 80 hundredths."""
    return jaccard_join.drop_similar(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold less than half of any benchmark item."""
    return decontamination.drop_leaking(docs, read_table(spark, root, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redaction.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences whose sources keep the proportions of what is left of the corpus."""
    return packing.pack(docs, tokens.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed sequences' pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_and_read(stage(spark, docs, root), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, root)
