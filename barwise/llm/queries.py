"""Jobs over the stored corpus tables (``documents``, ``labels``, ``benchmark``, ``embeddings``).

Each takes a session and the folder of the tables and returns a DataFrame with a row per document, piece or
pair, so that results can be joined back to the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import (alignment, decontamination, jaccard_join, language_id, language_model, neighbours, packing, quality, redaction, repeats, token_files,
                         tokens, toxicity, whitening)
from barwise.session import work_path
from barwise.sources.tables import read_table


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as Simple-8b files and read back each document's place and checksum."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokens.load_vocabulary())
    return token_files.read_token_files(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents cut into sequences of 1024 tokens whose sources keep the corpus's own proportions."""
    return packing.pack(read_table(spark, root, "documents"), tokens.load_vocabulary())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's text quality with a line-labelling model learnt from the stored labels."""
    return quality.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's toxicity by compression distance, learnt from the stored labels."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain at least half of a benchmark item, in whatever order, with each such item."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data: counts and places of patterned values, and of revealing words."""
    found = redaction.find(read_table(spark, root, "documents"))
    counts = [redaction.count_of("base", kind).alias(f"n_{kind}") for kind in redaction.KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(redaction.listed(F.col("base")), 256).alias("base_sha256"), redaction.listed(F.col("spans")).alias("spans"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable every document's text is, by a byte-level context tree and by a plain word model."""
    return language_model.score_texts(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of four-word runs overlap by at least 85 hundredths."""
    return jaccard_join.similar_groups(read_table(spark, root, "documents"), words=4, percent=85)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have too."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 stored vectors of largest inner product with each twentieth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The stored vectors' whitened values along their 16 main components."""
    return whitening.whiten(read_table(spark, root, "embeddings"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How every document's tokens of two vocabularies align, and how common its links are in the corpus."""
    return alignment.link_strength(read_table(spark, root, "documents"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document's text, learnt from the documents whose language is stored."""
    docs = read_table(spark, root, "documents")
    return language_id.identify(docs, language_id.learn(docs))
