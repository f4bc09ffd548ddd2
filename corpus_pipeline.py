"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.llm.credentials import mask_secrets
from sentimacro.llm.languages import UNDETERMINED, held_out, identify_languages, train_network
from sentimacro.llm.mixing import mix_sources
from sentimacro.llm.packing import pack_documents
from sentimacro.llm.similarity import similar_documents
from sentimacro.llm.tokens import vocabulary_path
from sentimacro.session import staged

#: Documents whose best language is less likely than this have no language to speak of.
LEAST_LANGUAGE_SCORE = 0.35


def keep_identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a recognizable language; a missing ``lang`` is filled in.

    Empty texts and texts without letters go.
    """
    network = train_network(docs.where(~held_out("doc_id")))
    found = identify_languages(docs, network)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies.

    Groups link texts that share four fifths of their five-word shingles.
    Documents without an id stay.
    """
    copies = similar_documents(docs, words=5, percent=80).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return mask_secrets(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that small sources count for more, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of 4,096 ids, one row per piece of a document."""
    return pack_documents(docs, vocabulary_path())


STAGES = [("language", keep_identified), ("near copies", keep_distinct), ("secrets", hide_secrets),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``, writing each one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
