"""From raw documents to packed training sequences.

Every stage takes the session, the documents its predecessor kept and the folder of the tables.
All but the last return the columns of ``documents``. Each stage's result is written to the shared
checkpoint folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.llm import language, packing, quality, secrets, similarity
from spreadkit.llm.components import written
from spreadkit.llm.queries import GOOD_SCORE
from spreadkit.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled bad. Null texts score as empty ones."""
    classifier = quality.learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(spark, classifier, F.col("text")) >= GOOD_SCORE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in none of the corpus's languages, and those without a letter.

    Where no document names its language, all with a letter stay.
    """
    identifier = language.learn_languages(docs)
    if not identifier.models.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(~language.identify_language(spark, identifier, F.col("text"))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar ones: that with the smallest id.

    Each row is judged by its own text, also where ids repeat or are null (these come last). Texts
    without words are similar to nothing. Of rows that repeat id and text, one stays.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = written(similarity.similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), n=5, percent=80), "similar")
    classes = found.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    # Only documents that others resemble need their ids compared.
    shared = classes.where("component_id <> row_key").select("component_id").distinct()
    members = classes.join(shared, "component_id", "left_semi").join(
        keyed.select("row_key", "doc_id").distinct(), "row_key"
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = members.groupBy("component_id").agg(F.min(order)["row_key"].alias("first_key"))
    others = members.join(first, "component_id").where("row_key <> first_key").select("row_key").distinct()
    kept = keyed.join(others, "row_key", "left_anti")
    repeated = found.groupBy(F.col("doc_id").alias("row_key")).count().where("count > 1").select("row_key")
    once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return kept.join(repeated, "row_key", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by the name of their kind; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
