"""Reports over whole tables, one for each corpus operator, with its production parameters.

Each takes the session and the folder of the tables. Where an operator returns texts, ids or
spans, the report reduces them to digests and counts that are easy to compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadkit.llm import bpe, language, licenses, nearest, neighbours, packing, quality, secrets, similarity
from spreadkit.sources.tables import read_table

# Texts that score lower are predicted to be bad.
GOOD_SCORE = 0.3


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept out of training."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, its ids as a checksum."""
    return packing.pack(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, sf_dir, "documents")
    apart = held_out(F.col("doc_id"), 4, 2)
    identifier = language.learn_languages(docs.where(~apart))
    found = docs.select(
        "doc_id", apart.alias("held_out"), language.identify_language(spark, identifier, F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    found = similarity.similar_documents(read_table(spark, sf_dir, "documents"), n=3, percent=90)
    return found.withColumnRenamed("n_grams", "n_shingles")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credential spans of every document, counted by kind and listed."""
    found = read_table(spark, sf_dir, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("s"))
    strong = F.filter("s", lambda s: s["kind"].isin(*secrets.STRONG_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, secrets.STRONG_KINDS),
        F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings of each label; the smallest id of every class is kept."""
    found = neighbours.near_duplicates(read_table(spark, sf_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all others."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document: how many, which, and where."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", licenses.license_notices(F.col("text")).alias("notices"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["license"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), names.alias("licenses"), "notices")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    apart = held_out(F.col("doc_id"), 5, 0)
    classifier = quality.learn_quality(docs, labels.where(~apart))
    scored = docs.select(
        "doc_id", apart.alias("held_out"), quality.quality_score(spark, classifier, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text")).alias("tried")).select(
        "doc_id",
        (F.octet_length("tried.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tried.ids", 256).alias("ids_sha256"),
        F.sha2("tried.decoded", 256).alias("decoded_sha256"),
    )
