"""Runnable jobs: each reads its tables from a folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchboard.llm.decontamination import find_contamination
from dispatchboard.llm.language import fit_language
from dispatchboard.llm.licences import licence_notices
from dispatchboard.llm.minhash import near_duplicate_sets
from dispatchboard.llm.neighbours import nearest_neighbours
from dispatchboard.llm.packing import pack
from dispatchboard.llm.personal_data import BASE_KINDS, personal_data
from dispatchboard.llm.quality import fit_quality
from dispatchboard.llm.ranking import rank_documents
from dispatchboard.llm.samples import marked, split_remainder
from dispatchboard.llm.simhash import near_duplicate_groups
from dispatchboard.llm.toxicity import ToxicityModel, fit_toxicity
from dispatchboard.llm.warc import archive_pages, read_archives
from dispatchboard.llm.whitening import whiten


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _folds(docs: DataFrame, parts: int, held_out: int) -> tuple:
    """The held-out flag of a document, and the ids that may be learned from."""
    held = F.coalesce(split_remainder("doc_id", parts) == held_out, F.lit(False))
    return held, docs.select("doc_id").dropna().filter(~held)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fitted on four fifths of the documents, the confirmed toxic ones among them."""
    held, learned = _folds(docs, 5, 0)
    return fit_toxicity(docs, marked(labels, "toxic").filter(~held), learned)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, to keep abusive text out of training."""
    docs = read(spark, folder, "documents")
    model = toxicity_model(docs, read(spark, folder, "labels"))
    scored = docs.select("doc_id", _folds(docs, 5, 0)[0].alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, to prefer well-formed text in training."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held, learned = _folds(docs, 4, 2)
    model = fit_quality(docs, marked(labels, "quality").filter(~held), learned)
    scored = docs.select("doc_id", held.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near copies of documents, so that training sees each text once."""
    groups = near_duplicate_groups(read(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List documents that copy benchmark items, which would spoil evaluations."""
    return find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def tokenizer_file() -> str:
    """The tokenizer of the training runs, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048."""
    return pack(read(spark, folder, "documents"), tokenizer_file())[0].drop("piece")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Locate personal data in every document, to redact it or to audit a source."""
    found = read(spark, folder, "documents").select("doc_id", personal_data("text").alias("found"))

    def of(*kinds):
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document with the licences it names, to decide what may be used."""
    found = read(spark, folder, "documents").select("doc_id", licence_notices("text").alias("found")).select("doc_id", "found.*")
    names = F.filter("notices", lambda notice: notice["name"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(F.transform(names, lambda n: n["first_word"])).alias("first_word"),
        F.array_max(F.transform(names, lambda n: n["first_word"])).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document, to balance or select languages."""
    docs = read(spark, folder, "documents")
    held, _ = _folds(docs, 5, 0)
    model = fit_language(docs.filter(F.col("doc_id").isNotNull() & ~held))
    found = docs.select("doc_id", held.alias("held_out"), model.predict("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive crawled pages, each payload once, and list the records as read back."""
    pages = read(spark, folder, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    return read_archives(archive_pages(pages)).drop("url", "payload")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest embeddings of every twentieth one, to study a corpus."""
    vectors = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List the 20 documents closest in wording to each benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"), most=20)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the embeddings, so that distances between them are not ruled by a few directions.

    ``deviation`` is null where it needs more than 64 bits.
    """
    found = whiten(read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")), most=16)
    apart = F.zip_with("x", "fit.sums", lambda x, total: (F.col("fit.weight") * x - total).cast("decimal(19,0)"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    rows = found.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "fit", squares.try_cast("long").alias("deviation"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.col("fit.weight").alias("n"),
        "deviation",
        "whitened",
        F.get("fit.explained", "place").alias("explained"),
        "fit.identity_error",
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share most of their wording; one of each group is kept."""
    groups = near_duplicate_sets(read(spark, folder, "documents"), length=5, percent=85)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
