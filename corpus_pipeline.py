"""Turn crawled documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept. All stages but the last keep the columns of the documents. The ``folder``
holds the tables that stages learn from or compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchboard.llm.decontamination import find_contamination
from dispatchboard.llm.jobs import read, tokenizer_file, toxicity_model
from dispatchboard.llm.packing import pack
from dispatchboard.llm.personal_data import redacted
from dispatchboard.llm.simhash import drop_near_duplicates
from dispatchboard.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that are more likely toxic than not."""
    return docs.filter(toxicity_model(docs, read(spark, folder, "labels")).score("text") < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold benchmark items.

    Documents are named by id; those without one stay.
    """
    return docs.join(find_contamination(docs, read(spark, folder, "benchmark")).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts; every document stays."""
    cleaned = docs.withColumn("text", redacted("text"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return pack(docs, tokenizer_file())[0].drop("piece")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
