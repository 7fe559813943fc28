"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). ``run`` writes what a
stage returns to the cluster's shared folder, and the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.decontamination import benchmark_matches
from sentiflow.llm.near_duplicates import drop_near_duplicates
from sentiflow.llm.packing import pack_documents
from sentiflow.llm.personal_data import find_personal_data, fit_spans, redact
from sentiflow.llm.tables import stored
from sentiflow.llm.toxicity import fit_toxicity, score_toxicity
from sentiflow.session import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, doesn't reject."""
    model = fit_toxicity(docs, load_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, into="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs, nor ten consecutive words of one."""
    # Kept whole, so that no column of the documents is mistaken for one that is added.
    rows = docs.select("text", F.struct("*").alias("__document"))
    found = benchmark_matches(rows, load_table(spark, data_dir, "benchmark"), window=10)
    return found.where("n_hit = 0").select("__document.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    found = find_personal_data(docs, fit_spans(docs), into="__spans")
    return (found.withColumn("text", redact(F.col("text"), "__spans"))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of 2,048 tokens that hold all documents."""
    return pack_documents(docs, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed sequences."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
