"""Corpus jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.llm.chat import format_conversations, read_turns, unescape
from sentiflow.llm.clustering import cluster_vectors
from sentiflow.llm.decontamination import benchmark_matches
from sentiflow.llm.fingerprints import add_fingerprints
from sentiflow.llm.language import detect_language, fit_languages
from sentiflow.llm.language_model import fit_language_model, score_texts
from sentiflow.llm.near_duplicates import near_duplicates
from sentiflow.llm.neighbours import with_next_text
from sentiflow.llm.packing import pack_documents
from sentiflow.llm.personal_data import OTHER, PATTERNS, find_personal_data, fit_spans
from sentiflow.llm.quality import add_statistics, fit_quality, score_quality
from sentiflow.llm.resampling import draw_by_weight, weigh_by_target
from sentiflow.llm.tables import stored
from sentiflow.llm.token_files import read_token_files, token_positions, write_token_files
from sentiflow.llm.toxicity import fit_toxicity, score_toxicity
from sentiflow.session import fresh_dir, load_table


def held_out(modulus: int, remainder: int) -> Column:
    """Documents that no model learns from: a fixed share, chosen by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one of each stays."""
    found = near_duplicates(load_table(spark, data_dir, "documents"), words=3, similarity=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that saw four fifths of the labels."""
    docs = load_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, load_table(spark, data_dir, "labels").where(~held_out(5, 0)))
    return (score_toxicity(docs.select("doc_id", "text"), model, into="score")
            .select("doc_id", held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    found = benchmark_matches(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                              load_table(spark, data_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return (found.select("doc_id", "n_words", "n_hit", items.alias("items"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data: counts by kind, and all places."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_spans(docs)).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(listed(of(*PATTERNS)), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.size(of(OTHER)).cast("long").alias("n_identifier"))


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    packed = pack_documents(load_table(spark, data_dir, "documents"), capacity=2048, end_id=0)
    ids = F.expr("substring(ids, int(4 * m.offset + 1), int(4 * m.length))")
    return (packed.select("sequence_id", "ids", F.explode("members").alias("m"))
            .select(F.col("m.id").alias("doc_id"), "m.piece", "m.start", "m.length",
                    F.crc32(ids).alias("ids_crc32"), "sequence_id", "m.offset"))


def format_chat_turns(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations and of what the loss counts, read back from their formatted text."""
    found = format_conversations(conversations).withColumn("turns", read_turns("formatted"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.col("formatted").substr(s["start"] + 1, s["end"] - s["start"]))), "")
    return (found.withColumn("loss", loss)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def write_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in token files written in order of the ids, and a checksum of what was read back."""
    path = fresh_dir(spark, "tokens")
    write_token_files(load_table(spark, data_dir, "documents"), path, end_id=1)
    return token_positions(read_token_files(spark, path))


def detect_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = load_table(spark, data_dir, "documents")
    prototypes = fit_languages(docs.where(~held_out(4, 2)))
    return (detect_language(docs.select("doc_id", "text"), prototypes, score="score")
            .select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score"))


def compare_edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited document, half of it replaced, from an unrelated one.

    The second half of each text gives way to the beginning of the next document.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    found = add_fingerprints(with_next_text(docs).withColumn("edited", edited),
                             {"fingerprint": "text", "edited_fingerprint": "edited"},
                             {"near_edited": ("text", "edited"), "near_next": ("text", "next_text")})
    return found.select("doc_id", F.length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next")


def score_document_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is to a trigram model of six sevenths of them, and to plain word counts."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_language_model(docs.where(~held_out(7, 2)))
    return score_texts(docs, model).select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn so that their wording comes close to that of the benchmark."""
    weighted = weigh_by_target(load_table(spark, data_dir, "documents").select("doc_id", "text"),
                               load_table(spark, data_dir, "benchmark"))
    return (draw_by_weight(weighted.drop("text"), percent=5, least_words=20, seed=42)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty groups of similar vectors, with how tight each is."""
    return cluster_vectors(load_table(spark, data_dir, "embeddings"), clusters=40, rounds=5, width=64)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that saw three quarters of the labels."""
    docs = stored(add_statistics(load_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "statistics")
    model = fit_quality(docs, load_table(spark, data_dir, "labels").where(~held_out(4, 2)))
    return (score_quality(docs, model, into="score")
            .select("doc_id", held_out(4, 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))
