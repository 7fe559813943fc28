"""Corpus preparation flows: collect, clean and label, profile, relabel, balance.

Each flow is one lazy plan from the input tables to its sink; the only
values brought to the driver are class counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions.labels import normalize_model_label
from sentiflow.functions.text import clean_corpus_text, clean_light_text, truncate_tokens
from sentiflow.operators.dashboard import class_shares
from sentiflow.operators.filters import drop_empty, keep_where_computed, select_community
from sentiflow.operators.lexicon import Lexicon, label_by_lexicon
from sentiflow.operators.sampling import balance_classes, first_rows_per_class, shuffle_rows
from sentiflow.schemas import RAW_COMMENT
from sentiflow.session import ensure_parallelism, qualified
from sentiflow.sources.files import cached_stage, csv_to_jsonl, write_csv
from sentiflow.sources.index import FolderBulkSender, bulk_load
from sentiflow.sources.threads import flatten_threads, top_posts

log = logging.getLogger(__name__)

RAW_COLUMNS = ["post_id", "post_title", "comment_id", "comment_body", "comment_score", "created_utc", "community"]


def collect_hot_thread_comments(threads: DataFrame, community: str = "movies", n: int = 10,
                                csv_path: str | None = None) -> DataFrame:
    """Every comment of the ``n`` hottest posts of one community, as flat rows.

    With ``csv_path`` the rows are also written there as one headered CSV
    file; the input is bounded by ``n`` posts, whose comment arrays are each
    a single stored row already.
    """
    posts = top_posts(select_community(threads, community), "hot_rank", n)
    rows = flatten_threads(posts, extra=())
    if csv_path:
        write_csv(rows, csv_path, single_file=True)
    return rows


def label_comments_by_lexicon(raw: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Clean comment bodies, drop short ones and label each by lexicon polarity.

    Output: the raw columns, ``cleaned_comment`` and ``sentiment``. Text of
    five characters or fewer after cleaning is dropped, so null, blank and
    all-symbol bodies never reach the labeller.
    """
    cleaned = keep_where_computed(ensure_parallelism(raw), "cleaned_comment",
                                  clean_corpus_text(F.col("comment_body")),
                                  lambda c: F.length(c) > 5)
    return label_by_lexicon(cleaned, lexicon, "cleaned_comment", "sentiment")


def write_sentiment_ready(labelled: DataFrame, csv_path: str) -> DataFrame:
    """Write the labelled table as headered CSV and return it, computed once."""
    labelled = labelled.checkpoint()
    write_csv(labelled, csv_path)
    return labelled


def profile_labelled_classes(labelled: DataFrame, n_examples: int = 5) -> DataFrame:
    """Share of each class with its first example comments (by id, then text).

    The labelled rows feed two aggregations and are stored for them.
    """
    labelled = labelled.checkpoint()
    shares = class_shares(labelled, "sentiment")
    examples = (first_rows_per_class(labelled, [F.asc("comment_id"), F.asc("cleaned_comment")], n_examples)
                .groupBy("sentiment")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "cleaned_comment"))).alias("_ex"))
                .select("sentiment", F.transform("_ex", lambda e: e["cleaned_comment"]).alias("examples")))
    return shares.join(examples, "sentiment", "left").select("sentiment", "n", "share", "examples")


def relabel_with_model(labelled: DataFrame, ratings: DataFrame, max_tokens: int = 512) -> DataFrame:
    """Replace lexicon labels with a pretrained star-rating model's answers.

    Rows with empty text are dropped; the text is lightly cleaned and cut to
    the model's token budget; the answer for a row is the rating of its
    comment id (null when unrated, which maps to neutral). ``ratings`` holds
    ``(comment_id, label)``; repeated ids carry identical rows and are
    folded map-side before the join.
    """
    answers = ratings.groupBy("comment_id").agg(F.first("label").alias("_answer"))
    rows = drop_empty(labelled).withColumn(
        "cleaned_comment", truncate_tokens(clean_light_text(F.col("cleaned_comment")), max_tokens))
    return (rows.join(answers, "comment_id", "left")
            .withColumn("sentiment", normalize_model_label("_answer"))
            .select(*RAW_COLUMNS, "cleaned_comment", "sentiment"))


def relabel_cached(raw: DataFrame, lexicon_table: DataFrame, ratings: DataFrame, stage_root: str,
                   max_tokens: int = 512, batch_size: int = 32) -> tuple[DataFrame, bool]:
    """``relabel_with_model`` stored under ``stage_root`` and reused while inputs
    and parameters are unchanged. Returns the table and whether it was reused."""
    spark = raw.sparkSession

    def build() -> DataFrame:
        labelled = label_comments_by_lexicon(raw, Lexicon.from_table(lexicon_table))
        return relabel_with_model(labelled, ratings, max_tokens)

    params = {"max_tokens": max_tokens, "batch_size": batch_size, "job": "relabel_with_model"}
    return cached_stage(spark, stage_root, build, [raw, lexicon_table, ratings], params)


def class_count_report(df: DataFrame, col: str = "sentiment") -> dict:
    """Rows per class as a small dictionary, for logs and reports."""
    return {r[col]: r["count"] for r in df.groupBy(col).count().collect()}


def relabel_and_balance(relabelled: DataFrame, seed: int = 42, csv_path: str | None = None) -> DataFrame:
    """Balance classes to the smallest one's size and shuffle reproducibly.

    Class counts before and after are logged. With ``csv_path`` the
    balanced table is written there as headered CSV in shuffled order.
    """
    log.info("class counts before balancing: %s", class_count_report(relabelled))
    balanced = balance_classes(relabelled, seed).checkpoint()
    ordered = shuffle_rows(balanced, seed, "_position").orderBy("_position").drop("_position")
    log.info("class counts after balancing: %s", class_count_report(balanced))
    if csv_path:
        write_csv(ordered, csv_path)
    return ordered


def run_prepare_flow(raw: DataFrame, lexicon_table: DataFrame, ratings: DataFrame, stage_root: str,
                     out_dir: str, seed: int = 42) -> DataFrame:
    """Raw comments to a balanced, shuffled training table written as CSV.

    The relabelled rows are stored under ``stage_root`` and reused by a
    rerun with the same inputs and parameters.
    """
    relabelled, reused = relabel_cached(raw, lexicon_table, ratings, stage_root)
    log.info("relabelled stage %s", "reused" if reused else "computed")
    return relabel_and_balance(relabelled, seed, f"{out_dir}/balanced")


def index_labelled_csv(spark: SparkSession, csv_path: str, lines_path: str, index: str, folder: str) -> DataFrame:
    """Bulk-load a CSV export of labelled comments as JSON Lines; returns the index's documents.

    Columns keep their declared types, so ids that look like numbers stay text.
    """
    schema = RAW_COMMENT.simpleString()[len("struct<"):-1].replace(":", " ") + ", cleaned_comment string, sentiment string"
    lines = csv_to_jsonl(spark, csv_path, lines_path, schema)
    report = bulk_load(lines, index, FolderBulkSender(qualified(spark, folder)), line_col="json").first()
    log.info("index %s: %s documents loaded, %s failed, %s lines skipped", index,
             report.documents - report.failed, report.failed, report.skipped)
    actions = spark.read.schema(f"_source struct<{schema}>").json(folder)
    return actions.select("_source.*")


def relabel_with_scorer(labelled: DataFrame, loader, max_tokens: int = 512, batch_size: int = 32) -> DataFrame:
    """``relabel_with_model`` with a star-rating model run on the workers.

    ``loader`` is as for ``functions.udfs.score_with_model``. A row the model
    fails on has no answer and becomes neutral, as an unrated row does.
    """
    from sentiflow.functions.udfs import score_with_model

    rows = drop_empty(labelled).withColumn(
        "cleaned_comment", truncate_tokens(clean_light_text(F.col("cleaned_comment")), max_tokens))
    answer = score_with_model(F.col("cleaned_comment"), loader, batch_size)
    return (rows.withColumn("_answer", answer["label"])
            .withColumn("sentiment", normalize_model_label("_answer"))
            .select(*RAW_COLUMNS, "cleaned_comment", "sentiment"))
