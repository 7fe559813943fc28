"""Jobs over the labelled training corpus, model outputs and stop words.

Each job takes a session and a data folder holding the tables as
``<name>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.functions import labels as L
from sentiflow.operators import dashboard as D
from sentiflow.operators import evaluation as E
from sentiflow.operators import features as FT
from sentiflow.operators import filters as FL
from sentiflow.operators import sampling as S
from sentiflow.operators.lexicon import Lexicon, lexicon_scores
from sentiflow.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes as fit_nb
from sentiflow.operators.naive_bayes import predict_naive_bayes as predict_nb
from sentiflow.operators.neural import NeuralSettings
from sentiflow.plans import prepare
from sentiflow.plans import train as TR
from sentiflow.session import fresh_dir, load_table
from sentiflow.sources import files as IO

CORPUS_COLUMNS = ["comment_id", "cleaned_comment", "sentiment"]


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "training_corpus")


def _stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word list, a fixed dictionary."""
    rows = load_table(spark, data_dir, "stop_words").select("word").collect()
    return [r.word for r in rows if r.word is not None]


def _outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_outputs")


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id of every corpus label."""
    return _corpus(spark, data_dir).select("comment_id", "sentiment", L.encode_label("sentiment").alias("label"))


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of each model output with its display name."""
    out = _outputs(spark, data_dir).withColumn("class_id", L.argmax_class("probs"))
    return out.select("comment_id", "model", "class_id", L.decode_label("class_id").alias("class_name"))


def argmax_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable class of each model output (lowest index on a tie)."""
    return _outputs(spark, data_dir).select("comment_id", "model", L.argmax_class("probs").alias("pred"))


def threshold_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholded class of each model output (neutral below 0.70)."""
    return _outputs(spark, data_dir).select("comment_id", "model", L.threshold_class("probs", 0.70, 2).alias("pred"))


def binary_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's single-output decision rule on the sequence model's first probability."""
    texts = _corpus(spark, data_dir).groupBy("comment_id").agg(F.first("cleaned_comment").alias("text"))
    outs = _outputs(spark, data_dir).where(F.col("model") == "bilstm")
    joined = outs.join(texts, "comment_id", "left")
    return joined.select("comment_id", L.binary_sentiment("text", F.get("probs", 0), 0.5).alias("sentiment"))


def drop_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with cleaned text longer than five characters."""
    return FL.drop_short(_corpus(spark, data_dir))


def drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with non-null, non-empty text."""
    return FL.drop_empty(_corpus(spark, data_dir))


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows labelled exactly "positive"."""
    return FL.filter_class(_corpus(spark, data_dir), "positive")


def replace_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus row relabelled neutral, as the balancing fallback does."""
    return FL.replace_label(_corpus(spark, data_dir), "neutral").select(*CORPUS_COLUMNS)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact label value."""
    return D.class_counts(_corpus(spark, data_dir), "sentiment")


def class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each exact label value among labelled rows."""
    return D.class_shares(_corpus(spark, data_dir), "sentiment")


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment panel over corpus labels."""
    return D.sentiment_breakdown(_corpus(spark, data_dir), "sentiment")


def minority_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present classes and the smallest class size."""
    return S.minority_size(_corpus(spark, data_dir))


def class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each class by comment id, then text (nulls first)."""
    first = S.first_rows_per_class(_corpus(spark, data_dir),
                                   [F.asc("comment_id"), F.asc_nulls_first("cleaned_comment")], 5)
    return first.select("sentiment", F.col("rank").cast("int"), "comment_id", "cleaned_comment")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present class sampled down to the smallest one's size (seed 42)."""
    return S.balance_classes(_corpus(spark, data_dir), 42)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded permutation of the corpus, numbered from zero."""
    return S.shuffle_rows(_corpus(spark, data_dir), 42)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stratified 80/20 train and test split of the labelled rows."""
    return S.stratified_split(_corpus(spark, data_dir), 0.20, 42)


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last tenth of a seeded shuffle of the labelled rows, held out."""
    return S.validation_split(_corpus(spark, data_dir), 0.1, 42)


def lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and number of matches of every corpus text."""
    lex = Lexicon.from_table(load_table(spark, data_dir, "lexicon"))
    scored = lexicon_scores(_corpus(spark, data_dir), lex, "cleaned_comment")
    return scored.select("comment_id", L.polarity_value("score_sum", "matches").alias("polarity"),
                         F.col("matches").cast("int"))


def polarity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and its 0.1-cut label for every corpus text."""
    lex = Lexicon.from_table(load_table(spark, data_dir, "lexicon"))
    scored = lexicon_scores(_corpus(spark, data_dir), lex, "cleaned_comment")
    return scored.select("comment_id", L.polarity_value("score_sum", "matches").alias("polarity"),
                         L.polarity_label("score_sum", "matches").alias("sentiment"))


def export_corpus_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as JSON Lines; returns the lines."""
    path = f"{fresh_dir(spark, 'jsonl')}/corpus"
    IO.write_jsonl(_corpus(spark, data_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "json")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thresholded confusion counts per model, all nine cells."""
    rows = E.attach_truth(_outputs(spark, data_dir), _corpus(spark, data_dir))
    pred = rows.withColumn("pred", L.threshold_class("probs", 0.70, 2))
    return E.confusion_matrix(pred).select("model", F.col("truth").cast("int"), F.col("pred").cast("int"), "n")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class metrics of each model's thresholded predictions."""
    rows = E.attach_truth(_outputs(spark, data_dir), _corpus(spark, data_dir))
    pred = rows.withColumn("pred", L.threshold_class("probs", 0.70, 2))
    return E.classification_report(E.confusion_matrix(pred))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' metrics with raw and thresholded predictions."""
    rows = E.attach_truth(_outputs(spark, data_dir), _corpus(spark, data_dir))
    return E.compare_models(rows, "probs", 0.70)


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram terms of every corpus text, stop words removed."""
    return FT.add_ngram_terms(_corpus(spark, data_dir), "cleaned_comment", _stop_words(spark, data_dir)).select(
        "comment_id", "terms")


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_ngram_terms(_corpus(spark, data_dir), "cleaned_comment", _stop_words(spark, data_dir))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5,000 most frequent terms with document frequencies."""
    return FT.fit_vocabulary(_terms(spark, data_dir), "terms", 5000)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long TF-IDF table of the corpus over its 5,000-term vocabulary."""
    terms = _terms(spark, data_dir).checkpoint()
    n = terms.count()
    vocab = FT.smoothed_idf(FT.fit_vocabulary(terms, "terms", 5000), n).select("term", "idf")
    return FT.tfidf(terms, vocab, "terms", keep=["comment_id"])


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.labelled_rows(_corpus(spark, data_dir))


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and log theta of Naive Bayes fitted on all labelled rows."""
    model = fit_nb(_labelled(spark, data_dir), _stop_words(spark, data_dir))
    return model.log_prob_table(spark)


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes probabilities and prediction for every corpus row."""
    model = fit_nb(_labelled(spark, data_dir), _stop_words(spark, data_dir))
    return predict_nb(_corpus(spark, data_dir), model, keep=["comment_id"])


def fit_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus word ranked by count, with padding and OOV ids reserved."""
    return FT.fit_word_index(_corpus(spark, data_dir))


def encode_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ids of every corpus text (20,000-word index)."""
    corpus = _corpus(spark, data_dir)
    index = FT.fit_word_index(corpus)
    return FT.encode_sequences(corpus, index, "cleaned_comment", 20000)


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word ids of every corpus text padded or cut to length 60."""
    enc = encode_sequences(spark, data_dir)
    return enc.select("comment_id", FT.pad_sequences("ids", 60).alias("padded"))


def fit_neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report of the neural classifier fitted on the labelled rows."""
    corpus = _corpus(spark, data_dir)
    index = FT.fit_word_index(corpus).checkpoint()
    _, report = TR.fit_neural_classifier(TR.labelled_rows(corpus), index, NeuralSettings())
    return report


def train_and_report_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-set reports of both classifiers, raw and thresholded; artifacts saved."""
    return TR.train_and_report(_corpus(spark, data_dir), _stop_words(spark, data_dir),
                               fresh_dir(spark, "artifacts"))


def train_on_balanced_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both classifiers trained and reported on the balanced corpus that preparation writes."""
    out = fresh_dir(spark, "balanced-training")
    tables = [load_table(spark, data_dir, t) for t in ("opinion_comments", "lexicon", "opinion_ratings")]
    prepared = prepare.run_prepare_flow(*tables, f"{out}/stage", out)
    corpus = IO.read_csv(spark, f"{out}/balanced", prepared.schema).select(*CORPUS_COLUMNS)
    return TR.train_and_report(corpus, _stop_words(spark, data_dir), f"{out}/artifacts")


def save_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions and word ids from a Naive Bayes model and word index reloaded in a new session."""
    corpus = _corpus(spark, data_dir)
    model = fit_nb(TR.labelled_rows(corpus), _stop_words(spark, data_dir))
    index = FT.fit_word_index(corpus)
    path = fresh_dir(spark, "models")
    model.save(spark, f"{path}/naive_bayes")
    index.write.mode("overwrite").parquet(f"{path}/word_index")

    fresh = spark.newSession()
    loaded = NaiveBayesModel.load(fresh, f"{path}/naive_bayes")
    loaded_index = fresh.read.parquet(f"{path}/word_index")
    rows = fresh.read.parquet(f"{data_dir.rstrip('/')}/training_corpus.parquet")
    preds = predict_nb(rows, loaded, keep=["comment_id"])
    ids = FT.encode_sequences(rows.dropDuplicates(["comment_id"]), loaded_index, "cleaned_comment", 20000)
    return preds.join(ids, "comment_id", "left").select("comment_id", "probs", "pred", "ids")


# Reference SQL (DuckDB, tables registered as views under their names) for
# the jobs above whose result SQL can state.
_W = r"\p{L}\p{N}_"
_S = r"\t-\r\x1c-\x1f\x85\p{Z}"

ENCODE_LABEL_EXPR_SQL = ("CASE {x} WHEN 'negative' THEN 0 WHEN 'positive' THEN 1 WHEN 'neutral' THEN 2 END")

ENCODE_LABEL_SQL = ("SELECT comment_id, sentiment, CAST(" + ENCODE_LABEL_EXPR_SQL.replace("{x}", "sentiment")
                    + " AS INTEGER) AS label FROM training_corpus")

ARGMAX_EXPR_SQL = "CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER)"
THRESHOLD_EXPR_SQL = f"CASE WHEN probs IS NULL THEN NULL WHEN list_max(probs) < 0.70 THEN 2 ELSE {ARGMAX_EXPR_SQL} END"

ARGMAX_CLASS_SQL = f"SELECT comment_id, model, {ARGMAX_EXPR_SQL} AS pred FROM model_outputs"

THRESHOLD_CLASS_SQL = f"SELECT comment_id, model, CAST({THRESHOLD_EXPR_SQL} AS INTEGER) AS pred FROM model_outputs"

DECODE_LABEL_SQL = f"""
SELECT comment_id, model, {ARGMAX_EXPR_SQL} AS class_id,
       ['NEGATIVE', 'POSITIVE', 'NEUTRAL'][{ARGMAX_EXPR_SQL} + 1] AS class_name
FROM model_outputs"""

BINARY_SENTIMENT_SQL = f"""
WITH texts AS (SELECT comment_id, any_value(cleaned_comment) AS t FROM training_corpus GROUP BY comment_id)
SELECT o.comment_id,
       CASE WHEN t IS NULL OR length(regexp_replace(t, '^[{_S}]+|[{_S}]+$', '', 'g')) < 2 THEN 'NEUTRAL'
            WHEN probs IS NULL THEN 'ERROR'
            WHEN probs[1] > 0.5 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment
FROM model_outputs o LEFT JOIN texts USING (comment_id) WHERE model = 'bilstm'"""

DROP_SHORT_SQL = "SELECT * FROM training_corpus WHERE length(cleaned_comment) > 5"
DROP_EMPTY_SQL = "SELECT * FROM training_corpus WHERE cleaned_comment IS NOT NULL AND cleaned_comment <> ''"
FILTER_CLASS_SQL = "SELECT * FROM training_corpus WHERE sentiment = 'positive'"
REPLACE_LABEL_SQL = "SELECT comment_id, cleaned_comment, 'neutral' AS sentiment FROM training_corpus"
UNION_CLASSES_SQL = "SELECT * FROM training_corpus WHERE sentiment IN ('negative', 'neutral', 'positive')"

CLASS_COUNTS_SQL = ("SELECT sentiment, count(*) AS n FROM training_corpus WHERE sentiment IS NOT NULL "
                    "GROUP BY sentiment")

CLASS_SHARES_SQL = ("SELECT sentiment, count(*) AS n, count(*) / sum(count(*)) OVER () AS share "
                    "FROM training_corpus WHERE sentiment IS NOT NULL GROUP BY sentiment")

SENTIMENT_BREAKDOWN_SQL = """
WITH c AS (SELECT sentiment, count(*) AS n FROM training_corpus WHERE sentiment IS NOT NULL GROUP BY sentiment),
     r AS (SELECT sentiment, n, row_number() OVER (ORDER BY n DESC, sentiment) AS rk FROM c),
     u AS (SELECT sentiment, false AS is_other, n FROM r WHERE rk <= 5
           UNION ALL SELECT NULL, true, sum(n) FROM r WHERE rk > 5 HAVING count(*) > 0)
SELECT sentiment, is_other, n, 100.0 * n / sum(n) OVER () AS pct FROM u"""

MINORITY_SIZE_SQL = """
WITH c AS (SELECT sentiment, count(*) AS n FROM training_corpus
           WHERE sentiment IN ('negative', 'neutral', 'positive') GROUP BY sentiment)
SELECT coalesce(list(sentiment ORDER BY sentiment), []) AS classes, min(n) AS min_size FROM c"""

CLASS_EXAMPLES_SQL = """
SELECT sentiment, CAST(rk AS INTEGER) AS rank, comment_id, cleaned_comment FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY comment_id, cleaned_comment NULLS FIRST) AS rk
  FROM training_corpus WHERE sentiment IN ('negative', 'neutral', 'positive'))
WHERE rk <= 5"""

_TRUTH_SQL = f"""
truth AS (SELECT comment_id, {ENCODE_LABEL_EXPR_SQL.replace("{x}", "any_value(sentiment)")} AS truth
          FROM training_corpus GROUP BY comment_id),
rows AS (SELECT o.model, t.truth, o.probs FROM model_outputs o JOIN truth t USING (comment_id)
         WHERE o.probs IS NOT NULL AND t.truth IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""
WITH {_TRUTH_SQL},
pred AS (SELECT model, truth, {THRESHOLD_EXPR_SQL} AS pred FROM rows),
grid AS (SELECT model, t.c AS truth, p.c AS pred FROM (SELECT DISTINCT model FROM rows) m,
         (SELECT unnest([0, 1, 2]) AS c) t, (SELECT unnest([0, 1, 2]) AS c) p)
SELECT g.model, CAST(g.truth AS INTEGER) AS truth, CAST(g.pred AS INTEGER) AS pred, count(p.model) AS n
FROM grid g LEFT JOIN pred p ON p.model = g.model AND p.truth = g.truth AND p.pred = g.pred
GROUP BY 1, 2, 3"""

_REPORT_SQL = """
per AS (SELECT {keys}, c AS cls,
               sum(CASE WHEN truth = c AND pred = c THEN 1 ELSE 0 END) AS tp,
               sum(CASE WHEN pred = c THEN 1 ELSE 0 END) AS predicted,
               sum(CASE WHEN truth = c THEN 1 ELSE 0 END) AS support
        FROM preds, (SELECT unnest([0, 1, 2]) AS c) GROUP BY {keys}, c),
m AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS p,
             CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r FROM per),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM m),
tot AS (SELECT {keys}, count(*) AS n_all, sum(CASE WHEN truth = pred THEN 1 ELSE 0 END) AS ok
        FROM preds GROUP BY {keys})
SELECT {keys}, ['NEGATIVE', 'POSITIVE', 'NEUTRAL'][cls + 1] AS class, p AS precision, r AS recall, f1,
       support FROM f
UNION ALL SELECT {keys}, 'accuracy', NULL, NULL, CASE WHEN n_all > 0 THEN ok / n_all ELSE 0.0 END, n_all FROM tot
UNION ALL SELECT {keys}, 'macro avg', avg(p), avg(r), avg(f1), sum(support) FROM f GROUP BY {keys}
UNION ALL SELECT {keys}, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f GROUP BY {keys}"""

CLASSIFICATION_REPORT_SQL = (f"WITH {_TRUTH_SQL}, preds AS (SELECT model, truth, {THRESHOLD_EXPR_SQL} AS pred "
                             f"FROM rows), " + _REPORT_SQL.replace("{keys}", "model"))

COMPARE_MODELS_SQL = (f"WITH {_TRUTH_SQL}, preds AS (SELECT model, 'raw' AS mode, truth, {ARGMAX_EXPR_SQL} AS pred "
                      f"FROM rows UNION ALL SELECT model, 'threshold', truth, {THRESHOLD_EXPR_SQL} FROM rows), "
                      + _REPORT_SQL.replace("{keys}", "model, mode"))

# Terms of every corpus row (unigrams, then bigrams), stop words removed.
_TERMS_SQL = f"""
stops AS (SELECT list(word) AS s FROM stop_words),
toks AS (SELECT row_number() OVER () AS rid, comment_id,
                list_filter(regexp_extract_all(lower(coalesce(cleaned_comment, 'nan')), '[{_W}]{{2,}}'),
                            lambda x: NOT list_contains(stops.s, x)) AS t
         FROM training_corpus, stops),
terms AS (SELECT rid, comment_id,
                 list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS terms
          FROM toks)"""

NGRAM_TERMS_SQL = f"WITH {_TERMS_SQL} SELECT comment_id, terms FROM terms"

_VOCAB_SQL = """
occ AS (SELECT term, count(*) AS n FROM (SELECT unnest(terms) AS term FROM terms) GROUP BY term),
docs AS (SELECT term, count(*) AS df FROM (SELECT unnest(list_distinct(terms)) AS term FROM terms) GROUP BY term),
vocab AS (SELECT o.term, o.n, d.df, CAST(row_number() OVER (ORDER BY o.n DESC, o.term) AS INTEGER) AS rank
          FROM occ o JOIN docs d USING (term) ORDER BY o.n DESC, o.term LIMIT 5000)"""

FIT_VOCABULARY_SQL = f"WITH {_TERMS_SQL}, {_VOCAB_SQL} SELECT term, n, df, rank FROM vocab"

TFIDF_SQL = f"""
WITH {_TERMS_SQL}, {_VOCAB_SQL},
idf AS (SELECT term, ln((1.0 + (SELECT count(*) FROM training_corpus)) / (1.0 + df)) + 1 AS idf FROM vocab),
cnt AS (SELECT rid, comment_id, term, count(*) AS c
        FROM (SELECT rid, comment_id, unnest(terms) AS term FROM terms) GROUP BY rid, comment_id, term),
x AS (SELECT rid, comment_id, term, c * idf AS x FROM cnt JOIN idf USING (term))
SELECT comment_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY rid)) AS weight FROM x"""

# Word ids: tokenizer of the word index, counts and first occurrence.
_SEQ_TOKENS_SQL = """
seq AS (SELECT row_number() OVER () AS rid, comment_id,
               list_filter(string_split(translate(lower(coalesce(cleaned_comment, 'nan')),
                   chr(9) || chr(10) || chr(13) || '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~',
                   '                                   '), ' '), lambda x: x <> '') AS toks
        FROM training_corpus),
words AS (SELECT rid, comment_id, generate_subscripts(toks, 1) AS pos, unnest(toks) AS word FROM seq),
wi AS (SELECT word, CAST(1 + row_number() OVER (ORDER BY count(*) DESC, min(comment_id), arg_min(pos, comment_id))
                    AS INTEGER) AS idx, count(*) AS n
       FROM words GROUP BY word)"""

FIT_WORD_INDEX_SQL = (f"WITH {_SEQ_TOKENS_SQL} SELECT word, idx, n FROM wi "
                      "UNION ALL SELECT '<OOV>', 1, NULL")

ENCODE_SEQUENCES_SQL = f"""
WITH {_SEQ_TOKENS_SQL},
ids AS (SELECT w.rid, list(CASE WHEN wi.idx < 20000 THEN wi.idx ELSE 1 END ORDER BY w.pos) AS ids
        FROM words w JOIN wi USING (word) GROUP BY w.rid)
SELECT s.comment_id, CAST(coalesce(ids.ids, []) AS INTEGER[]) AS ids FROM seq s LEFT JOIN ids USING (rid)"""

PAD_SEQUENCES_SQL = f"""
WITH {_SEQ_TOKENS_SQL},
ids AS (SELECT w.rid, list(CASE WHEN wi.idx < 20000 THEN wi.idx ELSE 1 END ORDER BY w.pos) AS ids
        FROM words w JOIN wi USING (word) GROUP BY w.rid),
e AS (SELECT s.comment_id, coalesce(ids.ids, []) AS ids FROM seq s LEFT JOIN ids USING (rid))
SELECT comment_id,
       CAST(CASE WHEN len(ids) >= 60 THEN ids[len(ids) - 59:]
                 ELSE list_concat(list_transform(range(60 - len(ids)), lambda x: 0), ids) END AS INTEGER[]) AS padded
FROM e"""

_LEXICON_ROWS_SQL = "rows AS (SELECT row_number() OVER () AS rid, comment_id, cleaned_comment AS text FROM training_corpus)"

LEXICON_POLARITY_SQL = """
WITH {rows},
{scores}
SELECT comment_id, CASE WHEN coalesce(m, 0) > 0 THEN CAST(s AS DOUBLE) / (20000.0 * m) ELSE 0.0 END AS polarity,
       CAST(coalesce(m, 0) AS INTEGER) AS matches
FROM rows LEFT JOIN scores USING (rid)"""

POLARITY_LABEL_SQL = """
WITH {rows},
{scores}
SELECT comment_id, CASE WHEN coalesce(m, 0) > 0 THEN CAST(s AS DOUBLE) / (20000.0 * m) ELSE 0.0 END AS polarity,
       {label} AS sentiment
FROM rows LEFT JOIN scores USING (rid)"""


def _lexicon_sql(template: str) -> str:
    from sentiflow.plans.comment_jobs import LABEL_EXPR_SQL, LEXICON_SCORES_SQL

    return (template.replace("{rows}", _LEXICON_ROWS_SQL).replace("{scores}", LEXICON_SCORES_SQL)
            .replace("{label}", LABEL_EXPR_SQL))


SQL_BY_JOB = {
    "encode_label": ENCODE_LABEL_SQL,
    "argmax_class": ARGMAX_CLASS_SQL,
    "threshold_class": THRESHOLD_CLASS_SQL,
    "decode_label": DECODE_LABEL_SQL,
    "binary_sentiment": BINARY_SENTIMENT_SQL,
    "drop_short": DROP_SHORT_SQL,
    "drop_empty": DROP_EMPTY_SQL,
    "filter_class": FILTER_CLASS_SQL,
    "replace_label": REPLACE_LABEL_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "class_shares": CLASS_SHARES_SQL,
    "sentiment_breakdown": SENTIMENT_BREAKDOWN_SQL,
    "minority_size": MINORITY_SIZE_SQL,
    "class_examples": CLASS_EXAMPLES_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_report": CLASSIFICATION_REPORT_SQL,
    "compare_models": COMPARE_MODELS_SQL,
    "ngram_terms": NGRAM_TERMS_SQL,
    "fit_vocabulary": FIT_VOCABULARY_SQL,
    "tfidf": TFIDF_SQL,
    "fit_word_index": FIT_WORD_INDEX_SQL,
    "encode_sequences": ENCODE_SEQUENCES_SQL,
    "pad_sequences": PAD_SEQUENCES_SQL,
    "lexicon_polarity": _lexicon_sql(LEXICON_POLARITY_SQL),
    "polarity_label": _lexicon_sql(POLARITY_LABEL_SQL),
}
