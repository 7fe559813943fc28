"""Declared schemas of the comment data model.

Epoch seconds are DOUBLE: a 32-bit float has 128-second steps at current
epoch values, which would move comments in time.
"""

from pyspark.sql import types as T

# The six fields a scraped or streamed comment carries.
COMMENT_FIELDS = ["post_id", "post_title", "comment_id", "comment_body",
                  "comment_score", "created_utc"]

COMMENT = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("post_title", T.StringType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("comment_body", T.StringType()),
    T.StructField("comment_score", T.IntegerType()),
    T.StructField("created_utc", T.DoubleType()),
])

# A comment row as the scraper stores it: the six fields plus its community.
RAW_COMMENT = T.StructType(COMMENT.fields + [T.StructField("community", T.StringType())])

# Labelled comments used for training.
LABELLED = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("cleaned_comment", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

# The columns a message source yields.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The three sentiment classes and their training ids.
CLASS_IDS = {"negative": 0, "positive": 1, "neutral": 2}
CLASS_NAMES = ["NEGATIVE", "POSITIVE", "NEUTRAL"]
SENTIMENTS = ["negative", "neutral", "positive"]
