"""Comment messages: decode, encode and publish, and read as a stream.

A message topic is either a Kafka topic or, where no broker is available, a
folder of Parquet files with the columns a Kafka source yields. Both are
described by ``Topic``; the transforms work on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.schemas import COMMENT, COMMENT_FIELDS, MESSAGE, RAW_COMMENT
from sentiflow.session import path_exists


@dataclass(frozen=True)
class Topic:
    """Where comment messages are published and read.

    ``format="kafka"`` uses ``bootstrap_servers``; ``format="files"`` keeps
    messages as Parquet under ``path``.
    """

    name: str
    format: str = "files"
    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)

    def kafka_options(self) -> dict:
        """Connector options for the Kafka source and sink."""
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def message_json(df: DataFrame, fields: list[str] = COMMENT_FIELDS) -> DataFrame:
    """One UTF-8 JSON value per row with exactly ``fields``; nulls written as JSON null."""
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(value, "UTF-8").alias("value"))


def project_comment_events(events: DataFrame) -> DataFrame:
    """Map live comment events to the six flat fields.

    Events without an id or a submission are skipped; every other value is
    passed through unchanged.
    """
    return (events.where(F.col("id").isNotNull() & F.col("submission").isNotNull())
            .select(F.col("submission.id").alias("post_id"), F.col("submission.title").alias("post_title"),
                    F.col("id").alias("comment_id"), F.col("body").alias("comment_body"),
                    F.col("score").alias("comment_score"), F.col("created_utc")))


def publish_messages(df: DataFrame, topic: Topic) -> DataFrame:
    """Publish rows as keyless JSON messages of the six comment fields.

    Returns the key/value rows that were published.
    """
    msgs = message_json(df)
    if topic.format == "kafka":
        (msgs.write.format("kafka").options(**topic.kafka_options()).option("topic", topic.name).save())
    else:
        _append_to_folder(msgs, topic)
    return msgs


def _append_to_folder(msgs: DataFrame, topic: Topic) -> None:
    """Append messages with the columns a broker would add.

    Each task writes one partition of the topic. Offsets go on after the
    greatest one there is, so no two messages share partition and offset.
    """
    spark, first = msgs.sparkSession, 0
    if path_exists(spark, topic.path):
        last = spark.read.schema(MESSAGE).parquet(topic.path).agg(F.max("offset")).first()[0]
        first = 0 if last is None else last + 1
    row = F.monotonically_increasing_id()
    (msgs.select("key", "value", F.lit(topic.name).alias("topic"), F.shiftright(row, 33).cast("int").alias("partition"),
                 (row.bitwiseAND(F.lit((1 << 33) - 1)) + first).alias("offset"),
                 F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("append").parquet(topic.path))


#: What JSON is, without the liberties that the reader takes by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(df: DataFrame, text, into: str = "_json", names: list[str] | None = None) -> DataFrame:
    """Add a variant column with the JSON value that ``text`` is, or null.

    The text must be one complete value: the parser itself stops after the
    first one, so the value is parsed inside an array that closes with a
    checksum of the text, which nothing in the text can stand in for. Bound
    to a column, it is parsed once however many fields are read from it.

    The variant parser refuses objects that repeat a key, unless a setting of
    the session allows them. Those are read field by field instead, the last
    value of a key winning, and keep only the fields in ``names`` (by default,
    those of a comment).
    """
    mark = F.xxhash64(text).cast("string")
    closed = F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]"))
    listed = df.withColumn("_listed", F.try_parse_json(closed))
    whole = F.try_variant_get("_listed", "$[1]", "string") == mark
    parts = F.from_json(closed, "array<string>", STRICT_JSON)
    fields = ", ".join(f"`{n}` variant" for n in names or RAW_COMMENT.names)
    is_object = F.ltrim(F.translate(text, "\t\n\r", "   ")).startswith("{")
    repeated = F.when(is_object, F.to_variant_object(F.from_json(text, fields, STRICT_JSON))).otherwise(F.parse_json(F.lit("[]")))
    return (listed.withColumn(into, F.when(whole, F.variant_get("_listed", "$[0]", "variant"))
                              .when((F.size(parts) == 2) & (F.get(parts, 1) == mark), repeated)).drop("_listed"))


def json_object_fields(variant, schema=COMMENT) -> tuple:
    """``(is_object, [field columns])`` of a parsed JSON value against a flat schema.

    A field keeps its value only if its JSON type fits the column: strings
    for STRING, integers (in range) for INT and BIGINT, any number for
    DOUBLE. Missing keys, JSON null and mismatched types (a score sent as a
    string, a fractional score) give null for that field alone.
    """
    variant = F.col(variant) if isinstance(variant, str) else variant
    is_object = F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))
    cols = []
    for f in schema.fields:
        path = f"$.{f.name}"
        kind = F.schema_of_variant(F.variant_get(variant, path, "variant"))
        name = f.dataType.simpleString()
        if name == "string":
            ok = kind == "STRING"
        elif name in ("int", "bigint", "smallint", "tinyint"):
            ok = kind == "BIGINT"
        elif name in ("double", "float"):
            ok = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        else:
            ok = F.lit(True)
        value = F.try_variant_get(variant, path, name)
        cols.append(F.when(is_object & ok, value).cast(f.dataType).alias(f.name))
    return is_object, cols


def decode_messages(messages: DataFrame, schema=COMMENT, keep: list[str] | tuple = ("partition", "offset")
                    ) -> DataFrame:
    """Decode message values as UTF-8 JSON objects against ``schema``.

    Malformed values (null, empty, truncated, not JSON, not an object) give
    rows whose fields are all null; a field of the wrong JSON type is null
    on its own; extra fields are ignored.
    """
    _, fields = json_object_fields("_json", schema)
    return parse_json(messages, F.col("value").cast("string"), names=schema.names).select(*keep, *fields)


def read_message_stream(spark: SparkSession, topic: Topic, starting: str = "earliest",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic as a stream of message rows.

    A file topic may name a folder or a glob of Parquet files; files arriving
    later are picked up as new micro-batches.
    """
    if topic.format == "kafka":
        return (spark.readStream.format("kafka").options(**topic.kafka_options())
                .option("subscribe", topic.name).option("startingOffsets", starting).load())
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(topic.path)
