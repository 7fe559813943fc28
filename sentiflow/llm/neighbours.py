"""Each row together with the one that follows it in the order of an id."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", into: str = "next_text") -> DataFrame:
    """Add the text of the next row by ascending id; after the last row comes the first.

    Rows are dealt out by ranges of the id, each with a copy of the row that
    follows the range, so no task holds more than its range. Ids are numbers;
    null ids come first, and rows with equal ids are ordered by their text. A
    column named ``into`` is replaced, and an empty table stays empty.
    """
    spark = docs.sparkSession
    number = F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf")))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.col(id_col).cast("double").alias("x")).approxQuantile(
        "x", [k / ranges for k in range(1, ranges)], 0.1 / ranges)
    splits = [float("-inf"), *sorted(set(bounds)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="__number", outputCol="__range").transform(
        docs.withColumn("__number", number))
    # One row for each range: which range precedes the one that begins with this number.
    firsts = ranged.groupBy("__range").agg(F.min("__number").alias("__first"))
    order = Window.orderBy("__range")
    last = F.max("__range").over(Window.partitionBy())
    firsts = firsts.select(F.col("__first"), F.coalesce(F.lag("__range").over(order), last).alias("__before"))
    rows = (ranged.join(F.broadcast(firsts), F.col("__number") == F.col("__first"), "left")
            .withColumn("__to", F.explode(F.array_compact(F.array(
                F.struct(F.lit(False).alias("guest"), F.col("__range").alias("range")),
                F.when(F.col("__before").isNotNull(),
                       F.struct(F.lit(True).alias("guest"), F.col("__before").alias("range"))))))))
    following = F.lead(text_col).over(Window.partitionBy("__to.range").orderBy("__to.guest", F.asc_nulls_first(id_col), text_col))
    return (rows.withColumn(into, following).where("not __to.guest")
            .drop("__number", "__range", "__first", "__before", "__to"))
