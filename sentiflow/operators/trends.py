"""What changes from day to day: rising terms, typical scores, and periods of steady mood."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of a score summary. Its rank error stays below 0.005 with this, half of what is promised.
SUMMARY_SIZE = 1000


def utc_day(seconds: str) -> Column:
    """The UTC day of epoch seconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(seconds) / 86_400).cast("int"))


def rising_terms(comments: DataFrame, top: int = 10) -> DataFrame:
    """The terms whose share of the day's comments rises most above that of the day before.

    ``comments`` has a row per comment and day: ``day`` and ``terms``, an array
    in which repeats don't count. Days without comments the day before are
    left out. Shares are compared as whole numbers; equal rises go to the first
    term in code-point order.
    """
    sizes = comments.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    # One row for each day.
    pairs = sizes.join(sizes.select(F.date_add("day", 1).alias("day"), F.col("_all").alias("_all_before")), "day")
    counts = (comments.select("day", F.explode_outer(F.array_distinct("terms")).alias("term")).where("term IS NOT NULL")
              .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n")))
    both = counts.select("term", F.inline(F.array(
        F.struct("day", F.col("n").alias("comments"), F.lit(0).cast("long").alias("before")),
        F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("comments"), F.col("n").alias("before")))))
    rises = (both.groupBy("day", "term").agg(F.sum("comments").alias("comments"), F.sum("before").alias("before"))
             .join(F.broadcast(pairs), "day")
             .withColumn("_rise", F.col("comments") * F.col("_all_before") - F.col("before") * F.col("_all")))
    order = Window.partitionBy("day").orderBy(F.desc("_rise"), "term")
    return (rises.where("_rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("day", "rank", "term", "comments", "before",
                    (F.col("comments") / F.col("_all") - F.col("before") / F.col("_all_before")).alias("rise")))


def score_summaries(scores: DataFrame, keys: list[str]) -> DataFrame:
    """``comments`` and a mergeable ``summary`` of ``score`` for each combination of the keys."""
    return scores.groupBy(*keys).agg(F.count("score").alias("comments"),
                                     F.kll_sketch_agg_bigint(F.col("score").cast("long"), SUMMARY_SIZE).alias("summary"))


def rolling_quantiles(summaries: DataFrame, quantiles: dict[str, float], days: int = 30, group: str = "community") -> DataFrame:
    """Quantiles over the days up to each day, from daily summaries alone.

    Each group has a row for every day from its first to its last with at least
    one score in reach.
    """
    last = summaries.groupBy(group).agg(F.max("day").alias("_last"))
    reached = (summaries.join(last, group)
               .withColumn("day", F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), "_last")))))
    merged = reached.groupBy(group, "day").agg(F.sum("comments").alias("comments"),
                                               F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("_merged"))
    return merged.select(group, "day", "comments", *[F.kll_sketch_get_quantile_bigint("_merged", F.lit(q)).cast("int").alias(name)
                                                     for name, q in quantiles.items()])


def cheapest_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float, equal: float = 1e-9) -> list[int]:
    """Where periods begin that make the squared differences from their means, and a penalty for each, least.

    Of equal costs, the fewest periods win, then the earliest start of the last
    one, then of the one before it, and so on.
    """
    sums = np.column_stack([np.append(0.0, np.cumsum(x)) for x in (n, total, squares)])
    cost, periods, start = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int), np.zeros(len(n) + 1, int)
    for end in range(1, len(n) + 1):
        count, value, square = (sums[end] - sums[:end]).T
        each = cost[:end] + square - value ** 2 / count + penalty
        close = np.flatnonzero(each <= each.min() + equal)
        start[end] = close[periods[close].argmin()]
        cost[end], periods[end] = each[start[end]], periods[start[end]] + 1
    found, end = [], len(n)
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def steady_periods(values: DataFrame, group: str = "community", strictness: float = 3.0) -> DataFrame:
    """Each group's days split into periods of steady mood, where the mean shifts from one to the next.

    ``values`` has a row per comment with ``day`` and ``value``. Another period
    must save more than ``strictness`` times the variance times the logarithm
    of the number of comments. A group is reduced to one row per day before it
    is split, so a task holds a calendar and not the comments.
    """
    daily = values.groupBy(group, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("value").cast("double").alias("total"),
                                             F.sum(F.col("value") * F.col("value")).cast("double").alias("squares"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        n, total, squares = (days[c].to_numpy(float) for c in ("n", "total", "squares"))
        variance = max(0.0, squares.sum() / n.sum() - (total.sum() / n.sum()) ** 2)
        starts = cheapest_periods(n, total, squares, strictness * variance * math.log(n.sum()))
        ends = [*starts[1:], len(days)]
        return pd.DataFrame({group: days[group].iloc[0], "first_day": days["day"].iloc[starts].to_list(),
                             "last_day": [days["day"].iloc[e - 1] for e in ends],
                             "comments": np.add.reduceat(days["n"].to_numpy(), starts),
                             "mood": np.add.reduceat(total, starts) / np.add.reduceat(n, starts)})

    return daily.groupBy(group).applyInPandas(split, f"`{group}` string, first_day date, last_day date, comments long, mood double")
