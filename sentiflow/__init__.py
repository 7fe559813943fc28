"""Spark-native sentiment analytics for discussion comments.

The package cleans and labels forum comments, builds balanced and
reproducible training sets, trains and evaluates text classifiers, scores
comment streams and computes the aggregates behind a sentiment dashboard.
Every job is a DataFrame plan; Python runs on executors only where a
user-supplied function or model has to.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
