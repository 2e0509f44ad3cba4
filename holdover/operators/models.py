"""Additive scoring models published as tables of ``feature`` and ``weight``.

A feature is ``bias`` or ``<name>=<value>``. Models are kept as tables and joined to the facts, so
they can hold a weight for every key of a very large catalogue.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.frames import create_local_df
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup
from holdover.storage.workspace import materialize

Features = Mapping[str, str]
"""Maps each feature name to the SQL expression for its value. Null values produce no feature."""

# Smooth each feature's rate towards the overall rate, as if this many average examples were added.
PRIOR_EXAMPLES = 20


def sum_feature_weights(snapshots: DataFrame) -> DataFrame:
    """Return the sum and count of non-null weights for each version and feature."""
    return (
        snapshots.dropna(subset=["feature", "weight"])
        .groupBy(*VERSION_KEY, "feature")
        .agg(F.expr("sum(weight) AS weight"), F.expr("count(*) AS n"))
    )


def score(
    history: History,
    facts: DataFrame,
    weights: DataFrame,
    features: Features,
    *,
    fact_id: str,
) -> DataFrame:
    """Add ``z`` and ``n_weights``, the sum and count of each fact's feature weights in its version.

    ``weights`` is the output of :func:`sum_feature_weights`.
    """
    bias = weights.filter("feature = 'bias'").drop("feature")
    scored = history.join_per_version(facts, bias, "left").selectExpr(
        *facts.columns, "coalesce(weight, 0) AS z", "coalesce(n, 0) AS n_weights"
    )
    for name, value in features.items():
        feature = _feature_column(name, value)
        joined = lookup(
            scored.withColumn("feature", feature),
            weights.filter(F.col("feature").startswith(f"{name}=")),
            [*VERSION_KEY, "feature"],
            spread_by=fact_id,
            census=facts.select(feature.alias("feature")),
        )
        scored = joined.selectExpr(
            *facts.columns,
            "z + coalesce(weight, 0) AS z",
            "n_weights + coalesce(n, 0) AS n_weights",
        )
    return scored


def fit_log_odds(
    examples: DataFrame, features: Features, label_col: str
) -> tuple[DataFrame, int]:
    """Fit additive log-odds weights for a boolean label and return them with the example count.

    The bias is the overall log odds, and each feature's weight is its smoothed log odds minus the
    bias (naive Bayes). Training needs only counts, with no iterative optimization, and unseen
    features contribute nothing to the score.
    """
    feature_array = F.array(
        F.lit("bias"),
        *(_feature_column(name, value) for name, value in features.items()),
    )
    label_counts = (
        examples.select(F.explode(feature_array).alias("feature"), label_col)
        .filter("feature IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.expr(f"count_if({label_col}) AS n_true"),
            F.expr(f"count_if(NOT {label_col}) AS n_false"),
        )
    )
    counts = materialize(label_counts, "feature-counts")
    _, n_true, n_false = counts.filter("feature = 'bias'").first() or ("bias", 0, 0)
    base_rate = (n_true + 1) / (n_true + n_false + 2)
    bias = math.log(base_rate / (1 - base_rate))
    odds = (F.col("n_true") + PRIOR_EXAMPLES * base_rate) / (
        F.col("n_false") + PRIOR_EXAMPLES * (1 - base_rate)
    )
    weights = counts.filter("feature != 'bias'").select(
        "feature", (F.ln(odds) - bias).alias("weight")
    )
    return (
        weights.union(
            create_local_df(examples.sparkSession, [("bias", bias)], weights.schema)
        ),
        n_true + n_false,
    )


def _feature_column(name: str, value: str) -> Column:
    return F.expr(f"'{name}=' || string({value})")
