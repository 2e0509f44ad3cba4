"""URL-based page filtering using only built-in Spark functions.

Explicit rules take precedence. All other URLs are classified by logistic regression on hashed character
n-grams of the host and path, trained on a small table of labelled URLs.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdover.llm.corpus import ascii_lower, nested_literal, stored, temp_column_name
from holdover.operators.joins import duplicate_row_salt_expr, lookup

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
TRAINING_ROWS_PER_TASK = 50_000
WEIGHT_WIDTH = 14

# The first weight is the intercept; n-grams are hashed to the remaining indices.
INTERCEPT_INDEX = 0


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlTrainingConfig:
    """Training settings. Up to ``max_rows`` labelled URLs are sampled by hash; ``n_weights`` is the model size."""

    max_rows: int = 50_000
    n_weights: int = 1 << 14
    n_steps: int = 16
    learning_rate: float = 0.7
    l2: float = 1e-4


def fit_url_model(
    labelled_urls: DataFrame, config: UrlTrainingConfig = UrlTrainingConfig()
) -> list[float]:
    """Fit weights to rows of ``url`` and ``blocked`` (true or 1) using full-batch AdaGrad on the log loss.

    Each step runs one aggregation and collects only the gradient. Rows with a null are ignored, and
    duplicate rows each count. With empty input all weights are 0, and the model blocks nothing.
    """
    valid_rows = labelled_urls.select("url", F.col("blocked").cast("int")).dropna()
    sample = valid_rows.orderBy(F.xxhash64("url"), "blocked").limit(config.max_rows)
    sample = sample.repartition(math.ceil(config.max_rows / TRAINING_ROWS_PER_TASK))
    examples = (
        _with_host_and_path(sample)
        .select("blocked", _hashed_ngrams(config.n_weights).alias("grams"))
        .cache()
    )
    weights = [0.0] * config.n_weights
    squared_gradient_sums = [1e-8] * config.n_weights
    try:
        n_rows = examples.count()
        for _ in range(config.n_steps if n_rows else 0):
            errors = examples.withColumn(
                "error",
                _predict_probability(F.col("grams"), weights) - F.col("blocked"),
            )
            by_feature = errors.select(
                "*", F.explode(F.array_append("grams", INTERCEPT_INDEX)).alias("gram")
            ).groupBy("gram")
            feature_value = F.when(F.col("gram") == INTERCEPT_INDEX, 1).otherwise(
                _l2_feature_scale(F.col("grams"))
            )
            for index, gradient_sum in by_feature.agg(
                F.sum(F.col("error") * feature_value)
            ).collect():
                gradient = gradient_sum / n_rows + config.l2 * weights[index]
                squared_gradient_sums[index] += gradient**2
                weights[index] -= (
                    config.learning_rate
                    * gradient
                    / math.sqrt(squared_gradient_sums[index])
                )
    finally:
        examples.unpersist()
    return weights


def classify_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Sequence[Rule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to rows with a ``url``.

    A list of ``rules`` is evaluated per row, without a shuffle. Pass larger blocklists as a DataFrame
    with the columns of :class:`Rule`, which is joined and gives the same result. In that DataFrame, a
    null path is treated as empty, and rows without a host or a valid verdict are ignored.

    The host follows the first ``://``, with ASCII letters lower-cased, and the path ends at ``?`` or ``#``.
    The longest matching rule applies, with block rules winning ties. If no rule matches, a page is blocked
    when its score exceeds the threshold. A null URL, or one without ``://``, has an empty host and path.
    URLs are not truncated, rows are classified independently, other columns are preserved, and empty
    input gives empty output.
    """
    match_rules = _join_rules if isinstance(rules, DataFrame) else _match_rules_inline
    scored = match_rules(_with_host_and_path(pages), rules).withColumn(
        "score", _predict_probability(_hashed_ngrams(len(weights)), weights)
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("score") > threshold, "block").otherwise("allow")
    )
    return scored.withColumns(
        {"verdict": verdict, "rule": F.concat("rule.host", "rule.path")}
    )


def _match_rules_inline(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rules_array = nested_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & F.col("path").startswith(rule["path"])

    return urls.withColumn("rule", F.get(F.filter(rules_array, matches_url), 0))


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules by equi-joining on each URL's parent domains and its path prefixes of the lengths their rules use."""
    rules = rules.selectExpr(
        "verdict", "host AS domain", "coalesce(path, '') AS prefix"
    )
    rules = stored(
        rules.filter("domain IS NOT NULL AND verdict IN ('allow', 'block')").distinct(),
        "url-rules",
    )
    max_labels = rules.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()[0]
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    n_labels_expr = f"explode(sequence(1, least(size(split(host, '[.]')), {max_labels:d}))) AS n_labels"
    domains = urls.selectExpr("host", "path", n_labels_expr)
    domains = domains.selectExpr(
        "host", "path", "substring_index(host, '.', -n_labels) AS domain"
    )
    prefixes = (
        lookup(
            domains,
            prefix_lengths,
            ["domain"],
            "inner",
            spread_by=duplicate_row_salt_expr("host, path"),
        )
        .withColumn(
            "n_chars", F.expr("explode(filter(lengths, n -> n <= length(path)))")
        )
        .selectExpr("host", "path", "domain", "left(path, n_chars) AS prefix")
    )
    matches = lookup(
        prefixes,
        rules,
        ["domain", "prefix"],
        "inner",
        spread_by=duplicate_row_salt_expr("host, path"),
    )
    best_rule_expr = """min(struct(-length(domain || prefix), verdict != 'block',
        struct(verdict, domain AS host, prefix AS path) AS rule)).rule"""
    best_rule_col = temp_column_name()
    best_matches = stored(
        matches.groupBy("host", "path").agg(
            F.expr(best_rule_expr).alias(best_rule_col)
        ),
        "ruled-urls",
    )
    joined = lookup(
        urls, best_matches, ["host", "path"], spread_by=duplicate_row_salt_expr("url")
    )
    return joined.withColumn("rule", F.col(best_rule_col)).drop(best_rule_col)


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return df.withColumns({"host": ascii_lower(host), "path": path})


def _hashed_ngrams(n_weights: int) -> Column:
    """Return a URL's distinct feature indices. Host and path are hashed separately, each with boundary markers."""

    def hash_ngrams(part: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), ascii_lower(F.col(part)), F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(part), ngram), F.lit(n_weights - 1)) + 1,
        )

    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(part, length)
                for part in ("host", "path")
                for length in NGRAM_LENGTHS
            )
        )
    )


def _l2_feature_scale(feature_indices: Column) -> Column:
    """Return the factor that scales a URL's feature vector to unit L2 norm."""
    return 1 / F.sqrt(F.greatest(F.size(feature_indices), F.lit(1)))


def _predict_probability(feature_indices: Column, weights: Sequence[float]) -> Column:
    # Pack the weights into one string of fixed-width numbers: tasks take seconds to deserialize a long array literal.
    packed_weights = F.lit(
        "".join(f"{weight:<+{WEIGHT_WIDTH}.6e}" for weight in weights).encode()
    )

    def add_weight(acc: Column, index: Column) -> Column:
        return acc + F.substring(
            packed_weights, index * WEIGHT_WIDTH + 1, WEIGHT_WIDTH
        ).cast("string").cast("double")

    weight_sum = F.aggregate(feature_indices, F.lit(0.0), add_weight)
    return 1 / (
        1
        + F.exp(
            -(
                weights[INTERCEPT_INDEX]
                + weight_sum * _l2_feature_scale(feature_indices)
            )
        )
    )
