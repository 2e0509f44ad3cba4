"""Mix sources according to target weights, using only built-in Spark functions.

Each source gets a word budget, which is first filled with complete epochs of that source. The remainder
is filled by weighted sampling without replacement (Efraimidis and Spirakis, "Weighted random sampling
with a reservoir", 2006): each document gets an exponential random key divided by its quality weight, and
documents are selected in key order while their cumulative size fits the budget.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdover.llm.corpus import (
    WORD_PATTERN,
    stored,
    temp_column_name,
    repartition_small_input,
    text_or_empty,
    with_struct_fields,
)
from holdover.operators.joins import duplicate_row_salt_expr, lookup

# Cumulative sizes are computed per key range (band), so no task has to sort an entire source.
BANDS_PER_DOUBLING_AND_PARTITION = 4


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: ``scale`` times the input size, with at most ``max_epochs`` epochs of any source."""

    scale: float = 1.0
    max_epochs: float = 4.0

    def __post_init__(self):
        if self.scale < 0 or self.max_epochs < 0:
            raise ValueError("scale and max_epochs must not be negative")


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up source weights in a mapping. ``None`` matches the null source, and unlisted sources get weight 0."""
    weight_exprs = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return F.coalesce(*weight_exprs, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def plan_mix(
    docs: DataFrame,
    source_weight: Column,
    budget: MixBudget = MixBudget(),
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words) to each document.

    ``source_weight`` is evaluated once per source and may only reference ``source``; ``quality`` may reference
    any document column. Budget that a source cannot fill within ``max_epochs`` is redistributed to the others
    by weight. Documents are never split, so a source misses its target by at most half a document.

    Sampling keys depend only on id, text and seed, so runs are deterministic, and rows with the same id and
    text are selected or skipped together. Null sources are grouped as one source. Null or empty text has size
    0, and sources with no words are skipped. Documents with null or non-positive quality are sampled last.
    Other columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    sample_col = temp_column_name()
    source_col = temp_column_name()
    plan_col = temp_column_name()
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sampling_key = _sampling_key(F.lit(1.0) if quality is None else quality, seed)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    docs = repartition_small_input(docs).withColumns(
        {
            source_col: source_key,
            sample_col: F.struct(size.alias("size"), sampling_key.alias("key")),
        }
    )
    doc_keys = stored(
        docs.select(F.col(source_col).alias("origin"), f"{sample_col}.*"), "draws"
    )
    sources = stored(
        _compute_source_targets(doc_keys, source_weight, budget), "targets"
    )
    sources = sources.join(
        _compute_cutoff_keys(doc_keys, sources), "origin", "left"
    ).select(
        F.col("origin").alias(source_col),
        F.struct("source_size", "target", "epochs", "last_key").alias(plan_col),
    )
    planned = lookup(
        docs,
        stored(sources, "mix"),
        [source_col],
        spread_by=duplicate_row_salt_expr("doc_id"),
    )

    doc_size = F.col(sample_col)["size"]
    source_plan = F.col(plan_col)
    copies = source_plan["epochs"] + F.when(
        F.col(sample_col)["key"] <= source_plan["last_key"], 1
    ).otherwise(0)
    output_fields = F.struct(
        doc_size.alias("size"),
        source_plan["source_size"].alias("source_size"),
        source_plan["target"].alias("target"),
        copies.alias("copies"),
        (copies * doc_size).alias("taken"),
    )
    return with_struct_fields(planned, output_fields).drop(
        sample_col, source_col, plan_col
    )


def mix_sources(
    docs: DataFrame,
    source_weight: Column,
    budget: MixBudget = MixBudget(),
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated by the number of copies that :func:`plan_mix` assigns to it."""
    quality = F.lit(1.0) if quality is None else quality
    packed = docs.select(
        "doc_id", "text", "source", quality.alias("quality"), F.struct("*").alias("row")
    )
    planned = plan_mix(packed, source_weight, budget, F.col("quality"), seed)
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")


def _sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2.0**52
    weight = F.least(
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(1e-100)),
        F.lit(1e100),
    )
    return -F.log(uniform) / weight


def _compute_source_targets(
    doc_keys: DataFrame, source_weight: Column, budget: MixBudget
) -> DataFrame:
    """Compute each source's size, target, number of complete epochs and remaining words to sample."""
    sources = (
        doc_keys.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    sources = sources.withColumn(
        "weight", F.greatest(source_weight.cast("double"), F.lit(0.0))
    )
    sources = sources.withColumn(
        "cap", F.signum("weight") * F.col("source_size") * float(budget.max_epochs)
    )

    # Water-filling: sources reach their caps in this order. Words per unit weight is the maximum over all capped prefixes.
    saturation_window = Window.orderBy(F.try_divide("cap", "weight"), "origin")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(full_window) * float(
        budget.scale
    ) - F.zeroifnull(F.sum("cap").over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - F.zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    return (
        sources.withColumn(
            "level", F.zeroifnull(F.try_divide(remaining_words, remaining_weight))
        )
        .withColumn(
            "target", F.least("cap", F.col("weight") * F.max("level").over(full_window))
        )
        .withColumn(
            "epochs", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size AS rest",
        )
    )


def _compute_cutoff_keys(doc_keys: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each source's cutoff: the sampling key of the last document whose midpoint is within the budget."""
    n_partitions = int(doc_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    banded = doc_keys.withColumn(
        "band", F.floor(F.log2("key") * BANDS_PER_DOUBLING_AND_PARTITION * n_partitions)
    )
    bands = (
        banded.groupBy("origin", "band")
        .agg(F.sum("size").alias("size"))
        .join(sources.filter("rest > 0"), "origin")
    )
    cutoff_bands = (
        bands.withColumn(
            "rest",
            F.col("rest")
            - _cumulative_size_before(Window.partitionBy("origin").orderBy("band")),
        )
        .filter("rest > 0 AND rest <= size")
        .selectExpr("origin", "band AS last_band", "rest")
    )
    banded = lookup(
        banded,
        stored(cutoff_bands, "last-bands"),
        ["origin"],
        "inner",
        spread_by=duplicate_row_salt_expr("key"),
    )
    cutoff_band_sample = (
        banded.filter("band = last_band")
        .groupBy("origin", "rest", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "before",
            _cumulative_size_before(Window.partitionBy("origin").orderBy("key")),
        )
        .filter("before + size / 2 <= rest")
    )
    sampled = (
        banded.filter("band < last_band")
        .select("origin", "key")
        .union(cutoff_band_sample.select("origin", "key"))
    )
    return sampled.groupBy("origin").agg(F.max("key").alias("last_key"))


def _cumulative_size_before(window: Window) -> Column:
    return F.sum("size").over(window) - F.col("size")
