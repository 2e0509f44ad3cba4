"""Point-in-time joins between facts and keyed snapshots.

Facts carry ``feed_id`` and ``version`` from :meth:`History.in_force` or
:meth:`History.served_at`, which turns a temporal join into a plain equi-join.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup
from holdover.storage.workspace import materialize

VERSIONS_PER_STRETCH = 16


def enrich(
    facts: DataFrame,
    keyed_snapshots: DataFrame,
    key: str,
    *,
    fact_id: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left-join snapshot values to facts by version and key, and add a ``matched`` flag.

    ``keyed_snapshots`` has one row per version and key. See :func:`lookup` for ``census``.
    """
    flagged = keyed_snapshots.withColumn("matched", F.lit(True))
    joined = lookup(
        facts, flagged, [*VERSION_KEY, key], spread_by=fact_id, census=census
    )
    return joined.withColumn("matched", F.expr("matched IS NOT NULL"))


def answer_each_once(
    facts: DataFrame,
    question: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    *,
    fact_id: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run an expensive lookup once per distinct key in the ``question`` columns, and join the results back.

    ``resolve`` adds result columns to the keys that it can resolve. Keys containing a null get no result.
    Identical facts are deduplicated.
    """
    distinct_keys = materialize(
        facts.select(*question).dropna().distinct(), "questions"
    )
    census = facts.select(*question) if census is None else census
    return lookup(
        facts,
        resolve(distinct_keys),
        question,
        spread_by=fact_id,
        census=census,
        growth=2,
        distinct=True,
    )


def lookup_nearest_records(
    history: History,
    facts: DataFrame,
    keyed_snapshots: DataFrame,
    key: str,
    *,
    fact_id: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the nearest records for each fact's key on either side of the fact's version.

    ``last_held`` is from the latest version at or before it, ``next_held`` from the earliest one
    after it. Each is a struct of ``version`` and the values, or null. A key's records split the
    feed's versions into spans, which are assigned to fixed-size version bins for the range join, so
    each fact is compared with a bounded number of spans regardless of the history's length.
    """
    spans = _build_version_spans(history, keyed_snapshots, key)
    bin_size = VERSIONS_PER_STRETCH
    joined = lookup(
        history.with_version(
            facts,
            "ordinal",
            "next_version AS version_after",
            f"ordinal div {bin_size} AS stretch",
        ),
        spans.withColumn(
            "stretch",
            F.expr(
                f"explode(sequence(span_from div {bin_size}, span_to div {bin_size}))"
            ),
        ),
        ["feed_id", key, "stretch"],
        spread_by=fact_id,
        condition="ordinal BETWEEN span_from AND span_to",
        census=census,
        growth=2
        + max((feed.last_tick for feed in history.settings), default=0) // bin_size,
    )
    # Before the end of a run, the fact's version and the next one have the same values as the run's last record.
    run_end = F.col("last_held")
    in_run = F.expr("version < last_held.version")
    previous_record = F.when(
        in_run, run_end.withField("version", F.col("version"))
    ).otherwise(run_end)
    next_record = F.when(
        in_run, run_end.withField("version", F.col("version_after"))
    ).otherwise(F.col("next_held"))
    return joined.select(
        *facts.columns,
        previous_record.alias("last_held"),
        next_record.alias("next_held"),
    )


def find_unused_keys(
    history: History, facts: DataFrame, snapshots: DataFrame, key: str
) -> DataFrame:
    """Return published keys that no fact referenced while a version containing them was active.

    Both inputs are unioned into one aggregation, which avoids joining on hot fact keys or
    duplicate records.
    """
    published_keys = snapshots.selectExpr(
        *VERSION_KEY, key, "true AS held", "false AS asked"
    )
    referenced_keys = facts.selectExpr(
        *VERSION_KEY, key, "false AS held", "true AS asked"
    )
    usage = (
        published_keys.unionByName(referenced_keys)
        .filter(f"{key} IS NOT NULL")
        .groupBy(*VERSION_KEY, key)
        .agg(F.expr("any(held) AS held"), F.expr("any(asked) AS asked"))
        .filter("held")
    )
    usage_by_key = (
        history.with_version(usage, "until_tick", "next_version")
        .groupBy("feed_id", key)
        .agg(
            F.expr("count(*) AS n_versions"),
            F.expr("sum(until_tick - version + 1) AS n_ticks"),
            F.expr("any(next_version IS NULL) AS still_listed"),
            F.expr("any(asked) AS used"),
        )
    )
    return usage_by_key.filter("NOT used").drop("used")


def enrich_from_versions(
    facts: DataFrame,
    snapshots_by_prefix: Mapping[str, DataFrame],
    key: str,
    *,
    fact_id: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join each fact to several versions so that their values can be compared.

    Each keyed table is joined on the fact's key and ``<prefix>_version``, adding ``<prefix>_<value>`` columns.
    """
    for prefix, snapshots in snapshots_by_prefix.items():
        renamed = snapshots.withColumnsRenamed(
            {
                name: f"{prefix}_{name}"
                for name in snapshots.drop("feed_id", key).columns
            }
        )
        facts = lookup(
            facts,
            renamed,
            ["feed_id", f"{prefix}_version", key],
            spread_by=fact_id,
            census=census,
        )
    return facts


def _build_version_spans(
    history: History, keyed_snapshots: DataFrame, key: str
) -> DataFrame:
    """Build a span of version ordinals for each run of a key's unchanged values, plus one before its first record.

    A span extends until the next run. ``last_held`` is the last record of its run, and ``next_held``
    is the first record of the next run.
    """
    fields = [name for name in keyed_snapshots.columns if name not in ("feed_id", key)]
    key_window = f"OVER (PARTITION BY {key}, feed_id ORDER BY version)"

    # Apply the window per field, because a struct would be built before the sort, once per window function.
    def build_record_expr(window_func: str) -> str:
        return f"struct({', '.join(f'{window_func}({name}) {key_window} AS {name}' for name in fields)})"

    windowed = history.with_version(
        keyed_snapshots, "ordinal", "n_versions"
    ).selectExpr(
        "*",
        f"if(lead(version) {key_window} IS NULL, NULL, {build_record_expr('lead')}) AS following",
        f"coalesce(lead(ordinal) {key_window} - 1, n_versions) AS held_until",
        f"first(ordinal) {key_window} AS first_ordinal",
        f"{build_record_expr('first')} AS first_record",
    )
    equality_checks = [
        f"following.{name} <=> {name}" for name in fields if name != "version"
    ]
    next_is_unchanged = " AND ".join(
        ["following IS NOT NULL", "held_until = ordinal", *equality_checks]
    )
    runs = windowed.filter(f"NOT ({next_is_unchanged})").selectExpr(
        "*",
        f"struct({', '.join(fields)}) AS record",
        f"coalesce(lag(held_until) {key_window} + 1, first_ordinal) AS held_from",
    )
    return runs.selectExpr(
        "feed_id",
        key,
        """stack(2, held_from, held_until, record, following,
                    1, if(held_from = first_ordinal, held_from - 1, 0), NULL, first_record)
           AS (span_from, span_to, last_held, next_held)""",
    ).filter("span_from <= span_to")
