"""Longest-prefix matching of facts against a versioned rule set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.frames import pinned
from holdover.operators.enrichment import answer_each_once
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup
from holdover.storage.workspace import materialize

# Replaces a null qty or min_qty. It is smaller than any 32-bit value.
NULL_QUANTITY_SENTINEL = -(1 << 32)
MAX_BANDS_PER_STEM = 64
# A prefix's bands are replicated to every stem under it, so this limit is lower.
MAX_BANDS_PER_PREFIX = 8


def match_most_specific_rule(
    history: History,
    facts: DataFrame,
    rules: DataFrame,
    *,
    fact_id: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Replace each fact's ``route`` with the ``prefix`` and ``decision`` of the longest matching rule.

    A rule in the fact's version matches if its ``prefix`` equals the route or its leading segments,
    and ``qty`` is at least its ``min_qty``, if set. Ties are broken by the highest
    (entry_id, line_no). Identical facts are deduplicated. See :func:`lookup` for ``census``.

    Routes are truncated to a *stem*: the fewest segments that keep the number of rules under each
    stem small. Candidate rules (the stem's ancestors and descendants) are collected once per stem
    with equi-joins on its prefixes, and each fact is matched against those candidates. Very long
    routes therefore cost no more than short ones.
    """
    bands = materialize(
        _build_quantity_bands(
            rules.filter("prefix IS NOT NULL AND decision IS NOT NULL")
        ),
        "rule-bands",
    )
    depth_stats = pinned(_compute_rule_depths(bands), "rule-depths")
    stem_depth, by_quantity = _choose_stem_strategy(depth_stats)
    lookup_columns = ["stem", "quantity"] if by_quantity else ["stem"]
    keyed_bands = bands.selectExpr(
        *VERSION_KEY,
        f"{_path_prefix_sql('prefix', stem_depth)} AS piece",
        "struct(prefix, decision, from_qty, to_qty) AS band",
    )

    def collect_candidates(lookup_keys: DataFrame) -> DataFrame:
        probes = (
            history.join_per_version(lookup_keys, depth_stats)
            .withColumn("min_depth", F.expr(f"least(min_depth, {stem_depth})"))
            .withColumn("max_depth", F.expr(f"least(max_depth, {_n_steps('stem')})"))
            .filter("min_depth <= max_depth")
            .selectExpr(
                *lookup_keys.columns, "explode(sequence(min_depth, max_depth)) AS depth"
            )
            .withColumn("piece", F.expr(_path_prefix_sql("stem", "depth")))
        )
        in_band = _in_band_sql("quantity") if by_quantity else None
        matches = lookup(
            probes,
            keyed_bands,
            [*VERSION_KEY, "piece"],
            "inner",
            spread_by=", ".join(lookup_columns),
            condition=in_band,
        )
        return matches.groupBy(*lookup_keys.columns).agg(
            F.expr("collect_list(band) AS candidates")
        )

    output_columns = facts.drop("route", "quantity").columns
    quantity_sql = f"coalesce(qty, {NULL_QUANTITY_SENTINEL})"
    facts = _split_route(
        facts.withColumn("quantity", F.expr(quantity_sql)) if by_quantity else facts,
        stem_depth,
    )
    if census is not None and "route" in census.columns:
        census = _split_route(census, stem_depth).drop("after_stem")
    with_candidates = answer_each_once(
        facts,
        [*VERSION_KEY, *lookup_columns],
        collect_candidates,
        fact_id=fact_id,
        census=census,
    )
    match_condition = f"{_in_band_sql(quantity_sql)} AND startswith(stem || after_stem || '/', band.prefix || '/')"
    # Among prefixes of the same route, the lexicographic maximum is the longest.
    with_best_match = with_candidates.withColumn(
        "winner", F.expr(f"array_max(filter(candidates, band -> {match_condition}))")
    )
    return with_best_match.select(*output_columns, "winner.prefix", "winner.decision")


def _compute_rule_depths(bands: DataFrame) -> DataFrame:
    """Compute rule depth and density statistics per version, plus an overall row with a null version.

    ``crowded_depth`` is the greatest depth at which a stem would exceed ``MAX_BANDS_PER_STEM``, or 0.
    """
    exploded = bands.selectExpr(
        *VERSION_KEY, "prefix", f"explode(sequence(1, {_n_steps('prefix')})) AS depth"
    )
    band_counts = exploded.groupBy(
        *VERSION_KEY, "depth", F.expr(_path_prefix_sql("prefix", "depth"))
    ).agg(
        F.expr("count(*) AS n_under"),
        F.expr(f"count_if(depth = {_n_steps('prefix')}) AS n_own"),
    )
    return band_counts.groupingSets([VERSION_KEY, []], *VERSION_KEY).agg(
        F.expr("min(if(n_own > 0, depth, NULL)) AS min_depth"),
        F.expr("max(depth) AS max_depth"),
        F.expr(f"max(if(n_under > {MAX_BANDS_PER_STEM}, depth, 0)) AS crowded_depth"),
        F.expr("max(n_own) AS most_bands_per_prefix"),
    )


def _choose_stem_strategy(depth_stats: DataFrame) -> tuple[int, bool]:
    """Return the stem depth and whether to collect candidates separately for each quantity.

    Candidates are collected per quantity if any prefix exceeds ``MAX_BANDS_PER_PREFIX``. Stems are
    then as long as the longest prefix, which leaves one candidate per depth.
    """
    overall = depth_stats.filter("version IS NULL AND min_depth IS NOT NULL").first()
    if overall is None:
        return 1, False
    if overall.most_bands_per_prefix > MAX_BANDS_PER_PREFIX:
        return overall.max_depth, True
    return max(overall.min_depth, overall.crowded_depth + 1), False


def _split_route(df: DataFrame, depth: int) -> DataFrame:
    """Split ``route`` into ``stem`` and ``after_stem``, using byte offsets as it may not be valid UTF-8."""
    after_stem = F.expr("string(substring(binary(route), octet_length(stem) + 1))")
    return (
        df.withColumn("stem", F.expr(_path_prefix_sql("route", depth)))
        .withColumn("after_stem", after_stem)
        .drop("route")
    )


def _path_prefix_sql(path: str, depth: int | str) -> str:
    return f"substring_index({path}, '/', {depth})"


def _in_band_sql(quantity: str) -> str:
    return f"{quantity} >= band.from_qty AND ({quantity} >= band.to_qty) IS NOT TRUE"


def _n_steps(path: str) -> str:
    return f"(octet_length({path}) - octet_length(replace({path}, '/', '')) + 1)"


def _build_quantity_bands(rules: DataFrame) -> DataFrame:
    """Collapse each prefix's rules into disjoint quantity ranges (bands), each with one decision.

    Duplicate and overridden rules are dropped, so a prefix has one band per change of decision
    and at most one of its bands matches a fact.
    """
    window_sql = "OVER (PARTITION BY feed_id, version, prefix ORDER BY from_qty)"
    latest_rules = rules.groupBy(
        "prefix",
        *VERSION_KEY,
        F.expr(f"coalesce(min_qty, {NULL_QUANTITY_SENTINEL}) AS from_qty"),
    ).agg(F.expr("max(struct(entry_id, line_no, decision)) AS rule"))
    return (
        latest_rules.withColumn(
            "decision", F.expr(f"(max(rule) {window_sql}).decision")
        )
        .withColumn(
            "differs", F.expr(f"decision IS DISTINCT FROM lag(decision) {window_sql}")
        )
        .filter("differs")
        .selectExpr(
            *VERSION_KEY,
            "prefix",
            "decision",
            "from_qty",
            f"lead(from_qty) {window_sql} AS to_qty",
        )
    )
