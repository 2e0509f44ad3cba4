"""Range join that finds the narrowest of many overlapping integer ranges containing a point.

Joining on ``BETWEEN`` alone compares every point with every range. Instead, ranges are indexed by
block, where block ``b`` at shift ``s`` contains the integers ``x`` with ``x >> s = b``, and each
point probes one block per shift in use:

* A range's endpoints are assigned to cells a few times as wide as the version's typical range.
* The interior cells are covered by progressively larger blocks, so a very wide range needs few
  rows. A fully covered block keeps only its best range.
* In cells with too many endpoints, the ranges are decomposed into smaller blocks in the same way.

This bounds the number of comparisons per point, regardless of how ranges nest, repeat or overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.enrichment import answer_each_once
from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup
from holdover.storage.workspace import materialize

BLOCK_KEY = [*VERSION_KEY, "shift", "block"]
MAX_ENDPOINTS_PER_CELL = 64
LEVEL_BITS = 6
SIBLING_MASK = (1 << LEVEL_BITS) - 1


def lookup_narrowest_range(
    history: History,
    facts: DataFrame,
    ranges: DataFrame,
    point_col: str,
    bounds: tuple[str, str],
    value_cols: Sequence[str],
    *,
    fact_id: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the bounds and values of the narrowest range containing ``point_col`` in each fact's version.

    Bounds are inclusive; ranges with null or inverted bounds never match. Ties go to the greatest
    (entry_id, line_no). Duplicate facts are removed. See :func:`lookup` for ``census``.
    """
    blocks = materialize(
        index_ranges_by_block(history, ranges, bounds, value_cols), "range-blocks"
    )
    shifts = blocks.groupBy(*VERSION_KEY).agg(
        F.expr("sort_array(collect_set(shift)) AS shifts")
    )
    in_range = f"{point_col} BETWEEN candidate.record.{bounds[0]} AND candidate.record.{bounds[1]}"

    def match_ranges(points: DataFrame) -> DataFrame:
        probes = history.join_per_version(points, shifts).selectExpr(
            *points.columns, "explode(shifts) AS shift"
        )
        probes = probes.withColumn("block", F.expr(f"{point_col} >> shift"))
        matches = lookup(
            probes, blocks, BLOCK_KEY, "inner", spread_by=point_col, condition=in_range
        )
        return _select_best_candidate(matches, points.columns).select(
            *points.columns, "candidate.record.*"
        )

    return answer_each_once(
        facts, [*VERSION_KEY, point_col], match_ranges, fact_id=fact_id, census=census
    )


def index_ranges_by_block(
    history: History,
    ranges: DataFrame,
    bounds: tuple[str, str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Build an index with one row per block and ``candidate`` range. The best candidate sorts first."""
    lower_col, upper_col = bounds
    valid_ranges = ranges.filter(f"{lower_col} <= {upper_col}").select(
        *VERSION_KEY, "entry_id", "line_no", *bounds, *value_cols
    )
    candidates = materialize(valid_ranges, "ranges").selectExpr(
        *VERSION_KEY,
        f"{lower_col} AS first",
        f"{upper_col} AS last",
        f"""struct(cast({upper_col} AS decimal(20, 0)) - {lower_col} AS width, ~entry_id AS later_file,
                   ~line_no AS later_line, struct({", ".join([*bounds, *value_cols])}) AS record) AS candidate""",
    )
    avg_width_bits = "sum(ceil(log2(double(last) - double(first) + 1))) div count(*)"
    cell_sizes = candidates.groupBy(*VERSION_KEY).agg(
        F.expr(f"int(least({avg_width_bits} + 2, 62)) AS shift")
    )
    candidates = history.join_per_version(candidates, cell_sizes).selectExpr(
        "*", "first >> shift AS first_cell", "last >> shift AS last_cell"
    )

    endpoints = candidates.withColumn(
        "block", F.expr("explode(array_distinct(array(first_cell, last_cell)))")
    )
    dense_cells = (
        endpoints.groupBy(*BLOCK_KEY)
        .count()
        .filter(f"count > {MAX_ENDPOINTS_PER_CELL}")
    )
    endpoints = lookup(endpoints, dense_cells, BLOCK_KEY, spread_by="candidate")
    dense_spans = endpoints.filter("count IS NOT NULL").selectExpr(
        *VERSION_KEY,
        "candidate",
        "0 AS unit_shift",
        "greatest(first, block << shift) AS first_unit",
        "least(last, (block << shift) | ((1L << shift) - 1)) AS last_unit",
    )
    interior_spans = candidates.selectExpr(
        *VERSION_KEY,
        "candidate",
        "shift AS unit_shift",
        "first_cell + 1 AS first_unit",
        "last_cell - 1 AS last_unit",
    )
    covered_blocks = _decompose_into_blocks(
        dense_spans.unionByName(interior_spans.filter("first_unit <= last_unit"))
    )
    return covered_blocks.unionByName(
        endpoints.filter("count IS NULL").select(*BLOCK_KEY, "candidate")
    )


def _decompose_into_blocks(spans: DataFrame) -> DataFrame:
    """Decompose spans of whole units exactly into aligned blocks, keeping the best candidate per block."""
    distinct_spans = _select_best_candidate(
        spans, [*VERSION_KEY, "unit_shift", "first_unit", "last_unit"]
    )
    # At each level, blocks ``low`` through ``high`` are fully contained in the span.
    levels = distinct_spans.selectExpr(
        "*", f"explode(sequence(0, 63, {LEVEL_BITS})) AS bits"
    ).selectExpr(
        *VERSION_KEY,
        "candidate",
        "unit_shift + bits AS shift",
        "(1L << bits) - 1 AS within",
        "(first_unit >> bits) + if((first_unit & within) = 0, 0, 1) AS low",
        "(last_unit >> bits) - if((last_unit & within) = within, 0, 1) AS high",
    )
    # A complete set of siblings is covered by its parent block, so only blocks near the endpoints remain.
    edge_blocks_sql = f"""if((low | {SIBLING_MASK}) >= high, sequence(low, high),
                       sequence(low, low | {SIBLING_MASK}) || sequence(high & ~{SIBLING_MASK}, high))"""
    blocks = levels.filter("low <= high").selectExpr(
        "*", f"explode({edge_blocks_sql}) AS block"
    )
    return _select_best_candidate(
        blocks.filter(
            f"(block & ~{SIBLING_MASK}) < low OR (block | {SIBLING_MASK}) > high"
        ),
        BLOCK_KEY,
    )


def _select_best_candidate(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.expr("min(candidate) AS candidate"))
