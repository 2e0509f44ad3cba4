"""Transitive resolution of "replaced by" links within each snapshot."""

from pyspark.sql import DataFrame

from holdover.operators.history import VERSION_KEY
from holdover.operators.joins import lookup
from holdover.storage.workspace import materialize

JOINS_PER_PASS = 3


def resolve_link_chains(
    records: DataFrame, key: str, link: str, value: str
) -> DataFrame:
    """Resolve each key that has a ``link`` to ``final_<key>``, ``n_hops`` and ``final_<value>``.

    ``status`` is ``resolved`` if the chain ends at a record without a link, ``dangling`` if it
    ends at a key missing from the snapshot, and ``cycle`` if it never terminates.

    Uses pointer jumping: each pass extends every unresolved walk with the walk starting at its
    current target, so the number of passes is logarithmic in the length of the longest chain. A
    longer chain always contains a shorter one, so if a pass completes no walks, only cycles remain.
    """
    walks = _init_walks(materialize(records, "link-records"), key, link, value)
    n_unresolved = None
    while True:
        walks = materialize(walks, "link-walks")
        prev_n_unresolved = n_unresolved
        n_unresolved = walks.filter("status IS NULL").count()
        if n_unresolved in (0, prev_n_unresolved):
            break
        walks = walks.filter("status IS NOT NULL").unionByName(
            _extend_unresolved_walks(walks)
        )
    return walks.selectExpr(
        *VERSION_KEY,
        f"origin AS {key}",
        "coalesce(status, 'cycle') AS status",
        f"if(status IS NULL, NULL, target) AS final_{key}",
        "if(status IS NULL, NULL, n_hops) AS n_hops",
        f"if(status IS NULL, NULL, found) AS final_{value}",
    )


def _init_walks(records: DataFrame, key: str, link: str, value: str) -> DataFrame:
    edges = records.filter(f"{link} IS NOT NULL").selectExpr(
        *VERSION_KEY, f"{key} AS origin", f"{link} AS target"
    )
    targets = records.selectExpr(
        *VERSION_KEY,
        f"{key} AS target",
        f"{link} IS NULL AS is_end",
        f"{value} AS found",
    )
    status_sql = "CASE WHEN is_end THEN 'resolved' WHEN is_end IS NULL THEN 'dangling' END AS status"
    first_hops = lookup(edges, targets, [*VERSION_KEY, "target"], spread_by="origin")
    return first_hops.selectExpr(
        *VERSION_KEY, "origin", "target", "1L AS n_hops", status_sql, "found"
    )


def _extend_unresolved_walks(walks: DataFrame) -> DataFrame:
    """Extend unresolved walks by one pass of pointer jumping.

    A walk that completes mid-pass has no outgoing link, so the remaining joins leave it unchanged.
    """
    continuations = walks.selectExpr(
        *VERSION_KEY,
        "origin AS target",
        "struct(target, n_hops, status, found) AS rest",
    )
    extended = walks.filter("status IS NULL")
    target_keys = extended.select("target")
    for _ in range(JOINS_PER_PASS):
        extended = lookup(
            extended,
            continuations,
            [*VERSION_KEY, "target"],
            spread_by="origin",
            census=target_keys,
        ).selectExpr(
            *VERSION_KEY,
            "origin",
            "coalesce(rest.target, target) AS target",
            "n_hops + coalesce(rest.n_hops, 0) AS n_hops",
            "coalesce(rest.status, status) AS status",
            "if(rest IS NULL, found, rest.found) AS found",
        )
    return extended
