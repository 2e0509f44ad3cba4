"""Filters and predicates on entry paths, which are relative to the watched directory."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PathFilter = Callable[[Column], Column]
"""Maps a column of entry names to a boolean column that is true for entries to include."""

# Names that Hadoop and Spark skip as marker files or in-progress copies.
HIDDEN_NAME_PATTERN = r"\A[._]|\._COPYING_\z"


def not_hidden(name: Column) -> Column:
    """Exclude dot files, markers such as ``_SUCCESS`` and in-progress copies. This is the standard filter."""
    return ~name.rlike(HIDDEN_NAME_PATTERN)


def not_dot_file(name: Column) -> Column:
    """Exclude only names that start with a dot."""
    return ~name.startswith(".")


def any_name(name: Column) -> Column:
    """Accept every non-null name."""
    return name.isNotNull()


def suffix_filter(*suffixes: str) -> PathFilter:
    """Build a filter that accepts names ending with any of the given suffixes."""

    def has_suffix(name: Column) -> Column:
        condition = F.lit(False)
        for suffix in suffixes:
            condition |= name.endswith(suffix)
        return condition

    return has_suffix


def python_filter(predicate: Callable[[str], bool]) -> PathFilter:
    """Wrap a Python predicate on entry names in an Arrow-optimized UDF."""
    return F.udf(lambda name: bool(predicate(name)), "boolean", useArrow=True)


def is_top_level() -> Column:
    """Check whether ``path`` is a direct child of the watched directory."""
    return F.expr("NOT contains(path, '/')")


def top_level_folder() -> Column:
    """Return the first component of ``path``."""
    return F.expr("substring_index(path, '/', 1)")


def is_folder_file() -> Column:
    """Check whether an entry is a non-hidden file directly inside a top-level directory, and so is read with it."""
    is_direct_child_file = F.expr(r"NOT is_dir AND path RLIKE r'\A[^/]*/[^/]*\z'")
    return is_direct_child_file & not_hidden(F.expr("substring_index(path, '/', -1)"))
