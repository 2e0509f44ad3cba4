"""Detect benchmark contamination in a training corpus using only built-in Spark functions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdover.llm.corpus import (
    DOCUMENT_KEY,
    ascii_lower,
    materialize_with_cleanup,
    document_key,
    stored,
    temp_column_name,
    text_or_empty,
)
from holdover.llm.postings import PositionalIndex, extract_words
from holdover.operators.joins import duplicate_row_salt_expr, lookup
from holdover.storage.workspace import work_folder


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct n-gram window of ``window_words`` words as a ``phrase`` id, ``terms`` and ``item_ids``.

    A shorter item produces one window, and an item with no words produces none. Item ids are cast to
    strings; null ids are omitted, but their windows are kept.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        extract_words(ascii_lower(text_or_empty())).alias("words"),
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    )
    windows = items.filter("size(words) > 0").withColumn("first", starts)
    windows = windows.groupBy(
        F.slice("words", F.col("first"), window_words).alias("terms")
    )
    windows = stored(
        windows.agg(F.collect_set("item_id").alias("item_ids")), "distinct-windows"
    )
    # Assign ids after materializing so they are deterministic across task retries.
    return stored(
        windows.withColumn("phrase", F.monotonically_increasing_id()), "windows"
    )


def find_benchmark_matches(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return one row per window match, with the document key, ``start``, ``end``, ``gaps`` and ``item_ids``."""
    windows = build_benchmark_windows(benchmark, window_words)
    matches = materialize_with_cleanup(
        index.spark, lambda: index.search(windows, slop), "matches"
    )
    return lookup(
        matches, windows.drop("terms"), ["phrase"], "inner", spread_by="doc, start"
    ).drop("phrase")


def build_contamination_report(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``near_item_ids`` and ``contaminated`` per indexed row.

    ``n_hit`` counts the words covered by exact matches, counting overlaps once, and ``item_ids`` lists the
    exactly matched items, sorted as strings. ``near_item_ids`` lists items that match only with 1 to ``slop``
    intervening words; they are reported but do not mark a document as contaminated.

    Null and empty texts have no words and are clean, as is every document if the benchmark is empty. Duplicate
    rows and rows with null ids are preserved, duplicate items count once, and other columns are ignored.
    """
    matches = find_benchmark_matches(index, benchmark, window_words, slop)
    preceding_rows = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_exact = F.col("gaps") == 0
    n_newly_covered = F.col("end") - F.greatest(
        "start", F.max(F.when(is_exact, F.col("end"))).over(preceding_rows)
    )
    exact_items, all_items = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(items))))
        for items in (F.when(is_exact, F.col("item_ids")), F.col("item_ids"))
    )
    hits = (
        matches.withColumn(
            "n_new", F.when(is_exact, F.greatest(n_newly_covered, F.lit(0)))
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum("n_new").alias("n_hit"),
            exact_items.alias("item_ids"),
            all_items.alias("all_item_ids"),
        )
    )
    documents = index.documents()
    report = lookup(
        documents,
        stored(hits, "hits"),
        DOCUMENT_KEY,
        spread_by=duplicate_row_salt_expr("variant"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(array_except(all_item_ids, item_ids), array()) AS near_item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match a benchmark window with at most ``slop`` intervening words, keeping all columns."""
    join_keys = [temp_column_name() for _ in DOCUMENT_KEY]

    def find_contaminated_keys() -> DataFrame:
        index = PositionalIndex.build(docs, work_folder(docs.sparkSession, "postings"))
        return (
            index.search(build_benchmark_windows(benchmark, window_words), slop)
            .select(*DOCUMENT_KEY)
            .distinct()
        )

    contaminated = materialize_with_cleanup(
        docs.sparkSession, find_contaminated_keys, "leaks"
    ).toDF(*join_keys)
    keyed = docs.withColumns(dict(zip(join_keys, document_key(), strict=True)))
    return lookup(
        keyed,
        contaminated,
        join_keys,
        "left_anti",
        spread_by=duplicate_row_salt_expr(join_keys[1]),
        census=keyed.select(join_keys[0]),
    ).drop(*join_keys)
