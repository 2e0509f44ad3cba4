"""Reports on price list contents and changes between versions."""

from pyspark.sql import DataFrame, SparkSession

from holdover.operators import changes
from holdover.operators.keyed import find_duplicate_keys
from holdover.operators.replacements import resolve_link_chains
from holdover.plans.prices import PriceFeeds
from holdover.storage.table import StoredTable, every_part
from holdover.storage.workspace import work_folder

TRACKED_COLUMNS = ("price", "category")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full price lists into a change data capture (CDC) feed of inserts, updates and deletes."""
    prices = PriceFeeds(spark, data_dir)
    return changes.build_change_feed(
        prices.history, prices.by_sku(*TRACKED_COLUMNS), "sku", TRACKED_COLUMNS
    )


def snapshot_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return an SCD Type 2 table with one validity interval per SKU and run of unchanged values."""
    prices = PriceFeeds(spark, data_dir)
    table = StoredTable(spark, output or work_folder(spark, "price-history"))
    table.commit(
        changes.build_validity_intervals(
            prices.history, prices.by_sku(*TRACKED_COLUMNS), "sku", TRACKED_COLUMNS
        ),
        drop=every_part,
    )
    return table.read()


def unchanged_republications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect versions that duplicate the previous price list or roll back to an older one."""
    prices = PriceFeeds(spark, data_dir)
    content_columns = prices.records.drop("entry_id", "line_no").columns
    return changes.detect_republications(
        prices.history, prices.snapshots, content_columns
    )


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate SKUs within a version, which would cause join fan-out or conflicting matches."""
    return find_duplicate_keys(PriceFeeds(spark, data_dir).snapshots, "sku", "price")


def out_of_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each publication lagged behind earlier ones, and how many SKUs regressed."""
    prices = PriceFeeds(spark, data_dir)
    return changes.detect_regressions(
        prices.history, prices.snapshots, "sku", "changed_at"
    )


def resolve_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired SKU to the end of its replacement chain, so lookups take a single hop."""
    return resolve_link_chains(
        PriceFeeds(spark, data_dir).by_sku("replaced_by", "price"),
        "sku",
        "replaced_by",
        "price",
    )
