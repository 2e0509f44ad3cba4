"""Per-version Bloom filters, stored as rows so they never have to fit in a single process.

All bits for a key fall in one 64-bit word, so a membership test is one equi-join and one bitmask
check. At two bytes per key, the false positive rate is about 1 in 250.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdover.operators.history import VERSION_KEY, History
from holdover.operators.joins import lookup
from holdover.operators.keyed import get_latest_per_key

WORDS_PER_BLOCK = 64
KEYS_PER_BLOCK = 256
BITS_PER_KEY = 6


def build_bloom_filters(history: History, snapshots: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter for each version that has keys, as rows of ``n_blocks``, ``block`` and ``words``."""
    keys = get_latest_per_key(snapshots, key)
    filter_sizes = keys.groupBy(*VERSION_KEY).agg(
        F.expr(f"(count(*) - 1) div {KEYS_PER_BLOCK} + 1 AS n_blocks")
    )
    words = (
        _with_bloom_bits(history.join_per_version(keys, filter_sizes), key)
        .withColumn("block", F.expr(f"word div {WORDS_PER_BLOCK}"))
        .repartition(*VERSION_KEY, "block")
        .groupBy(*VERSION_KEY, "block", "n_blocks", "word")
        .agg(F.expr("bit_or(mask) AS bits"))
    )
    blocks = words.groupBy(*VERSION_KEY, "block", "n_blocks").agg(
        F.expr(
            f"map_from_entries(collect_list(struct(int(word % {WORDS_PER_BLOCK}), bits))) AS used"
        )
    )
    return blocks.selectExpr(
        *VERSION_KEY,
        "n_blocks",
        "block",
        f"transform(sequence(0, {WORDS_PER_BLOCK - 1}), slot -> coalesce(used[slot], 0L)) AS words",
    )


def probe_bloom_filters(
    history: History, facts: DataFrame, filters: DataFrame, key: str, *, fact_id: str
) -> DataFrame:
    """Add ``maybe_present``, which is false only if the key is definitely absent from the fact's version.

    Duplicate facts are removed.
    """
    filter_sizes = filters.select(*VERSION_KEY, "n_blocks").distinct()
    words = filters.selectExpr(
        *VERSION_KEY, "block", "posexplode(words) AS (slot, bits)"
    ).selectExpr(*VERSION_KEY, f"block * {WORDS_PER_BLOCK} + slot AS word", "bits")
    probes = history.join_per_version(facts, filter_sizes, "left")
    join_keys = [*VERSION_KEY, "word"]
    probe_keys = _with_bloom_bits(probes, key).select(*join_keys)
    return lookup(
        _with_bloom_bits(probes.distinct(), key),
        words,
        join_keys,
        spread_by=fact_id,
        census=probe_keys,
    ).selectExpr(
        *facts.columns,
        f"{key} IS NOT NULL AND ((bits & mask) = mask) IS TRUE AS maybe_present",
    )


def _with_bloom_bits(df: DataFrame, key: str) -> DataFrame:
    """Add each key's ``word`` index and its bit ``mask`` within that word."""
    bit_exprs = (
        f"(1L << int((xxhash64(2, {key}) >> {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return df.withColumns(
        {
            "word": F.expr(f"pmod(xxhash64(1, {key}), n_blocks * {WORDS_PER_BLOCK})"),
            "mask": F.expr(" | ".join(bit_exprs)),
        }
    )
