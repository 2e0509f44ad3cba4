"""Test the corpus helpers shared by the operators."""

import pickletools
from pathlib import Path

from holdover.frames import create_local_df
from holdover.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    clean_binary_labels,
    materialize_with_cleanup,
    broadcast_model,
    stored,
)
from holdover.llm.mixing import MixBudget
from tests.support.frames import assert_rows_equal


def test_broadcast_model_does_not_require_package_on_executors(spark):
    broadcast = broadcast_model(spark, MixBudget(scale=2))
    assert broadcast.value.scale == 2
    opcode_args = [
        argument
        for _, argument, _ in pickletools.genops(Path(broadcast._path).read_bytes())
    ]
    assert MixBudget.__module__ not in opcode_args


def test_materialize_keeps_result_deletes_intermediate_tables_and_restores_config(
    spark,
):
    intermediate_files = []

    def compute():
        intermediate_df = stored(spark.range(3), "step")
        intermediate_files.extend(
            Path(file.removeprefix("file:")) for file in intermediate_df.inputFiles()
        )
        return intermediate_df.selectExpr("sum(id) AS total")

    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert_rows_equal(materialize_with_cleanup(spark, compute, "total"), [(3,)])
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf


def test_clean_binary_labels_drops_invalid_and_conflicting_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    assert_rows_equal(
        clean_binary_labels(
            create_local_df(spark, rows, "doc_id long, good int"), "good"
        ),
        [(1, 1), (2, 0)],
    )
