import time

import pytest

from holdover.cli import main
from tests.support.frames import assert_rows_equal


def test_watch_ingests_published_table(spark, tmp_path, capsys):
    source, landing, output = (
        str(tmp_path / name) for name in ("source", "landing", "output")
    )
    spark.range(3).write.parquet(source)
    main(["publish", source, landing, "first"])
    main(["list", landing])
    assert "\nfirst\tTrue\t" in capsys.readouterr().out
    path_args = ["--directory", landing, "--checkpoint", str(tmp_path / "checkpoint")]
    timing_args = [
        "--interval",
        "1s",
        "--remember",
        "1h",
        "--new-files-only",
        "false",
        "--once",
    ]
    for pause_s in (1, 0):
        main(
            [
                "watch",
                output,
                *path_args,
                *timing_args,
                "--format",
                "parquet",
                "--schema",
                "id long",
            ]
        )
        time.sleep(pause_s)
    assert_rows_equal(spark.read.parquet(output), [(0, 1), (1, 1), (2, 1)])


def test_job_resumes_from_saved_state(spark, sample_dir, tmp_path):
    state_dir, first_output, second_output = (
        str(tmp_path / name) for name in ("state", "first", "second")
    )
    for output in (first_output, second_output):
        main(
            [
                "run",
                "stream_enrich_to_table",
                sample_dir,
                "--state",
                state_dir,
                "--save",
                output,
            ]
        )
    assert (
        spark.read.parquet(first_output).count()
        == spark.read.parquet(second_output).count()
        > 0
    )


def test_plans_command_prints_descriptions(capsys):
    main(["plans"])
    assert "carry_forward: The size and total" in capsys.readouterr().out


def test_stateless_report_rejects_state_option(sample_dir):
    with pytest.raises(SystemExit, match="keeps no state"):
        main(["run", "carry_forward", sample_dir, "--state", "anywhere"])
