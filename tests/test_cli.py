import pytest

from slipcast import cli


def test_job_accepts_options_and_writes_result(spark, small_folder, tmp_path):
    cli.main(
        [
            "top_overruns",
            small_folder,
            "--k",
            "1",
            "--result",
            f"{tmp_path}/worst",
            "--format",
            "csv",
        ]
    )
    assert {
        row.overrun_rank
        for row in spark.read.csv(f"{tmp_path}/worst", header=True).collect()
    } == {"1"}


def test_prints_result_without_output_path(spark, example_folder, capsys):
    cli.main(["class_counts", example_folder])
    assert "|label|n_rows|" in capsys.readouterr().out


def test_exits_when_required_option_is_missing(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_table_dump", "tables"])
    assert "--dump" in capsys.readouterr().err
