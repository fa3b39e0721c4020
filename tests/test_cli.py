import inspect
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_rows
from wakeline import cli
from wakeline.plans.features import lagged_state
from wakeline.registry import all_jobs


def test_runs_job_with_options_and_writes_result(spark, odd_dir, tmp_path):
    cli.main(
        ["lagged_state", odd_dir, "--shift", "2", "--result", f"{tmp_path}/result"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        collect_rows(lagged_state(spark, odd_dir, shift=2)),
    )


def test_every_job_is_listed_in_help_and_has_docstring(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and inspect.getdoc(job) for name, job in all_jobs().items()
    )


def test_job_catalog_is_up_to_date():
    catalog = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name, job in all_jobs().items():
        assert f"| `{name}` | {inspect.getdoc(job).splitlines()[0]} |" in catalog
