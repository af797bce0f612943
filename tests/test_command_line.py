"""Tests for listing and running jobs from the command line."""

import pytest

from knotwork.__main__ import main
from knotwork.jobs.catalog import all_jobs
from tests.support import read_records


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_jobs())


def test_run_accepts_parameters_and_saves_result(spark, small_folder, tmp_path):
    criteria = 'criteria={"id": "1001"}'
    output_path = str(tmp_path / "found.parquet")
    main(
        ["run", "search_exact", small_folder, "--set", criteria, "--save", output_path]
    )
    assert {node["id"] for node in read_records(tmp_path, "found")} == {1001}


@pytest.mark.parametrize(
    ("arguments", "message"),
    [(["nothing", "data"], "no job")],
)
def test_invalid_arguments_are_reported_before_job_runs(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
    assert message in capsys.readouterr().err
