"""The command-line runner lists every job and runs one to CSV."""

import os

import pytest

from hitlens.__main__ import jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs()) >= 70
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_writes_the_result_as_csv(spark, tiny, scratch, capsys):
    assert main(["run", "top_ips", tiny, "--out", scratch]) == 0
    target = os.path.join(scratch, "top_ips")
    assert any(name.endswith(".csv") for name in os.listdir(target))
    back = spark.read.option("header", "true").csv(target)
    assert back.columns == ["ip", "requests"] and 0 < back.count() <= 10


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "/nowhere"])


def test_run_does_not_write_a_job_folder_twice(spark, tiny, scratch):
    assert main(["run", "missing_node_rows", tiny, "--out", scratch]) == 0
    assert os.listdir(scratch) == ["missing_node_rows"]


def test_job_parameters_take_the_types_of_their_defaults():
    from hitlens.__main__ import job_parameters
    from hitlens.plans import traffic

    assert job_parameters(traffic.hour_summary, ["day=2025-03-05", "hour=7"]) == {"day": "2025-03-05", "hour": 7}
    with pytest.raises(ValueError):
        job_parameters(traffic.hour_summary, ["minute=7"])
