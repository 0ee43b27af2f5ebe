"""The command-line entry point lists the jobs and checks its arguments."""

import pytest

from salarium import jobs
from salarium.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "salary_summary" in listed and "daily_refresh" in listed
    assert all(callable(getattr(jobs, name)) for name in listed)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
