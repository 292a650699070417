"""Tests for publishing the standard reports and running jobs from the CLI."""

import inspect
from pathlib import Path

import pytest
from peerlake.catalog import JOBS
from peerlake.cli import main
from peerlake.plans.publishing import publish_reports
from peerlake.validation.summary import integrity_summary
from tests.row_by_row import load
from tests.support import (
    to_tuples,
)


def list_published_files(target):
    folders = Path(target).glob("[!_]*")
    return {folder.name: sorted(folder.glob("*.parquet")) for folder in folders}


def test_cli_help_includes_each_job_docstring_summary(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert inspect.getdoc(job).splitlines()[0] in capsys.readouterr().out
