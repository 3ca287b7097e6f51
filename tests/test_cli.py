"""Tests for the command-line interface."""

from datetime import date

import pytest

from lapsewatch import cli
from tests.support import rows


def test_options_are_derived_from_job_parameters():
    command = "train_snapshot tables --as-of 2017-08-02 --bounded"
    args = cli.build_parser().parse_args(command.split())
    assert (args.data_dir, args.as_of, args.bounded) == (
        "tables",
        date(2017, 8, 2),
        True,
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
