"""Test the command-line interface for the corpus jobs."""

import pytest
from tillbook.llm.__main__ import main


def test_help_describes_the_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
