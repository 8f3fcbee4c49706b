"""Tests for the corpus job CLI."""

import pytest

from tierline.llm import jobs
from tierline.llm.cli import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit) as exit_info:
        main(["--help"])
    help_text = capsys.readouterr().out
    assert exit_info.value.code == 0 and all(job.__name__ in help_text for job in JOBS)


def test_writes_output_and_rejects_existing_path(spark, small_book, tmp_path):
    argv = ["chat_examples", "--data", small_book, "--output", str(tmp_path / "out")]
    main(argv)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(argv)
    conversations = jobs.read_table(spark, small_book, "conversations").select(
        "conv_id"
    )
    assert spark.read.parquet(argv[-1]).count() == conversations.distinct().count()
