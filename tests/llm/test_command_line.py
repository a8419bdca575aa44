"""Tests for the corpus job CLI, using the shared Spark session."""

import numpy as np

from tripmart.llm.__main__ import build_parser
from tripmart.llm.jobs import JOBS


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_job_accepts_parameters_as_cli_options(spark, small_dir, tmp_path):
    argv = ["token_corpus", small_dir, "--out-dir", str(tmp_path), "--end-id", "50256"]
    args = build_parser().parse_args(argv)
    args.action(spark, args)
    assert np.fromfile(tmp_path / "tokens" / "shard-000000.tokens", "<u2")[-1] == 50256
