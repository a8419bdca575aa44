"""Run one of the corpus jobs on a folder of tables."""

from argparse import ArgumentParser

from tripmart.cli import add_job_commands
from tripmart.llm.jobs import JOBS
from tripmart.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser, with a subcommand for each job."""
    parser = ArgumentParser(prog="tripmart.llm", description=__doc__)
    add_job_commands(parser, JOBS)
    return parser


if __name__ == "__main__":
    args = build_parser().parse_args()
    with build_session(f"tripmart {args.name}") as spark:
        args.action(spark, args)
