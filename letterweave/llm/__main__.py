"""``python -m letterweave.llm JOB DATA [--output OUT]`` runs a corpus job on a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from letterweave.llm.jobs import JOBS
from letterweave.session import build_session
from letterweave.sources.scratch import temporary_tables
from letterweave.sources.tables import save_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="letterweave.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "data", help="folder of <table>.parquet files or folders"
        )
        subparser.add_argument("--output", help="folder to save the result in")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with temporary_tables():
        save_table(args.job(build_session(), args.data), args.output).show()


if __name__ == "__main__":
    main()
