"""Run a corpus job on a folder of Parquet tables."""

import argparse
from collections.abc import Sequence

from crashlens.llm.jobs import JOBS
from crashlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__)
        command.add_argument(
            "data_dir", help="folder with documents.parquet and the other tables"
        )
        command.add_argument("--output", help="new folder for the result as Parquet")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
