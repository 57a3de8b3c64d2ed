"""The command line: run the study on CSV files, or any job on a folder of stored tables."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from crashlens.catalog import JOBS, get_job_description
from crashlens.design import STANDARD, StudyDesign
from crashlens.reporting import format_table
from crashlens.session import build_session
from crashlens.study import run_study


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    list_parser = subparsers.add_parser("jobs", help="list the jobs")
    list_parser.set_defaults(handler=_list_jobs)

    study_parser = subparsers.add_parser(
        "study", help="run the whole study on three CSV inputs"
    )
    for table_name in ("accidents", "vehicles", "casualties"):
        study_parser.add_argument(
            table_name, help=f"CSV file, folder or glob of {table_name}"
        )
    study_parser.add_argument(
        "--output", help="new folder for the findings, one Parquet table each"
    )
    study_parser.add_argument(
        "--features", nargs="+", default=STANDARD.features, metavar="COLUMN"
    )
    study_parser.add_argument(
        "--nonfatal-fraction", type=float, default=STANDARD.nonfatal_fraction
    )
    study_parser.add_argument("--train-share", type=float, default=STANDARD.train_share)
    study_parser.add_argument(
        "--lenient", action="store_true", help="read malformed values as null"
    )
    study_parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quotes"
    )
    study_parser.set_defaults(handler=_run_study)

    run_parser = subparsers.add_parser(
        "run", help="run one job on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list of jobs"
    )
    run_parser.add_argument(
        "data_dir", help="folder with accidents.parquet and the other tables"
    )
    run_parser.add_argument("--output", help="new folder for the result as Parquet")
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no --output"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further parameter of the job, such as folder=PATH to keep or resume its tables",
    )
    run_parser.set_defaults(handler=_run_job)
    return parser


def _parse_parameter(assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to the raw string."""
    name, raw_value = assignment.split("=", 1)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def _list_jobs(_: argparse.Namespace) -> None:
    print(
        format_table(
            ["job", "purpose"], [(name, get_job_description(name)) for name in JOBS]
        )
    )


def _run_study(args: argparse.Namespace) -> None:
    design = StudyDesign(
        features=args.features,
        nonfatal_fraction=args.nonfatal_fraction,
        train_share=args.train_share,
    )
    findings = run_study(
        build_session(),
        args.accidents,
        args.vehicles,
        args.casualties,
        design,
        strict=not args.lenient,
        multi_line=args.multi_line,
    )
    if args.output:
        findings.save(args.output)


def _run_job(args: argparse.Namespace) -> None:
    result = JOBS[args.job](build_session(), args.data_dir, **dict(args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s\n")
    args.handler(args)
