"""The command line: ``python -m assaylake JOB DATA_DIR [--output-dir DIR] [job options]``."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from assaylake.plans.catalog import Job, get_all_jobs
from assaylake.session import create_session
from assaylake.sources.workspace import Workspace, log


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job and preview its result. If an output directory is given, also write the full result there."""
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_dir = options.pop("output_dir")
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    if job_writes_output:
        options["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = create_session()
    result = job(spark, **options)
    if output_dir and not job_writes_output:
        result = Workspace(spark, output_dir).store(job.__name__, result)
    result.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="assaylake", description="Drug-discovery analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the landed tables"
        )
        subparser.add_argument(
            "--output-dir", help="where to write; by default a new scratch folder"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each keyword-only parameter of the job."""
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = "--" + name.replace("_", "-")
        if isinstance(default, bool):
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        else:
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
