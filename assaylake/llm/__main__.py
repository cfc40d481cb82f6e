"""The command line of the corpus jobs: ``python -m assaylake.llm JOB DATA_DIR [--output-dir DIR] [job options]``."""

from assaylake.cli import main
from assaylake.llm import jobs
from assaylake.plans.catalog import discover_jobs

main(jobs=discover_jobs(jobs))
