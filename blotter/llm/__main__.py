"""Run a corpus job from the command line: `python -m blotter.llm JOB SOURCE_DIR [options]`."""

from blotter.cli import main
from blotter.jobs import get_module_jobs
from blotter.llm import queries

raise SystemExit(main(jobs=get_module_jobs(queries)))
