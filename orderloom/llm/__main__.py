"""Command-line interface: ``python -m orderloom.llm JOB DATA_DIR [--save PATH]``."""

from orderloom.cli import main
from orderloom.jobs import discover_jobs
from orderloom.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
