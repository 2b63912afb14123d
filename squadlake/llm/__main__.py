"""CLI entry point for the corpus jobs: ``python -m squadlake.llm JOB DATA_DIR [options]``."""

from squadlake.cli import main
from squadlake.jobs import discover_jobs
from squadlake.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
