"""Entry point for corpus jobs: ``python -m packhouse.llm JOB FOLDER [--option VALUE ...]``."""

from packhouse.cli import discover_jobs, main
from packhouse.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
