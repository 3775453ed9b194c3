"""Command-line interface for the corpus jobs: ``python -m cohortlens.llm <job> <arguments>``."""

from cohortlens.cli import get_module_jobs, main
from cohortlens.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
