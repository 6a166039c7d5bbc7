"""CLI entry point for the corpus jobs: ``python -m holdfast.llm JOB DATA_DIR [options]``."""

from holdfast import cli
from holdfast.llm.jobs import JOBS

if __name__ == "__main__":
    cli.main(offered={job.__name__: job for job in JOBS})
