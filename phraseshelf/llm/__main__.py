"""CLI entry point for the training-data jobs: `python -m phraseshelf.llm JOB DATA_DIR`."""

from phraseshelf import cli
from phraseshelf.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.discover_jobs(jobs))
