"""CLI entry point for the corpus jobs: ``python -m tracklake.llm``."""

from tracklake.cli import main
from tracklake.llm import queries
from tracklake.registry import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
