"""CLI entry point for ``python -m tracklake`` and ``spark-submit``."""

from tracklake.cli import main

if __name__ == "__main__":
    main()
