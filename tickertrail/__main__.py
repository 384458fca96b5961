"""CLI entry point for ``python -m tickertrail`` and ``spark-submit``."""

from tickertrail.cli import main

if __name__ == "__main__":
    main()
