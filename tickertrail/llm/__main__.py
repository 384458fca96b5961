"""CLI entry point for ``python -m tickertrail.llm`` and ``spark-submit``."""

from tickertrail.llm.cli import main

if __name__ == "__main__":
    main()
