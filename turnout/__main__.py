"""CLI entry point. Run with ``python -m turnout`` or pass this file to ``spark-submit``."""

from turnout.cli import main

if __name__ == "__main__":
    main()
