"""CLI entry point for `python -m basketloom` and spark-submit."""

from basketloom.cli import main

if __name__ == "__main__":
    main()
