"""CLI entry point for `python -m placewright` and spark-submit."""

from placewright.cli import main

if __name__ == "__main__":
    main()
