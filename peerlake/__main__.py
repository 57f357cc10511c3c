"""CLI entry point for `python -m peerlake` and spark-submit."""

from peerlake.cli import main

if __name__ == "__main__":
    main()
