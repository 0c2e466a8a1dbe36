"""CLI entry point for ``python -m chatloom`` and spark-submit."""

from chatloom.cli import main

if __name__ == "__main__":
    main()
