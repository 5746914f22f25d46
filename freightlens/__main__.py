"""CLI entry point for ``python -m freightlens`` and spark-submit."""

from freightlens.cli import main

if __name__ == "__main__":
    main()
