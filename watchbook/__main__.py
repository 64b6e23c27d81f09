"""CLI entry point for ``python -m watchbook`` and ``spark-submit``."""

from watchbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
