"""CLI entry point for ``python -m tableferry`` and ``spark-submit``."""

from tableferry.cli import main

main()
