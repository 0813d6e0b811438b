"""CLI entry point for ``python -m foresail``."""

from foresail.cli import main

main()
