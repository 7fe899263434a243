"""Entry point for ``python -m marketbars``."""

from marketbars.cli import main

main()
