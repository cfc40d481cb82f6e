"""Entry point for ``python -m assaylake`` and ``spark-submit``."""

from assaylake.cli import main

main()
