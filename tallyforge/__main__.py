"""Entry point for ``python -m tallyforge`` and ``spark-submit``."""

from tallyforge.cli import main

if __name__ == "__main__":
    main()
