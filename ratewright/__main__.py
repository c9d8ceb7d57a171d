"""Entry point for ``python -m ratewright`` and for ``spark-submit``."""

from ratewright.cli import main

if __name__ == "__main__":
    main()
