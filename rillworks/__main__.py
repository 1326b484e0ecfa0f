"""CLI entry point. Run ``python -m rillworks``, or pass this file to ``spark-submit``."""

from rillworks.cli import main

if __name__ == "__main__":
    main()
