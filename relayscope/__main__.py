"""Entry point for ``python -m relayscope`` and for ``spark-submit``."""

from relayscope.cli import main

if __name__ == "__main__":
    main()
