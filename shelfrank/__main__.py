"""Entry point for ``python -m shelfrank`` and for ``spark-submit``."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
