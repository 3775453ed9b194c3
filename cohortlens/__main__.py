"""Entry point for ``python -m cohortlens`` and for ``spark-submit``."""

from cohortlens.cli import main

if __name__ == "__main__":
    main()
