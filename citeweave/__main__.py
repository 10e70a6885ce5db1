"""CLI entry point for `python -m citeweave` and `spark-submit`."""

from citeweave.cli import main

if __name__ == "__main__":
    main()
