"""CLI entry point for ``python -m postveil`` and ``spark-submit``."""

from postveil.cli import main

if __name__ == "__main__":
    main()
