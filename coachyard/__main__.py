"""CLI entry point for ``python -m coachyard`` and ``spark-submit``."""

from coachyard.cli import main

if __name__ == "__main__":
    main()
