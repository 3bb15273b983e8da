"""Entry point for `python -m logloom` and spark-submit."""

from logloom.cli import main

if __name__ == "__main__":
    main()
