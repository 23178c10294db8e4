"""Entry point for ``python -m scorebook`` and spark-submit."""

from scorebook.cli import main

if __name__ == "__main__":
    main()
