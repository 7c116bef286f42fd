"""Entry point for ``python -m rentmill`` and for ``spark-submit``."""

from rentmill.cli import main

if __name__ == "__main__":
    main()
