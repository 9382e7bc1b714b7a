"""Entry point for ``python -m sessionflow`` and for ``spark-submit``."""

from sessionflow.cli import main

if __name__ == "__main__":
    main()
