"""Entry point for ``python -m sessionflow.plans``."""

from sessionflow.plans.cli import main

if __name__ == "__main__":
    main()
