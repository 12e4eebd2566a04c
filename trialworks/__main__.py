"""Entry point for ``python -m trialworks`` and ``spark-submit``."""

from trialworks.cli import main

if __name__ == "__main__":
    main()
