"""Entry point for ``python -m trialworks.llm`` and ``spark-submit``."""

from trialworks.llm.cli import main

if __name__ == "__main__":
    main()
