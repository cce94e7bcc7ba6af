"""Entry point for running the corpus operators with ``python -m scanhouse.llm`` or ``spark-submit``."""

from scanhouse.llm.cli import main

if __name__ == "__main__":
    main()
