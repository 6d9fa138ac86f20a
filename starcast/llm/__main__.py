"""Entry point for ``python -m starcast.llm`` and ``spark-submit``."""

from starcast.llm.cli import main

if __name__ == "__main__":
    main()
