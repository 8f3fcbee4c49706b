"""Entry point for ``python -m tierline.llm`` and for ``spark-submit``."""

from tierline.llm.cli import main

if __name__ == "__main__":
    main()
