"""Entry point for ``python -m tickerloom.llm``."""

from tickerloom.llm.cli import main

if __name__ == "__main__":
    main()
