"""CLI entry point for the corpus jobs: ``python -m tallymill.llm``."""

from tallymill import llm
from tallymill.cli import main

if __name__ == "__main__":
    main(packages=[llm])
