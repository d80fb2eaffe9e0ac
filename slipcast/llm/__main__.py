"""Entry point for the corpus jobs: ``python -m slipcast.llm JOB FOLDER``."""

from slipcast.cli import main
from slipcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
