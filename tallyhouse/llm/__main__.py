"""CLI for LLM training data jobs: ``python -m tallyhouse.llm <job> --<argument> <value> ...``."""

from tallyhouse.cli import main
from tallyhouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(program="tallyhouse.llm", jobs=JOBS)
