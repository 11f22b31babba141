"""Command-line entry point for the corpus operators: `python -m millrace.llm <job> ...`."""

import sys

from millrace.cli import main
from millrace.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(program="millrace.llm", jobs=JOBS))
