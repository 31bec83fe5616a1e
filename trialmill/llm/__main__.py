"""CLI entry point: run `python -m trialmill.llm --help`, or pass this file to spark-submit."""

import sys

from trialmill.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
