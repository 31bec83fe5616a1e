"""CLI entry point. Run `python -m trialmill --help`, or pass this file to spark-submit."""

import sys

from trialmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
