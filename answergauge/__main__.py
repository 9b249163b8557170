"""CLI entry point for ``python -m answergauge`` and ``spark-submit``."""

import sys

from answergauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
