"""Entry point for ``python -m campuslake``, also used as the application file for spark-submit."""

import sys

from campuslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
