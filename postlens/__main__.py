"""Command line: ``python -m postlens list`` or ``python -m postlens run JOB DATA_DIR``."""

from __future__ import annotations

import sys

from postlens.plans.catalog import JOBS
from postlens.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) >= 1 and argv[0] == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    if len(argv) == 3 and argv[0] == "run" and argv[1] in JOBS:
        spark = build_session()
        JOBS[argv[1]](spark, argv[2]).show(50, truncate=False)
        return 0
    print(__doc__)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
