"""Run one job by name: python -m feedlens.jobs <job> <data_dir> [<output_path>].

Without an output path the first rows are shown; with one, the result is
written there as Parquet; a path that exists already is an error.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from feedlens.jobs import JOBS


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__.strip())
        print("jobs: " + ", ".join(sorted(JOBS)))
        return 2
    spark = SparkSession.builder.appName(f"feedlens {argv[0]}").getOrCreate()
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.parquet(argv[2])
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
