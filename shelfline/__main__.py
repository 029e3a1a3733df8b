"""Runs one job over a snapshot and writes its result as Parquet.

    python -m shelfline JOB TABLES_DIR OUT_DIR
    spark-submit --py-files shelfline.zip shelfline/__main__.py JOB TABLES_DIR OUT_DIR

The session comes from the environment (spark-defaults, spark-submit options);
``spark.checkpoint.dir`` must name a folder every executor can reach. ``OUT_DIR``
must not exist yet. ``python -m shelfline list`` prints the job names.
"""

from __future__ import annotations

import sys

from shelfline.jobs import all_jobs


def main(argv: list[str]) -> int:
    jobs = all_jobs()
    if argv[:1] == ["list"]:
        print("\n".join(sorted(jobs)))
        return 0
    if len(argv) != 3 or argv[0] not in jobs:
        print(__doc__, file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    job, tables_dir, out_dir = argv
    spark = SparkSession.builder.appName(f"shelfline-{job}").getOrCreate()
    jobs[job](spark, tables_dir).write.parquet(out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
