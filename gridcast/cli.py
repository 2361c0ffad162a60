"""Run one job over a folder of stored tables from the command line.

    python -m gridcast.cli JOB TABLES_DIR [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as parquet (partitioned by Series where the result has one).
"""

from __future__ import annotations

import argparse

from gridcast.jobs import JOBS
from gridcast.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = get_session(args.master, f"gridcast-{args.job}")
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        writer = df.write.mode("overwrite")
        if "Series" in df.columns:
            writer = writer.partitionBy("Series")
        writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
