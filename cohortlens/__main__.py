"""Run one named job from the command line (for spark-submit or a scheduler).

    spark-submit -m cohortlens quarterly_curves /data/loans /reports/quarterly_curves
    python -m cohortlens refresh_reports /data/loans /reports/refresh_summary --format csv

The job reads its tables from the data folder and its result is published as
a new committed version under the output folder (see
:mod:`cohortlens.sources.published`).  Jobs that write tables of their own
write them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from cohortlens.plans import queries
from cohortlens.session import build_session
from cohortlens.sources.published import publish
from cohortlens.sources.reports import CSV_OPTIONS


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(queries).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__)


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="cohortlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder holding loan_perf.parquet, perf_lines.parquet, perf_archives.parquet")
    parser.add_argument("out_dir", help="folder to publish the result under")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(queries, args.job)(spark, args.data_dir)
    options = CSV_OPTIONS if args.format == "csv" else {}
    folder = publish(result, args.out_dir, fmt=args.format, options=options)
    print(folder)
    return folder


if __name__ == "__main__":
    main()
