"""Command line: ``python -m shelfcast <job> <input folder> [<output folder>]``.

Runs one job on the inputs of the folder and writes its result as Parquet to
the output folder (or prints a preview when none is given).
``python -m shelfcast list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfcast.catalog import JOBS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m shelfcast", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["list", *sorted(JOBS)], metavar="job")
    parser.add_argument("input", nargs="?", help="folder of the input tables")
    parser.add_argument("result", nargs="?", help="folder to write the result to")
    parser.add_argument("--store", help="store of the monthly jobs, such as CA_1")
    parser.add_argument("--format", dest="fmt", choices=["parquet", "csv"], help="format of the input tables")
    parser.add_argument("--tables", dest="output",
                        help="lasting folder of the job's own tables and stream progress; a later run goes on from it")
    return parser


def main(argv: list[str]) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.input:
        parser.error("an input folder is needed")
    job = JOBS[args.job]
    options = {k: v for k in ("store", "fmt", "output") if (v := getattr(args, k)) is not None}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} has no option for: {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"shelfcast-{args.job}").getOrCreate()
    result = job(spark, args.input, **options)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
