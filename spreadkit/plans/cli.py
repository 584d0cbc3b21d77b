"""Command-line front end for the batch jobs, for ``spark-submit`` or ``python -m``.

    python -m spreadkit.plans.cli class-frequency --input /landing/labels --output /out --k 7
    python -m spreadkit.plans.cli ingest-points --input /landing/pickups --points /out/p --quarantine /out/q --d 2 --names lat,lon
    python -m spreadkit.plans.cli upsert-class-counts --lines /tables/class_lines.parquet --state /state --cutoff 2026-01-31T23:59:59.999999+00:00
    python -m spreadkit.plans.cli label-conflicts --lines /tables/class_lines.parquet --output /out/conflicts
    python -m spreadkit.plans.cli diameter --lines /tables/pickup_lines.parquet --k-sample 100 --seed 7 --k-centers 8
    python -m spreadkit.plans.cli diameter --input /landing/pickups --pattern '2026-0[1-6]-*/*.csv'
    python -m spreadkit.plans.cli hull-diameter --lines /tables/pickup_lines.parquet --hull /out/hull
    python -m spreadkit.plans.cli diversity --lines /tables/vector_lines.parquet --k 8 --L 16 --d 8

Each command prints one JSON object: the job's reported values and elapsed seconds per step,
plus the rows of its result. A result of more than ``SMALL_RESULT_ROWS`` rows is written to a new folder
under the checkpoint root instead, which the summary names.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spreadkit.plans import jobs, storage
from spreadkit.plans.label_conflicts import label_conflict_job
from spreadkit.sources.text import number_lines

SMALL_RESULT_ROWS = 1000


def _add_point_input(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="line table with line_id, path, line")
    source.add_argument("--input", help="folder of text files")
    parser.add_argument("--pattern", default="", help="with --input: a file or a glob inside the folder")


def _point_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return number_lines(spark, args.input, args.pattern) if args.input else spark.read.parquet(args.lines)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spreadkit", description="spreadkit batch jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("class-frequency", help="count labeled records in a folder of text files")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--k", type=int, default=7)

    p = sub.add_parser("ingest-points", help="parse CSV point files into points and quarantine tables")
    p.add_argument("--input", required=True)
    p.add_argument("--points", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--d", type=int, required=True)
    p.add_argument("--names", default=None, help="comma-separated coordinate column names")

    p = sub.add_parser("upsert-class-counts", help="add newly landed files to a stored count table")
    p.add_argument("--lines", required=True, help="line table with path, landed_at, line")
    p.add_argument("--state", required=True)
    p.add_argument("--cutoff", default=None, help="ISO-8601 landing-time cutoff (default: none)")

    p = sub.add_parser("label-conflicts", help="find record ids that carry several classes")
    p.add_argument("--lines", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("diameter", help="exact, sampled and k-center diameters of 2-D points")
    _add_point_input(p)
    p.add_argument("--k-sample", type=int, default=100)
    p.add_argument("--seed", type=int, default=7)
    p.add_argument("--k-centers", type=int, default=8)

    p = sub.add_parser("hull-diameter", help="exact 2-D diameter through the convex hull")
    _add_point_input(p)
    p.add_argument("--hull", required=True)

    p = sub.add_parser("diversity", help="two-round diverse selection of d-dimensional points")
    _add_point_input(p)
    p.add_argument("--k", type=int, default=8)
    p.add_argument("--L", type=int, default=16)
    p.add_argument("--d", type=int, default=8)
    return parser


def _jsonable(value):
    if isinstance(value, dict):
        return {str(k): _jsonable(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_jsonable(v) for v in value]
    if isinstance(value, (str, int, float, bool)) or value is None:
        return value
    return str(value)


def run(argv: list[str], spark: SparkSession | None = None) -> dict:
    """Run one job from command-line arguments and return its printed summary."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"spreadkit-{args.command}").getOrCreate()
    if args.command == "class-frequency":
        report = jobs.class_frequency_job(spark, args.input, args.output, args.k)
    elif args.command == "ingest-points":
        names = tuple(args.names.split(",")) if args.names else None
        report = jobs.ingest_points(spark, args.input, args.points, args.quarantine, args.d, names)
        report.values.pop("quarantine", None)
    elif args.command == "upsert-class-counts":
        cutoff = datetime.fromisoformat(args.cutoff) if args.cutoff else None
        lines = spark.read.parquet(args.lines).select("path", "landed_at", "line")
        version = jobs.upsert_class_counts(spark, lines, args.state, cutoff)
        return {"command": args.command, "version": version}
    elif args.command == "label-conflicts":
        report = label_conflict_job(spark, spark.read.parquet(args.lines), args.output)
        report.values.pop("conflicts", None)
    elif args.command == "diameter":
        report = jobs.diameter_job(spark, _point_lines(spark, args), args.k_sample, args.seed, args.k_centers)
    elif args.command == "hull-diameter":
        report = jobs.hull_diameter_job(spark, _point_lines(spark, args), args.hull)
        report.values.pop("hull", None)
    elif args.input:
        report = jobs.diversity_files_job(spark, args.input, args.pattern, args.k, args.L, args.d)
    else:
        report = jobs.diversity_job(spark, spark.read.parquet(args.lines), args.k, args.L, args.d)
    summary = {"command": args.command, "values": _jsonable(report.values), "seconds": _jsonable(report.seconds)}
    rows = report.result.limit(SMALL_RESULT_ROWS + 1).collect()
    if len(rows) <= SMALL_RESULT_ROWS:
        summary["result"] = [_jsonable(r.asDict()) for r in rows]
    else:
        summary["result_path"] = storage.new_work_dir(spark, f"{args.command}-result")
        report.result.write.parquet(summary["result_path"])
    return summary


def main() -> None:
    print(json.dumps(run(sys.argv[1:])))


if __name__ == "__main__":
    main()
