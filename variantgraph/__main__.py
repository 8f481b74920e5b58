"""Run a job from the command line: ``python -m variantgraph JOB INPUT OUTPUT [options]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from variantgraph.functions.labels import DEFAULT_THRESHOLD
from variantgraph.plans import jobs


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="variantgraph", description=__doc__)
    commands = top.add_subparsers(dest="job", required=True)
    for name, text in (
        ("class-relations", "comparison files to the relation table"),
        ("variability", "comparison files to variability degrees per program"),
        ("variability-report", "relation exports to the variability report"),
        ("validation", "a comparison table to a fault report and the rows set aside"),
    ):
        command = commands.add_parser(name, help=text)
        command.add_argument("input")
        command.add_argument("output", help="a new folder")
        if name != "validation":
            command.add_argument("--input-format", choices=("csv", "parquet"), default="csv")
        if name.startswith("variability"):
            command.add_argument("--m", type=int, default=2, help="programs a component must span")
        if name in ("class-relations", "variability"):
            command.add_argument("--parametric", type=float, default=DEFAULT_THRESHOLD)
            command.add_argument("--subtyping", type=float, help="default: as --parametric")
            command.add_argument("--overloading", type=float, help="default: as --subtyping")
    return top


def main(arguments: list[str] | None = None) -> None:
    args = parser().parse_args(arguments)
    spark = SparkSession.builder.appName(f"variantgraph {args.job}").getOrCreate()
    if args.job == "validation":
        jobs.comparison_validation_job(spark, args.input, args.output)
    elif args.job == "variability-report":
        jobs.variability_report_job(spark, args.input, args.output, args.m, args.input_format)
    else:
        options = {
            "threshold": args.parametric, "subtyping_threshold": args.subtyping,
            "overloading_threshold": args.overloading, "input_format": args.input_format,
        }
        if args.job == "variability":
            jobs.variability_job(spark, args.input, args.output, args.m, **options)
        else:
            jobs.class_relations_job(spark, args.input, args.output, **options)


if __name__ == "__main__":
    main()
