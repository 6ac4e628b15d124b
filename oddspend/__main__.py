"""Run the main job from the command line or with spark-submit."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from oddspend.functions.sentences import DEFAULT_NUM_REASONS
from oddspend.operators.intake import parse_transactions
from oddspend.plans.detection import detect_and_explain, detect_and_explain_files
from oddspend.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="oddspend", description="Find and explain unusual transactions."
    )
    parser.add_argument(
        "input", help="a file, folder or glob of raw logs or CSV exports"
    )
    parser.add_argument(
        "output", help="the folder for the report, the model and the quarantine"
    )
    parser.add_argument(
        "--top-n", type=int, default=DEFAULT_NUM_REASONS, help="reasons per sentence"
    )
    parser.add_argument(
        "--parquet",
        action="store_true",
        help="the input is a table of transactions or log lines",
    )
    args = parser.parse_args(argv)

    spark = build_session()
    if args.parquet:
        report = detect_and_explain(
            parse_transactions(spark.read.parquet(args.input)), args.output, args.top_n
        )
    else:
        report = detect_and_explain_files(spark, args.input, args.output, args.top_n)
    print(
        f"{report.count()} unusual transactions are explained in {args.output.rstrip('/')}/report"
    )


if __name__ == "__main__":
    main()
