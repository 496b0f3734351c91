"""Command line for the batch modes.

    spark-submit ... -m clickflow learn INPUT MODEL_DIR [--format json|parquet] [--before-split]
    spark-submit ... -m clickflow predict INPUT MODEL_DIR OUTPUT_DIR [--format json|parquet] [--single-file]
    spark-submit ... -m clickflow retrain INPUT REGISTRY_DIR CURRENT_END CANDIDATE_END TEST_END
    spark-submit ... -m clickflow predict INPUT REGISTRY_DIR OUTPUT_DIR --registry

learn prints the holdout metrics table; predict writes the export CSV folder; retrain
compares two training periods (dates such as 2026-10-18) and promotes the better model
of the registry, which predict --registry then loads.
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from clickflow import preset
from clickflow.plans.prediction import predict_job
from clickflow.plans.retraining import retrain
from clickflow.plans.training import train_job
from clickflow.sources.registry import ModelRegistry


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickflow")
    sub = parser.add_subparsers(dest="mode", required=True)
    learn = sub.add_parser("learn", help="fit the click model and save it")
    learn.add_argument("input")
    learn.add_argument("model")
    learn.add_argument("--format", default="parquet", choices=["parquet", "json"])
    learn.add_argument("--before-split", action="store_true",
                       help="fit weights and vocabularies on all labelled rows before the split")
    predict = sub.add_parser("predict", help="score impressions and write the CSV export")
    predict.add_argument("input")
    predict.add_argument("model")
    predict.add_argument("output")
    predict.add_argument("--format", default="parquet", choices=["parquet", "json"])
    predict.add_argument("--single-file", action="store_true")
    predict.add_argument("--registry", action="store_true", help="MODEL_DIR is a registry: use its promoted model")
    again = sub.add_parser("retrain", help="train on two periods and promote the better model")
    again.add_argument("input")
    again.add_argument("registry")
    again.add_argument("current_end", type=date.fromisoformat)
    again.add_argument("candidate_end", type=date.fromisoformat)
    again.add_argument("test_end", type=date.fromisoformat)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clickflow-{args.mode}").getOrCreate()
    if args.mode == "learn":
        train_job(spark, args.input, args.model, before_split=args.before_split, input_format=args.format).show(truncate=False)
    elif args.mode == "retrain":
        impressions = spark.read.schema(preset.LABELLED_SCHEMA).parquet(args.input)
        retrain(impressions, ModelRegistry(spark, args.registry), args.current_end, args.candidate_end,
                args.test_end).show(truncate=False)
    else:
        if args.registry:
            registry = ModelRegistry(spark, args.model)
            args.model = registry.model_path(registry.in_use())
        predict_job(spark, args.input, args.model, args.output, input_format=args.format,
                    single_file=args.single_file)


if __name__ == "__main__":
    main()
