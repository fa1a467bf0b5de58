"""Command-line interface. Each command exposes a library function's parameters as options."""

import inspect
from argparse import SUPPRESS, ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.models.fitting import NotEnoughDataError
from fraudsieve.plans.ingestion.merges import run_feed_merge, run_verdict_merge
from fraudsieve.plans.ingestion.quarantine import run_quarantine
from fraudsieve.plans.ingestion.uploads import run_upload_ingestion
from fraudsieve.plans.profiling.charts import run_profile
from fraudsieve.plans.scoring.imputation import run_fill_learning, run_filled_scoring
from fraudsieve.plans.scoring.saved_forests import run_backfill
from fraudsieve.plans.scoring.trained_model import (
    run_bulk_scoring,
    run_feed_scoring,
    run_scoring,
    run_scoring_into_store,
)
from fraudsieve.plans.scoring.uploads import run_upload_scoring
from fraudsieve.plans.training.baseline import run_baseline
from fraudsieve.plans.training.fraud_model import run_training
from fraudsieve.plans.training.promotion import run_export, run_retraining
from fraudsieve.plans.training.uploads import run_upload_training
from fraudsieve.reports import BY_SUBJECT, REPORTS
from fraudsieve.sources.tables import MissingColumnsError
from fraudsieve.sources.workspace import discarding_scratch
from fraudsieve.streaming.launch import JOBS, run_stream


def run_report(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Run a report on a data folder, and save it as a new Parquet table if given a path."""
    report_df = REPORTS[name](spark, data_dir)
    if output_path is None:
        return report_df
    report_df.write.parquet(output_path)
    return spark.read.parquet(output_path)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "train": run_training,
    "train-uploads": run_upload_training,
    "baseline": run_baseline,
    "retrain": run_retraining,
    "export": run_export,
    "score": run_scoring,
    "score-and-store": run_scoring_into_store,
    "score-all": run_bulk_scoring,
    "score-feed": run_feed_scoring,
    "score-uploads": run_upload_scoring,
    "learn-fills": run_fill_learning,
    "score-filled": run_filled_scoring,
    "backfill": run_backfill,
    "profile": run_profile,
    "ingest": run_upload_ingestion,
    "quarantine": run_quarantine,
    "merge-feed": run_feed_merge,
    "merge-verdicts": run_verdict_merge,
    "report": run_report,
    "stream": run_stream,
}

# Maps each command parameter to its (argument name, help text, argparse kwargs).
_OPTIONS: dict[str, tuple[str, str, dict]] = {
    "name": (
        "name",
        "one of the reports below",
        {"choices": REPORTS, "metavar": "NAME"},
    ),
    "job": ("job", "the streaming job", {"choices": JOBS}),
    "input_path": ("--input", "input file, folder or pattern", {}),
    "verdicts_path": (
        "--verdicts",
        "folder in which Parquet files of verdicts land",
        {},
    ),
    "data_dir": ("--data", "folder with the standard tables", {}),
    "model_path": ("--model", "where the model is saved", {}),
    "forests_path": ("--forests", "table of saved forests", {}),
    "fills_path": ("--fills", "table of fill values", {}),
    "metrics_path": ("--metrics", "folder for the one-row CSV of metrics", {}),
    "registry_path": ("--registry", "folder of model versions", {}),
    "output_path": ("--output", "folder for the results", {}),
    "store_path": ("--store", "folder of the table to create or add to", {}),
    "store_format": ("--format", "Spark data source of the store", {}),
    "usable_path": ("--usable", "new table for the usable rows", {}),
    "quarantine_path": ("--quarantine", "new table for the other rows", {}),
    "folder": ("--folder", "folder for the job's tables and checkpoint", {}),
    "every": (
        "--every",
        "keep running with a batch at this interval, such as '1 minute'",
        {},
    ),
    "model_name": ("--model-name", "name of the saved forest", {}),
    "num_trees": ("--trees", "numbers of trees to try", {"type": int, "nargs": "+"}),
    "max_depth": ("--depths", "tree depths to try", {"type": int, "nargs": "+"}),
    "n": ("--rows", "how many random rows to score", {"type": int}),
    "seed": ("--seed", "makes the draw repeatable", {"type": int}),
    "run_no": ("--run-no", "number stored with this run's predictions", {"type": int}),
    "chunked": (
        "--chunked",
        "each file is a folder of chunks",
        {"action": "store_true"},
    ),
    "multi_line": (
        "--multi-line",
        "quoted CSV fields may span lines",
        {"action": "store_true"},
    ),
    "dates_per_commit": (
        "--dates",
        "dates that are scored and stored together",
        {"type": int},
    ),
}


def parse_command(argv: Sequence[str] | None = None) -> dict:
    """Parse arguments into a dict of ``command``, ``spark_ui`` and the command's kwargs."""
    parser = ArgumentParser(
        "fraudsieve", description="Fraud analytics for device transactions."
    )
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, func in COMMANDS.items():
        subparser = subparsers.add_parser(
            command,
            help=_summary(func),
            description=inspect.getdoc(func),
            epilog=_format_report_list() if func is run_report else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(func).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return vars(parser.parse_args(argv))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = parse_command(argv)
    command = options.pop("command")
    spark = (
        SparkSession.builder.appName(f"fraudsieve {command}")
        .config("spark.ui.enabled", options.pop("spark_ui"))
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        .getOrCreate()
    )
    with discarding_scratch(spark):
        try:
            result_df = COMMANDS[command](spark, **options)
        except (FileExistsError, MissingColumnsError, NotEnoughDataError) as error:
            raise SystemExit(f"fraudsieve {command}: {error}") from error
        if result_df is not None:
            result_df.show(truncate=False)


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_name, help_text, kwargs = _OPTIONS[parameter.name]
    required = parameter.default is parameter.empty
    if not required and parameter.default:
        help_text = f"{help_text}; by default {parameter.default}"
    if arg_name.startswith("--"):
        kwargs = kwargs | {
            "dest": parameter.name,
            "required": required,
            "default": SUPPRESS,
        }
    parser.add_argument(arg_name, help=help_text, **kwargs)


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


def _format_report_list() -> str:
    lines = []
    for subject, reports in BY_SUBJECT.items():
        lines += [
            f"{subject}:",
            *(f"  {r.__name__:<29}{_summary(r)}" for r in reports),
            "",
        ]
    return "\n".join(lines)
