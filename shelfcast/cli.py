"""Command-line interface with one subcommand per job. Options are derived from the job's parameters."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import DAY, WEEK
from shelfcast.jobs import (
    alerts,
    corrections,
    forecast,
    ingest,
    monitor,
    prepare,
    register,
    score,
    split,
    study,
    train,
    tune,
    verdict,
    workflow,
)
from shelfcast.models.boosting import TreeSettings
from shelfcast.models.search import SearchSpace
from shelfcast.plans import review
from shelfcast.session import build_session
from shelfcast.settings import Period, Target
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.tables import write_table
from shelfcast.streaming.accuracy import track_accuracy
from shelfcast.streaming.drift import watch_drift, watch_model
from shelfcast.streaming.orders import merge_arriving_orders, total_arriving_items
from shelfcast.streaming.scoring import score_arriving_uploads


def run_query(
    spark: SparkSession,
    source: str,
    output: str,
    query: Callable[..., DataFrame],
    split_date: date | None = None,
    period: Period | None = None,
) -> DataFrame:
    """Run a predefined query and write its result to a table named after the query."""
    query_kwargs = {
        name: value
        for name, value in {"split_date": split_date, "period": period}.items()
        if value
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters:
        raise LookupError(
            f"the query {query.__name__} takes no {' and no '.join(sorted(unsupported))}"
        )
    return write_table(query(spark, source, **query_kwargs), output, query.__name__)


COMMANDS: dict[str, Callable] = {
    "run": workflow.run_workflow,
    "ingest": ingest.ingest_exports,
    "prepare": prepare.prepare_demand,
    "features": prepare.build_features,
    "split": split.store_snapshots,
    "import-snapshots": split.import_snapshots,
    "encode": train.encode_model_data,
    "train": train.train_model,
    "walk-forward": train.walk_forward,
    "tune": tune.tune,
    "register": register.register_best_models,
    "register-model": register.register_saved_model,
    "compare": study.compare_methods,
    "baseline-wins": verdict.count_baseline_wins,
    "peak-shortfall": verdict.measure_peak_shortfall,
    "forecast": forecast.forecast_next_week,
    "forecast-horizons": forecast.forecast_horizons,
    "score": score.score_table,
    "check-uploads": score.check_uploads,
    "check-ranges": score.check_upload_ranges,
    "score-uploads": score.score_uploads,
    "monitor": monitor.monitor,
    "gauges": monitor.publish_gauges,
    "alerts": alerts.update_alerts,
    "review": review.store_review,
    "log-metrics": monitor.log_metrics,
    "sort-feed": corrections.sort_feed,
    "merge-orders": corrections.merge_orders,
    "refresh": corrections.refresh_demand,
    "stream-score": score_arriving_uploads,
    "stream-drift": watch_drift,
    "stream-monitor": watch_model,
    "stream-orders": merge_arriving_orders,
    "stream-sales": total_arriving_items,
    "stream-accuracy": track_accuracy,
    "export-table": ingest.export_table,
    "export-series": ingest.export_weekly_series,
    "query": run_query,
}


def _period(text: str) -> Period:
    first_day, last_day = map(date.fromisoformat, text.split(".."))
    return Period(first_day, last_day)


def _names(text: str) -> tuple[str, ...] | None:
    return None if text == "all" else tuple(text.split(","))


def _trees(text: str) -> TreeSettings:
    return TreeSettings(*map(int, text.split(",")))


def _space(text: str) -> SearchSpace:
    depth, iterations, leaf = (
        (int(low), int(high))
        for low, high in (part.split("..") for part in text.split(","))
    )
    return SearchSpace(depth, iterations, leaf)


def _target(text: str) -> Target:
    column, _, horizon = text.partition(":")
    return Target(column, int(horizon or 1))


def _interval(text: str) -> str | None:
    return None if text == "once" else text


def _query(text: str) -> Callable[..., DataFrame]:
    module, _, name = text.partition(".")
    try:
        return getattr(importlib.import_module(f"shelfcast.plans.{module}"), name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(
            f"shelfcast.plans has no query {text}"
        ) from error


# The argparse settings for each job parameter.
OPTIONS: dict[str, dict] = {
    "source": {"help": "folder to read from"},
    "output": {"help": "folder to write to"},
    "model": {
        "help": "folder of a saved model, or of a registry to take the Production model from"
    },
    "period": {
        "type": _period,
        "metavar": "FIRST..LAST",
        "help": "purchase days to use",
    },
    "categories": {"type": _names, "help": "comma-separated categories, or 'all'"},
    "cities": {"type": _names, "help": "comma-separated cities, or 'all'"},
    "category": {"help": "category of the series"},
    "city": {"help": "city of the series"},
    "table": {"help": "name of a table in the source folder"},
    "line_breaks_in_fields": {
        "action": argparse.BooleanOptionalAction,
        "help": "quoted fields may span lines",
    },
    "fill_gaps": {
        "action": argparse.BooleanOptionalAction,
        "help": "add the weeks without orders",
    },
    "holiday_on": {
        "choices": (DAY, WEEK),
        "help": "look up the purchase day, or its week's Monday",
    },
    "skip_nulls": {
        "action": argparse.BooleanOptionalAction,
        "help": "leave nulls out of running means",
    },
    "target": {
        "type": _target,
        "metavar": "COLUMN:WEEKS",
        "help": "column to forecast, and how many weeks ahead",
    },
    "rmse": {"type": float, "help": "the model's error on the holdout"},
    "report": {"choices": tuple(review.REPORTS), "help": "store only this report"},
    "horizons": {"type": int, "nargs": "+", "help": "weeks ahead, one model each"},
    "split_date": {
        "type": date.fromisoformat,
        "help": "training uses the weeks before it",
    },
    "split_dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "training uses the weeks before each",
    },
    "current_date": {
        "type": date.fromisoformat,
        "help": "split date of the snapshot to examine",
    },
    "trees": {
        "type": _trees,
        "metavar": "DEPTH,ITERATIONS,LEAF",
        "help": "size of the model",
    },
    "trials": {"type": int, "help": "number of tuning trials"},
    "wave_size": {"type": int, "help": "trials per wave of an adaptive search"},
    "seed": {"type": int, "help": "seed of the search"},
    "space": {
        "type": _space,
        "metavar": "1..20,10..50,1..4",
        "help": "depth, iterations, leaf size",
    },
    "stage": {"choices": workflow.STAGES, "help": "run only this stage"},
    "interval": {
        "type": _interval,
        "help": "time between batches, such as '10 minutes', or 'once'",
    },
    "files_per_batch": {"type": int, "help": "most input files in one batch"},
    "query": {
        "type": _query,
        "metavar": "MODULE.NAME",
        "help": "such as profiling.null_profile",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Weekly retail demand forecasting on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the result's first rows",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if (
                parameter.kind is parameter.KEYWORD_ONLY
            ):  # Used to pass DataFrames between jobs in one process.
                continue
            option = dict(
                OPTIONS[parameter.name], required=parameter.default is parameter.empty
            )
            if not option["required"] and parameter.default is not None:
                option["help"] += f" (default: {parameter.default})"
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=argparse.SUPPRESS,
                **option,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Streaming commands block until the query terminates."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    job = COMMANDS[args.pop("command")]
    rows_to_show = args.pop("show")
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    try:
        result = job(build_session(args.pop("master"), spark_conf), **args)
    except (KeyError, IndexError):
        raise  # These LookupError subclasses indicate a bug, not bad input.
    except (SchemaError, LookupError, FileNotFoundError) as error:
        raise SystemExit(f"shelfcast: error: {error}") from error
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and rows_to_show:
        result.show(rows_to_show, truncate=False)
