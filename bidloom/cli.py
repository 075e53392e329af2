"""Command-line interface. Each command runs a job function and exposes its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from bidloom.jobs.bidding import run_bidding, run_validation
from bidloom.jobs.features import (
    run_daily_load,
    run_feature_build,
    run_matrix_export,
    run_synthesis,
)
from bidloom.jobs.monitoring import run_column_monitor, run_dashboard, run_drift_report
from bidloom.jobs.retraining import run_drift_retraining
from bidloom.jobs.shared_bidding import run_shared_bidding
from bidloom.jobs.stores import (
    run_feature_lookup,
    run_materialization,
    run_profile_upsert,
)
from bidloom.jobs.training import (
    run_all_stages,
    run_explanation,
    run_scoring,
    run_training,
    run_training_on_all_columns,
    run_tuning,
)
from bidloom.models.boosting import BoostingSettings
from bidloom.models.registry import ModelNotFoundError
from bidloom.models.training import TrainingSettings
from bidloom.operators.bidding import BidPolicy
from bidloom.plans.catalog import run_query
from bidloom.session import get_spark
from bidloom.streaming.bidding import (
    start_bid_counters,
    start_bidding,
    start_newest_decisions,
    start_shared_bidding,
)
from bidloom.streaming.impressions import (
    start_feature_build,
    start_hourly_ctr,
    start_online_features,
    start_price_alerts,
)
from bidloom.streaming.profiles import start_profile_history, start_profile_store
from bidloom.streaming.runner import Pace

logger = logging.getLogger("bidloom")

COMMANDS = {
    "synthesize": run_synthesis,
    "features": run_feature_build,
    "daily-features": run_daily_load,
    "matrix": run_matrix_export,
    "materialize": run_materialization,
    "lookup": run_feature_lookup,
    "train": run_training,
    "train-all-columns": run_training_on_all_columns,
    "tune": run_tuning,
    "retrain": run_drift_retraining,
    "score": run_scoring,
    "explain": run_explanation,
    "all-stages": run_all_stages,
    "validate": run_validation,
    "profiles": run_profile_upsert,
    "bid": run_bidding,
    "bid-shared": run_shared_bidding,
    "dashboard": run_dashboard,
    "drift": run_drift_report,
    "monitor": run_column_monitor,
    "query": run_query,
    "stream-bids": start_bidding,
    "stream-bids-shared": start_shared_bidding,
    "stream-bid-counters": start_bid_counters,
    "stream-newest-decisions": start_newest_decisions,
    "stream-profile-history": start_profile_history,
    "stream-profiles": start_profile_store,
    "stream-features": start_feature_build,
    "stream-online-features": start_online_features,
    "stream-hourly-ctr": start_hourly_ctr,
    "stream-price-alerts": start_price_alerts,
}
# Parameters of these types are expanded into one option per field.
_SETTINGS_CLASSES = (TrainingSettings, BoostingSettings, BidPolicy, Pace)
_SCALAR_TYPES = (bool, int, float, str)


def _iter_cli_parameters(target: Callable) -> Iterator[tuple[inspect.Parameter, type]]:
    """Yield each parameter that can be set from the CLI, along with its value type."""
    for parameter in inspect.signature(target).parameters.values():
        if parameter.annotation in _SETTINGS_CLASSES:
            yield from _iter_cli_parameters(parameter.annotation)
        for value_type in get_args(parameter.annotation)[:1] or [parameter.annotation]:
            if value_type in _SCALAR_TYPES:
                yield parameter, value_type


def _build_kwargs(target: Callable, options: dict) -> dict:
    """Build the target's keyword arguments, including settings objects, from parsed options."""
    kwargs = {}
    for name, parameter in inspect.signature(target).parameters.items():
        if parameter.annotation in _SETTINGS_CLASSES:
            kwargs[name] = parameter.annotation(
                **_build_kwargs(parameter.annotation, options)
            )
        elif name in options:
            kwargs[name] = options[name]
    return kwargs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `@file` reads extra options, one per line."""
    parser = argparse.ArgumentParser(prog="bidloom", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter, value_type in _iter_cli_parameters(job):
            option = (
                {"action": argparse.BooleanOptionalAction}
                if value_type is bool
                else {"type": value_type}
            )
            if get_origin(parameter.annotation) is Sequence:
                option["nargs"] = "+"
            if parameter.default is parameter.empty:
                option["required"] = True
            else:
                option.update(default=parameter.default, help="default: %(default)s")
            subparser.add_argument("--" + parameter.name.replace("_", "-"), **option)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, returning exit code 1 if an input or model is missing or invalid."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options["command"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = job(
            get_spark(f"bidloom {options['command']}"), **_build_kwargs(job, options)
        )
    except (
        FileNotFoundError,
        FileExistsError,
        ModelNotFoundError,
        ValueError,
    ) as error:
        logger.error("%s", error)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show()
    return 0
