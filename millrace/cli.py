"""Command-line interface: `python -m millrace <job> ...`.

Options and help text are generated from each job's signature and docstring, so they stay in sync with the code.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import itertools
import logging
import signal
import threading
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.errors import JobError, explained
from millrace.plans.compressor.models import (
    run_compressor_scoring,
    run_compressor_training,
)
from millrace.plans.compressor.retraining import run_compressor_retraining
from millrace.plans.credit.applications import run_credit_split
from millrace.plans.credit.job import run_credit_default
from millrace.plans.governance.catalog import run_warehouse_sql
from millrace.plans.governance.key_check import run_key_check
from millrace.plans.index import run_query
from millrace.plans.plant.job import (
    run_plant_alarms,
    run_plant_failure,
    run_plant_scaling,
    run_plant_split,
)
from millrace.plans.predictions.promotion import run_promotion_gate
from millrace.plans.records.experiment import run_experiment
from millrace.plans.records.validation import run_record_validation
from millrace.plans.retail.job import run_retail_star
from millrace.plans.retail.operational import run_typed_load
from millrace.plans.retail.refresh import run_monthly_refresh
from millrace.plans.sales.job import run_sales_forecast
from millrace.plans.shipping.deliveries import run_delivery_merge
from millrace.plans.shipping.ingest import (
    ingest_customers,
    ingest_shipments,
    ingest_unnumbered_shipments,
)
from millrace.plans.shipping.job import run_shipping_warehouse
from millrace.plans.shipping.printout import run_shipping_reports
from millrace.session import build_session
from millrace.sources.incremental import run_unused_files
from millrace.streaming.daily_cost import start_daily_cost
from millrace.streaming.features import start_rolling_features
from millrace.streaming.landing import start_landing
from millrace.streaming.monitor import start_monitor
from millrace.streaming.recent import start_recent_readings
from millrace.streaming.status_share import start_status_share
from millrace.streaming.weekly import start_weekly_windows

logger = logging.getLogger("millrace")

_ROWS_PER_PAGE = 1_000

JOBS: dict[str, Callable[..., object]] = {
    "query": run_query,
    "sql": run_warehouse_sql,
    "ingest-shipments": ingest_shipments,
    "ingest-unnumbered": ingest_unnumbered_shipments,
    "ingest-customers": ingest_customers,
    "merge-delivery": run_delivery_merge,
    "shipping-warehouse": run_shipping_warehouse,
    "shipping-reports": run_shipping_reports,
    "retail-load": run_typed_load,
    "retail-star": run_retail_star,
    "retail-refresh": run_monthly_refresh,
    "check-keys": run_key_check,
    "sales-forecast": run_sales_forecast,
    "validate-records": run_record_validation,
    "experiment": run_experiment,
    "promotion-gate": run_promotion_gate,
    "credit-split": run_credit_split,
    "credit-default": run_credit_default,
    "plant-split": run_plant_split,
    "plant-scale": run_plant_scaling,
    "plant-failure": run_plant_failure,
    "plant-alarms": run_plant_alarms,
    "compressor-train": run_compressor_training,
    "compressor-score": run_compressor_scoring,
    "compressor-retrain": run_compressor_retraining,
    "compressor-monitor": start_monitor,
    "stream-landing": start_landing,
    "stream-recent-readings": start_recent_readings,
    "stream-weekly-windows": start_weekly_windows,
    "stream-rolling-features": start_rolling_features,
    "stream-status-share": start_status_share,
    "stream-daily-cost": start_daily_cost,
    "unused-files": run_unused_files,
}


def _get_job_parameters(job: Callable[..., object]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job, eval_str=True).parameters.values()
        if param.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, job: Callable[..., object]) -> None:
    """Add one option per job parameter, expanding dataclass parameters into one option per field."""
    for param in _get_job_parameters(job):
        flag = f"--{param.name.replace('_', '-')}"
        param_type = param.annotation
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            required = param.default is param.empty
            parser.add_argument(
                flag,
                type=(typing.get_args(param_type) or [param_type])[0],
                nargs="+" if typing.get_origin(param_type) is list else None,
                required=required,
                default=None if required else param.default,
                help=None if required else "default: %(default)s",
            )


def _build_job_arguments(
    job: Callable[..., object], args: argparse.Namespace
) -> dict[str, object]:
    def resolve_value(param: inspect.Parameter) -> object:
        param_type = param.annotation
        return (
            param_type(**_build_job_arguments(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, param.name)
        )

    return {param.name: resolve_value(param) for param in _get_job_parameters(job)}


def _build_parser(
    program: str, jobs: Mapping[str, Callable[..., object]]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _run_until_stopped(query: StreamingQuery) -> None:
    """Block until the streaming query terminates. Ctrl-C or SIGTERM stops it; a restart resumes where it left off."""
    stop_requested = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_requested.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(timeout=1):
            if stop_requested.is_set():
                query.stop()
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def _print_all_rows(df: DataFrame) -> None:
    """Print all rows in order, fetching one partition at a time and aligning columns per page."""
    formatted_rows = (
        ["NULL" if value is None else str(value) for value in row]
        for row in df.toLocalIterator()
    )
    rows = itertools.chain([df.columns], formatted_rows)
    while page := list(itertools.islice(rows, _ROWS_PER_PAGE)):
        widths = [max(map(len, column)) for column in zip(*page)]
        for row in page:
            print("", *map(str.ljust, row, widths), "", sep="|")


def main(
    argv: Sequence[str] | None = None,
    program: str = "millrace",
    jobs: Mapping[str, Callable[..., object]] = JOBS,
) -> int:
    """Run the job named in `argv` and return the exit code: 0 on success, 1 on failure.

    A DataFrame result is printed in full. If it is written to `--output`, only the first rows are shown.
    """
    args = _build_parser(program, jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"{program} {args.job}")
    try:
        with explained(args.job):
            result = jobs[args.job](spark, **_build_job_arguments(jobs[args.job], args))
            if isinstance(result, StreamingQuery):
                _run_until_stopped(result)
            elif isinstance(result, DataFrame) and getattr(args, "output", None):
                result.show(truncate=False)
            elif isinstance(result, DataFrame):
                _print_all_rows(result)
    except JobError as error:
        logger.error("%s", error)
        return 1
    return 0
