"""Command-line interface with one subcommand per job. Options are generated from each job's signature."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spotgauge.jobs import (
    archive,
    capacity_watch,
    delivery,
    ensemble,
    feed_scoring,
    foreign_files,
    history,
    ingest,
    moments,
    monitor,
    ordered,
    price_backtest,
    production,
    regional_risk,
    risk_classifier,
    sketches,
)
from spotgauge.plans.catalog import QUERIES
from spotgauge.session import build_session
from spotgauge.sources.files import Location
from spotgauge.sources.sinks import OutputFolder
from spotgauge.sources.tables import Paths
from spotgauge.streaming import alarms, closed_days, prices, regional, switching
from spotgauge.streaming.feed import Feed, FeedJob

JOBS: dict[str, Callable[..., DataFrame]] = {
    "import-prices": archive.import_prices,
    "import-events": archive.import_events,
    "start-archive": archive.start_archive,
    "extend-archive": archive.extend_archive,
    "load-prices": ingest.load_price_folder,
    "load-calendars": ingest.load_calendar_folder,
    "load-foreign-prices": foreign_files.load_prices,
    "load-foreign-calendars": foreign_files.load_calendars,
    "load-delivery": delivery.load_folders,
    "clean": history.write_valid_prices,
    "start-history": history.start_history,
    "merge-feed": history.merge_feed,
    "start-ordered": ordered.start,
    "extend-ordered": ordered.add_folder,
    "reorganize-ordered": ordered.reorganize,
    "ordered-features": ordered.spot_features,
    "ordered-training-features": ordered.production_features,
    "start-moments": moments.start_moments,
    "refresh-moments": moments.add_feed,
    "start-percentiles": sketches.start_percentiles,
    "refresh-percentiles": sketches.add_feed,
    "regional-risk": regional_risk.run,
    "lookup": regional_risk.lookup,
    "monitor": monitor.run,
    "save-context": capacity_watch.save_context,
    "find-episodes": capacity_watch.find_episodes,
    "price-backtest": price_backtest.run,
    "risk-classifier": risk_classifier.run,
    "train-price-model": feed_scoring.train_price_model,
    "forecast-prices": feed_scoring.forecast_prices,
    "train-risk-models": feed_scoring.train_risk_models,
    "score-risk": feed_scoring.score_risk,
    "train-outlier-detector": feed_scoring.train_outlier_detector,
    "score-anomalies": feed_scoring.score_anomalies,
    "train": production.run,
    "score-feed": production.score_feed,
    "decide": ensemble.decide,
    "refresh-all": ensemble.refresh_all,
}

STREAMS: dict[str, type[FeedJob]] = {
    "stream-ingest": prices.FeedIngest,
    "stream-daily-prices": prices.DailyPoolPrices,
    "stream-latest-prices": prices.LatestPoolPrice,
    "stream-features": prices.ProductionFeatures,
    "stream-breaches": alarms.ControlBreaches,
    "stream-episodes": alarms.CapacityEpisodes,
    "stream-regional-risk": regional.DailyRegionalRisk,
    "stream-alerts": regional.RiskAlerts,
    "stream-closed-days": closed_days.ClosedDayRisk,
    "stream-switching": switching.SwitchingMoves,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    Paths: {"nargs": "+", "metavar": "PATH"},
    Paths | None: {"nargs": "+", "metavar": "PATH"},
    int: {"type": int},
    bool: {"action": "store_true"},
    dt.date: {"type": dt.date.fromisoformat},
    dt.date | None: {"type": dt.date.fromisoformat},
}


def _get_job_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(target).parameters.values()
        if parameter.name != "spark"
    ]


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, target: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(target)
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    _add_options(command, target)
    return command


def _add_options(command: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_job_parameters(target):
        kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        option = f"--{parameter.name.replace('_', '-')}"
        command.add_argument(
            option, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spotgauge", description="Price and capacity-risk analytics for spot pools."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    for name, job_type in STREAMS.items():
        command = _add_command(subparsers, name, job_type)
        _add_options(command, Feed)
        command.add_argument(
            "--interval", help='such as "1 minute"; without it, catch up and stop'
        )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", metavar="NAME", required=True
    )
    for name, query in QUERIES.items():
        _add_command(query_subparsers, name, query).add_argument(
            "--output", help="write the result under this folder"
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its main result."""

    def get_kwargs(target: Callable) -> dict[str, object]:
        return {
            parameter.name: getattr(options, parameter.name)
            for parameter in _get_job_parameters(target)
        }

    if options.command in JOBS:
        job = JOBS[options.command]
        return job(spark, **get_kwargs(job))
    if options.command in STREAMS:
        job_type = STREAMS[options.command]
        stream = job_type(spark, **get_kwargs(job_type))
        stream.start(Feed(**get_kwargs(Feed)), options.interval).awaitTermination()
        return stream.result()
    query = QUERIES[options.name]
    result = query(spark, **get_kwargs(query))
    return (
        OutputFolder(Location(spark, options.output)).table(options.name, result)
        if options.output
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(level=logging.WARNING)
    options = build_parser().parse_args(argv)
    with build_session() as spark:
        run(spark, options).show(truncate=False)
