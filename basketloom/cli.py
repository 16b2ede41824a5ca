"""Runs a job or a named query. `@FILE` stands for the arguments in that file, one per line."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from basketloom.jobs import chain, etl, outlook, produce, release, serve, train
from basketloom.model import DEFAULT_RANK, RANKING_SETTINGS, ModelSettings
from basketloom.operators.churn import ChurnSettings
from basketloom.operators.forecast import ForecastSettings
from basketloom.operators.recommend import DEFAULT_K
from basketloom.plans import named_queries
from basketloom.session import build_session
from basketloom.sources.requests import RequestSource
from basketloom.sources.sinks import Sink
from basketloom.sources.tables import Tables

_MAX_DISPLAY_ROWS = 100


def _settings(kind: type, args: argparse.Namespace):
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})


def _build_request_source(args: argparse.Namespace) -> RequestSource:
    return RequestSource(args.requests, args.request_format, args.files_per_batch)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expand the shoppers, stores and catalogue tables into feed files."""
    tables = Tables(spark, args.tables)
    produce.run_generate(
        *(tables[name] for name in ("shoppers", "stores", "catalogue")),
        output_path=args.output,
        seed=args.seed,
        per_customer=args.per_customer,
        window=_settings(produce.RunWindow, args),
    )


def _assemble(spark: SparkSession, args: argparse.Namespace) -> None:
    """Nest the txn_headers and basket_entries tables into feed files."""
    tables = Tables(spark, args.tables)
    produce.run_assemble(
        *(
            tables[name]
            for name in ("txn_headers", "basket_entries", "shoppers", "stores")
        ),
        output_path=args.output,
        set_aside_path=args.set_aside,
        window=_settings(produce.RunWindow, args),
    )


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn feed files into the pairs CSV, a product dictionary and a report."""
    report = etl.run_etl(
        spark,
        input_path=args.input,
        output_path=args.output,
        num_customers=args.customers,
        num_stores=args.stores,
        sim_length=args.sim_length,
        strict=args.strict,
    )
    report.orderBy("metric", "subject").show(_MAX_DISPLAY_ROWS, truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Factorise the pairs CSV into user and item factor text."""
    train.run_training(
        spark,
        input_path=args.input,
        users_path=args.users,
        items_path=args.items,
        quarantine_path=args.quarantine,
        settings=_settings(ModelSettings, args),
        single_file=args.single_file,
        strict=args.strict,
    )


def _rate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Factorise a Parquet table of customer_id, item_id and rating into user and item factor text."""
    ratings = spark.read.parquet(args.input)
    train.run_rating_training(
        ratings, output_path=args.output, settings=_settings(ModelSettings, args)
    )


def _serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a stream of user ids from saved factors."""
    serve.start_serving(
        spark,
        requests=_build_request_source(args),
        user_factors=args.users,
        item_factors=args.items,
        output_path=args.output,
        sink=args.sink,
        k=args.k,
        rank=args.rank,
        interval=args.interval,
        strict=args.strict,
        echo=args.echo,
    ).awaitTermination()


def _chain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ETL, training and serving in one go, resuming an earlier run."""
    answers = chain.run_pipeline(
        spark,
        input_path=args.input,
        requests=_build_request_source(args),
        output_path=args.output,
        settings=_settings(ModelSettings, args),
        k=args.k,
    )
    answers.show(_MAX_DISPLAY_ROWS, truncate=False)


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain on the archive, and publish the model to a registry if it beats the saved one on the feed."""
    tables = Tables(spark, args.tables)
    outcome = release.run_release(
        tables["receipts"],
        tables.feed_lines(),
        tables["catalogue"],
        tables.model(),
        output_path=args.output,
        registry_path=args.registry,
        settings=_settings(ModelSettings, args),
    )
    print(
        f"saved_hits={outcome.saved_hits} new_hits={outcome.new_hits} published={outcome.published}"
    )


def _forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each store's daily transactions from some origins, and show the backtest of all but the last."""
    receipts = Tables(spark, args.tables)["receipts"]
    settings = _settings(ForecastSettings, args)
    outlook.run_forecast(
        receipts, origins=args.origins, output_path=args.output, settings=settings
    ).backtest.show()


def _churn(spark: SparkSession, args: argparse.Namespace) -> None:
    """Estimate each buyer's risk of churn at some origins, and show the backtest of those whose outcome is known."""
    receipts = Tables(spark, args.tables)["receipts"]
    settings = _settings(ChurnSettings, args)
    outlook.run_churn(
        receipts, origins=args.origins, output_path=args.output, settings=settings
    ).backtest.show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = named_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _add_settings_args(command: argparse.ArgumentParser, defaults: object) -> None:
    for field in fields(defaults):
        reading = (
            {"action": argparse.BooleanOptionalAction}
            if field.type is bool
            else {"type": field.type}
        )
        flag = "--" + field.name.replace("_", "-")
        command.add_argument(
            flag,
            default=getattr(defaults, field.name),
            help="default: %(default)s",
            **reading,
        )


def _add_request_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--requests", required=True, help="a folder, or socket://HOST:PORT"
    )
    command.add_argument(
        "--request-format",
        default="text",
        help="the folder's file format (default: text)",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "-k",
        type=int,
        default=DEFAULT_K,
        help="items per answer (default: %(default)s)",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="basketloom", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    def add(run: Callable, *folders: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command

    generating = add(_generate, "tables", "output")
    generating.add_argument("--seed", type=int, default=42)
    generating.add_argument("--per-customer", type=int, default=10)
    _add_settings_args(generating, produce.RunWindow())

    _add_settings_args(
        add(_assemble, "tables", "output", "set-aside"), produce.RunWindow()
    )

    loading = add(_etl, "input", "output")
    loading.add_argument(
        "--customers",
        type=int,
        required=True,
        help="declared customers, non-buyers included",
    )
    loading.add_argument("--stores", type=int, required=True, help="declared stores")
    loading.add_argument(
        "--sim-length", type=float, required=True, help="days that the feed covers"
    )

    training = add(_train, "input", "users", "items", "quarantine")
    training.add_argument(
        "--single-file", action="store_true", help="write each side as one file"
    )
    _add_settings_args(training, ModelSettings())

    _add_settings_args(add(_rate, "input", "output"), ModelSettings())

    serving = add(_serve, "users", "items", "output")
    serving.add_argument("--rank", type=int, default=DEFAULT_RANK)
    serving.add_argument(
        "--interval", help="such as '5 seconds'; without it, stop once caught up"
    )
    serving.add_argument(
        "--echo", action="store_true", help="also print every answer on the console"
    )
    serving.add_argument(
        "--sink",
        type=Sink.parse,
        metavar="FORMAT[:TARGET]",
        help="such as console or json:FOLDER",
    )
    _add_request_args(serving)

    chaining = add(_chain, "input", "output")
    _add_request_args(chaining)
    _add_settings_args(chaining, RANKING_SETTINGS)

    _add_settings_args(add(_release, "tables", "output", "registry"), RANKING_SETTINGS)

    for run, defaults in ((_forecast, ForecastSettings()), (_churn, ChurnSettings())):
        predicting = add(run, "tables", "output")
        predicting.add_argument(
            "--origins",
            required=True,
            nargs="+",
            type=date.fromisoformat,
            metavar="YYYY-MM-DD",
        )
        _add_settings_args(predicting, defaults)

    querying = add(_query, "tables")
    querying.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; without it, show some rows",
    )

    for command in (loading, training, serving):
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line, and only then start Spark and run the command."""
    args = _build_parser().parse_args(arguments)
    args.run(SparkSession.getActiveSession() or build_session(), args)
