"""The command line: `python -m loanbook <job> ...`.

The exit status is 0 on success, 1 if a data-quality check failed, 2 for unusable arguments or input,
and 3 if the job itself failed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from loanbook.errors import InputError
from loanbook.operators.ordered import with_row_numbers
from loanbook.operators.profiling import profile_text_columns
from loanbook.operators.regression import Regression
from loanbook.plans.ingest.inference import INFERENCE_ROWS, scan_typed_csv
from loanbook.plans.ingest.load import SAMPLE_SIZE, SEED, LoadSettings, load_raw
from loanbook.plans.ingest.rejects import quarantine_records
from loanbook.plans.loans import MATURITY_YEARS, parse_and_classify_loans
from loanbook.plans.profiling.explore import explore
from loanbook.plans.profiling.files import profile_files
from loanbook.plans.quality.declared import run_rules
from loanbook.plans.quality.rules import quarantine
from loanbook.plans.scoring import default_risk, pricing, provision
from loanbook.plans.scoring.predictors import with_predictors
from loanbook.plans.scoring.scorecard import Scorecard, train_scorecard
from loanbook.plans.warehouse import facts, models
from loanbook.plans.warehouse.build import build
from loanbook.plans.warehouse.dashboard import publish_dashboard
from loanbook.plans.warehouse.refresh import RETRIES, RETRY_DELAY_SECONDS, refresh
from loanbook.plans.warehouse.store import RAW_TABLE, Warehouse
from loanbook.plans.warehouse.validate import list_violations, validate
from loanbook.session import get_session
from loanbook.sources import folders
from loanbook.sources.csv_files import stream_file_paths, scan_csv
from loanbook.sources.tables import Destination, publish_table, replace_table
from loanbook.streaming import loan_states, monitors
from loanbook.streaming.files import ingest_files
from loanbook.streaming.runner import FILES_PER_BATCH, stream_reports

logger = logging.getLogger(__name__)

OK, CHECK_FAILED, BAD_INPUT, JOB_FAILED = range(4)
SHOWN_ROWS, PROFILE_ROWS = 50, 1_000

QUERY_PACKAGES = (
    "plans.ingest",
    "plans.warehouse",
    "plans.quality",
    "plans.profiling",
    "plans.reports",
    "plans.history",
    "plans.scoring",
    "streaming",
)
TRAINERS = {
    "default": default_risk.train_default_model,
    "recovery": provision.train_recovery_model,
    "rate": pricing.train_rate_model,
    "scorecard": train_scorecard,
}
REPORT_STREAMS = {
    "latest-states": loan_states.latest_states,
    "default-rates": loan_states.default_rates,
    "issuance": monitors.issuance_trend,
    "quality": monitors.quality_monitor,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the `queries` modules, by name."""
    modules = [
        import_module(f"loanbook.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("loanbook").setLevel(logging.INFO)
    try:
        return args.job(args) or OK
    except InputError as error:
        logger.error("%s", error)
        return BAD_INPUT
    except Exception:
        logger.exception("The job failed")
        return JOB_FAILED


def _refresh(args: argparse.Namespace) -> int:
    """Load the loan files, build the star schema and check it."""
    settings = _build_load_settings(args)
    return _get_exit_code(
        refresh(
            _get_warehouse(args),
            args.source,
            settings,
            args.full_refresh,
            args.retries,
            args.retry_delay,
        )
    )


def _load(args: argparse.Namespace) -> None:
    """Replace the raw table with a sample of the matured loans in the loan files."""
    load_raw(
        get_session(),
        args.source,
        _get_warehouse(args).path(RAW_TABLE),
        _build_load_settings(args),
    )


def _publish(args: argparse.Namespace) -> int:
    """Replace the destination's copy of a raw table, and compare the copy's control totals with its own."""
    raw = _read_raw_table(args)
    destination = _get_destination(args)
    if destination and destination.location:
        folders.require_disjoint_paths(get_session(), args.raw, destination.location)
    copy = publish_table(raw, destination)
    if (
        copy is not None
        and profile_text_columns(copy).collect() != profile_text_columns(raw).collect()
    ):
        logger.error("The copy differs from the table; check the destination's options")
        return CHECK_FAILED
    return OK


def _build(args: argparse.Namespace) -> None:
    """Build the star schema from a raw table."""
    warehouse = _get_warehouse(args)
    build(
        warehouse,
        _read_table(args.raw) if args.raw else warehouse.read(RAW_TABLE),
        args.full_refresh,
    )


def _validate(args: argparse.Namespace) -> int:
    """Run the standard checks on a stored warehouse."""
    return _get_exit_code(validate(_get_warehouse(args), args.report))


def _violations(args: argparse.Namespace) -> None:
    """List the rows and values that fail the standard checks of a stored warehouse."""
    _show({"violations": list_violations(_get_warehouse(args), args.output)})


def _dashboard(args: argparse.Namespace) -> None:
    """Replace the dashboard tables from a stored warehouse."""
    publish_dashboard(_get_warehouse(args), args.output)


def _upsert(args: argparse.Namespace) -> None:
    """Merge a raw table into a fact table by loan id."""
    facts.open_upsert_fact(get_session(), args.output).merge(
        models.fct_loans(models.stg_loans(_read_raw_table(args)))
    )


def _check(args: argparse.Namespace) -> int:
    """Run the checks declared in a rules table."""
    return _get_exit_code(run_rules(_read_table(args.rules), _read_raw_table(args)))


def _quarantine(args: argparse.Namespace) -> None:
    """Split a raw table into clean and quarantined loans."""
    quarantine(_read_raw_table(args), args.output)


def _explore(args: argparse.Namespace) -> None:
    """Profile a raw table and store the findings."""
    _show(explore(_read_raw_table(args, numbered=True), args.output))


def _profile(args: argparse.Namespace) -> None:
    """Profile loan files, or just their first records, without loading them."""
    _show(profile_files(get_session(), args.source, args.limit), PROFILE_ROWS)


def _convert(args: argparse.Namespace) -> None:
    """Store CSV files as a table with inferred column types."""
    folders.require_disjoint_paths(get_session(), args.source, args.output)
    replace_table(
        scan_typed_csv(get_session(), args.source, args.inference_rows), args.output
    )


def _sift(args: argparse.Namespace) -> None:
    """Split damaged loan files into sound records and rejects, each with its file, line and reason."""
    _show(
        {
            "record_counts": quarantine_records(
                get_session(), args.source, args.output
            )["record_counts"]
        }
    )


def _train(args: argparse.Namespace) -> None:
    """Learn a model from a raw table and store it."""
    TRAINERS[args.kind](_read_loans(args), args.output)


def _score(args: argparse.Namespace) -> None:
    """Apply a stored model to a raw table."""
    path = folders.child(args.model, "model")
    applicants = with_predictors(_read_loans(args), "row_no")
    if args.kind == "scorecard":
        scored = Scorecard.load(get_session(), path).score(applicants)
    else:
        scored = applicants.selectExpr(
            "*", f"{Regression.load(get_session(), path).prediction} AS prediction"
        )
    scored.write.parquet(args.output)


def _stream(args: argparse.Namespace) -> None:
    """Keep tables current from arriving loan files or reports."""
    if args.kind == "files":
        job = ingest_files(
            stream_file_paths(get_session(), args.source, args.files_per_batch),
            args.output,
        )
    else:
        reports = stream_reports(get_session(), args.source, args.files_per_batch)
        if args.kind in REPORT_STREAMS:
            job = REPORT_STREAMS[args.kind](reports, args.output)
        elif args.kind == "alerts" and args.book:
            job = loan_states.new_default_alerts(
                reports, _read_table(args.book), args.output
            )
        elif args.book and args.model:
            model = Regression.load(get_session(), folders.child(args.model, "model"))
            job = loan_states.new_loan_scores(
                reports, _read_table(args.book), model, args.output
            )
        else:
            raise InputError(
                "alerts and scores need the standing --book, and scores a default --model too"
            )
    job.start(args.every).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a named query on the tables of a data folder."""
    result = discover_queries()[args.name](get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(SHOWN_ROWS, truncate=False)


def _queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _show(tables: Mapping[str, DataFrame], rows: int = SHOWN_ROWS) -> None:
    for name, table in tables.items():
        print(name)
        table.show(rows, truncate=False)


def _get_exit_code(report: DataFrame) -> int:
    outcomes = sorted(report.collect())
    for outcome in outcomes:
        print("  ".join(f"{name}={value}" for name, value in outcome.asDict().items()))
    return OK if all(outcome.status == "pass" for outcome in outcomes) else CHECK_FAILED


def _read_table(path: str) -> DataFrame:
    if not folders.exists(get_session(), path):
        raise InputError(f"there is no table at {path}")
    return get_session().read.parquet(path)


def _read_raw_table(args: argparse.Namespace, numbered: bool = False) -> DataFrame:
    if args.csv:
        return scan_csv(get_session(), args.raw, schema=None, numbered=numbered)
    raw = _read_table(args.raw)
    return with_row_numbers(raw) if numbered and "row_no" not in raw.columns else raw


def _read_loans(args: argparse.Namespace) -> DataFrame:
    return parse_and_classify_loans(_read_raw_table(args, numbered=True))


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), args.warehouse, args.database)


def _get_destination(args: argparse.Namespace) -> Destination | None:
    if args.publish_to or args.publish_option:
        return Destination(
            args.publish_format, args.publish_to, dict(args.publish_option)
        )
    return Destination.from_settings(get_session())


def _build_load_settings(args: argparse.Namespace) -> LoadSettings:
    return LoadSettings(
        maturity_years=args.maturity_years,
        sample_size=args.sample_size,
        seed=args.seed,
        loaded_at=args.loaded_at,
        destination=_get_destination(args),
        columns_from_header=args.columns_from_header,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        options = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=shared
        )
        options.set_defaults(job=job)
        return options

    warehouse, loading, copying, building, raw, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse folder")
    warehouse.add_argument(
        "--database", default=Warehouse.database, help="its name in the Spark catalog"
    )
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument("--source", required=True, help="a CSV file, folder or glob")
    loading.add_argument("--maturity-years", type=int, default=MATURITY_YEARS)
    loading.add_argument(
        "--sample-size", type=int, default=SAMPLE_SIZE, help="0 keeps all matured loans"
    )
    loading.add_argument("--seed", type=int, default=SEED)
    loading.add_argument(
        "--loaded-at",
        type=datetime.fromisoformat,
        help="the load time to stamp; by default now",
    )
    loading.add_argument(
        "--columns-from-header",
        action="store_true",
        help="accept extra or reordered columns",
    )
    copying.add_argument("--publish-to", help="where a copy of the raw table goes")
    copying.add_argument(
        "--publish-format", default="json", help="the copy's Spark data source"
    )
    copying.add_argument(
        "--publish-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    building.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the fact instead of extending it",
    )
    raw.add_argument("--raw", required=True, help="a raw loan table in Parquet")
    raw.add_argument("--csv", action="store_true", help="--raw names CSV files instead")
    output.add_argument("--output", required=True, help="the folder to store to")

    options = command(_refresh, warehouse, files, loading, copying, building)
    options.add_argument("--retries", type=int, default=RETRIES)
    options.add_argument(
        "--retry-delay", type=float, default=RETRY_DELAY_SECONDS, metavar="SECONDS"
    )
    command(_load, warehouse, files, loading, copying)
    command(_publish, raw, copying)
    command(_build, warehouse, building).add_argument(
        "--raw", help="by default the warehouse's own raw table"
    )
    command(_validate, warehouse).add_argument(
        "--report", help="by default check_report in the warehouse"
    )
    command(_violations, warehouse).add_argument(
        "--output", help="by default check_violations in the warehouse"
    )
    command(_dashboard, warehouse).add_argument(
        "--output", help="by default dashboard in the warehouse"
    )
    command(_upsert, raw, output)
    command(_check, raw).add_argument(
        "--rules", required=True, help="the rules table in Parquet"
    )
    command(_quarantine, raw, output)
    command(_explore, raw, output)
    command(_profile, files).add_argument(
        "--limit", type=int, help="read only so many records"
    )
    command(_convert, files, output).add_argument(
        "--inference-rows", type=int, default=INFERENCE_ROWS
    )
    command(_sift, files, output)
    command(_train, raw, output).add_argument("kind", choices=TRAINERS)

    options = command(_score, raw, output)
    options.add_argument("kind", choices=TRAINERS)
    options.add_argument(
        "--model", required=True, help="the folder that `train` stored to"
    )

    options = command(_stream, output)
    options.add_argument("kind", choices=["files", "alerts", "scores", *REPORT_STREAMS])
    options.add_argument(
        "--source", required=True, help="the folder in which files arrive"
    )
    options.add_argument(
        "--book", help="the raw table of standing loans, for alerts and scores"
    )
    options.add_argument(
        "--model", help="the folder that `train default` stored to, for scores"
    )
    options.add_argument(
        "--every", help="keep running at this interval, like '1 minute'"
    )
    options.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    options = command(_query)
    options.add_argument("name", choices=discover_queries(), metavar="name")
    options.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    options.add_argument(
        "--output", help="a new folder for the result; by default its start is shown"
    )
    command(_queries)
    return parser
