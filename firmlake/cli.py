"""Build, inspect and query a lake from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake.errors import FirmlakeError
from firmlake.functions.text import UTF_8
from firmlake.history import companies as company_history
from firmlake.history import partners as partner_history
from firmlake.history import periods
from firmlake.history import targets as target_history
from firmlake.market import partners, segments, sketches, targets
from firmlake.matching import company_names, identity, partner_names
from firmlake.models import clustering, shell_companies, size_codes
from firmlake.network import associates, groups, ownership
from firmlake.operators.profile import DEFAULT_RULE, ProfileRule
from firmlake.plans import (
    bronze,
    gold,
    gold_history,
    medallion,
    merges,
    retention,
    silver,
    snapshots,
)
from firmlake.plans.lake import Lake
from firmlake.quality import (
    bronze_audit,
    deduplication,
    gold_audit,
    profiling,
    validation,
)
from firmlake.schemas import COMPANY_CATEGORY, PARTNER_CATEGORY
from firmlake.session import build_session
from firmlake.sources.archives import ENCODINGS
from firmlake.sources.landing import get_ledger_states, list_folder
from firmlake.sources.scratch import scratch_scope
from firmlake.sources.tables import checked_batch_id, new_batch_id

_JOB_MODULES = (
    *(bronze, silver, gold, medallion, snapshots, merges, gold_history, retention),
    *(bronze_audit, validation, deduplication, profiling, gold_audit),
    *(targets, segments, partners, sketches),
    *(company_history, periods, partner_history, target_history),
    *(ownership, associates, groups),
    *(company_names, partner_names, identity),
    *(size_codes, clustering, shell_companies),
)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs by name: public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 on a ``FirmlakeError`` so that a scheduler can retry."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("firmlake").setLevel(logging.INFO)
    try:
        args.command(args)
    except FirmlakeError as error:
        print(f"firmlake: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(args: argparse.Namespace) -> None:
    """Ingest new archives, then replace and publish Silver and Gold."""
    lake = _build_lake(args)
    options = medallion.RunOptions(args.strict, args.encoding, args.header, _rule(args))
    _print_batch_summary(
        medallion.run(
            lake, list_folder(lake.spark, args.landing), args.batch_id, options
        )
    )


def _bronze(args: argparse.Namespace) -> None:
    """Ingest new archives into Bronze only."""
    lake = _build_lake(args)
    files = list_folder(lake.spark, args.landing)
    result = bronze.ingest(
        lake, files, args.batch_id, strict=args.strict, encoding=args.encoding
    )
    _print_batch_summary(result.accepted(lake))


def _companies(args: argparse.Namespace) -> None:
    """Replace and publish only the Silver company table."""
    medallion.load_silver(
        _build_lake(args), COMPANY_CATEGORY, args.batch_id, args.header
    )


def _partners(args: argparse.Namespace) -> None:
    """Replace and publish only the Silver partner table."""
    medallion.load_silver(
        _build_lake(args), PARTNER_CATEGORY, args.batch_id, args.header
    )


def _gold(args: argparse.Namespace) -> None:
    """Replace and publish only Gold, using the stored Silver tables."""
    medallion.load_gold(_build_lake(args), args.batch_id, _rule(args))


def _expired(args: argparse.Namespace) -> None:
    """List the paths of expired Bronze batches and Silver versions, in deletion order."""
    cutoff = datetime.fromisoformat(args.bronze_from)
    policy = retention.Retention(
        args.silver_from, cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
    )
    for decision in retention.plan_retention(_build_lake(args), policy):
        if not decision.is_kept:
            print(*decision.paths, sep="\n")


def _print_batch_summary(result: bronze.Ingested) -> None:
    counts = f"{result.consumed} archives consumed, {result.broken} broken, {result.pending} pending"
    print(f"batch {result.batch_id}: {counts}")


def _rebuild(args: argparse.Namespace) -> None:
    """Rebuild and publish Silver and Gold from the latest Bronze batches."""
    lake = _build_lake(args)
    options = medallion.RunOptions(
        encoding=args.encoding, header=args.header, rule=_rule(args)
    )
    if args.text_files:
        medallion.rebuild_from_text(lake, args.text_files, args.batch_id, options)
    else:
        medallion.rebuild(lake, args.batch_id, options)
    print(f"batch {args.batch_id}: Silver and Gold rebuilt")


def _roll_back(args: argparse.Namespace) -> None:
    """Roll back the published Silver and Gold tables to an earlier batch id."""
    medallion.roll_back(_build_lake(args), args.as_of)
    print(f"serving the tables as of {args.as_of}")


def _discover(args: argparse.Namespace) -> None:
    """List the archives in the landing directory with their ingestion status."""
    lake = _build_lake(args)
    _write_or_show(
        get_ledger_states(list_folder(lake.spark, args.landing), lake.ledger.read()),
        args,
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL query against empresa, socio and gold_empresas."""
    lake = _build_lake(args)
    lake.publish()
    _write_or_show(lake.spark.sql(args.statement), args)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in discover_jobs().items():
        print(f"{name}\n    {' '.join(inspect.getdoc(job).split())}")


def _run(args: argparse.Namespace) -> None:
    """Run a job on a directory of tables."""
    job = discover_jobs()[args.job]
    if args.root:
        if "root" not in inspect.signature(job).parameters:
            raise FirmlakeError(f"{args.job} keeps no tables of its own; use --output")
        job = partial(job, root=args.root)
    spark = build_session(args.master)
    with scratch_scope(spark):
        _write_or_show(job(spark, args.data_dir), args)


def _build_lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(args.master), args.root, args.database)


def _rule(args: argparse.Namespace) -> ProfileRule:
    return ProfileRule(
        args.foreign_column, args.foreign_marker, args.size_code, args.partner_threshold
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    lake, landing, batch, encoding, header, rule, strict, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    lake.add_argument("--root", required=True, help="the lake's folder")
    lake.add_argument("--database", help="catalog database to publish in")
    landing.add_argument(
        "--landing", required=True, help="folder that the archives arrive in"
    )
    batch.add_argument(
        "--batch-id",
        type=checked_batch_id,
        default=new_batch_id(),
        help="repeat it to retry a run",
    )
    encoding.add_argument("--encoding", choices=ENCODINGS, default=UTF_8)
    header.add_argument("--header", action=argparse.BooleanOptionalAction, default=True)
    rule.add_argument("--foreign-column", default=DEFAULT_RULE.foreign_column)
    rule.add_argument("--foreign-marker", default=DEFAULT_RULE.foreign_marker)
    rule.add_argument("--size-code", default=DEFAULT_RULE.size_code)
    rule.add_argument(
        "--partner-threshold", type=int, default=DEFAULT_RULE.partner_threshold
    )
    strict.add_argument(
        "--strict", action="store_true", help="refuse a partly broken delivery"
    )
    output.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="firmlake", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command(
        "refresh", _refresh, landing, lake, batch, encoding, header, rule, strict
    )
    add_command("bronze", _bronze, landing, lake, batch, encoding, strict)
    add_command("companies", _companies, lake, batch, header)
    add_command("partners", _partners, lake, batch, header)
    add_command("gold", _gold, lake, batch, rule)
    rebuild = add_command("rebuild", _rebuild, lake, batch, encoding, header, rule)
    rebuild.add_argument(
        "--text-files", help="folder of <category>_*.csv to use instead of Bronze"
    )
    add_command("roll-back", _roll_back, lake).add_argument("--as-of", required=True)
    expired = add_command("expired", _expired, lake)
    expired.add_argument(
        "--silver-from", required=True, help="earliest batch id to read as of"
    )
    expired.add_argument(
        "--bronze-from", required=True, help="earliest UTC landing time to keep"
    )
    add_command("discover", _discover, landing, lake, output)
    add_command("sql", _sql, lake, output).add_argument("statement")
    add_command("jobs", _jobs)
    run = add_command("run", _run, output)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data_dir")
    run.add_argument(
        "--root", help="where the job keeps its tables; by default a scratch folder"
    )
    return parser
