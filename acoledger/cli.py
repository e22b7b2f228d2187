"""Command-line interface: ``python -m acoledger COMMAND ...``.

The exit status is 0 for success, 1 for a failed run or error findings, and 2 for bad arguments.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from acoledger.audits import gate
from acoledger.audits.suite import ALL_CHECKS, run_checks
from acoledger.jobs import JOBS, describe_jobs
from acoledger.plans.build import ENVIRONMENTS, build, environment_dir
from acoledger.plans.exposure import register_in_catalog
from acoledger.plans.ledger import Ledger, validate_cap
from acoledger.plans.published import create_layered_ledger, create_published_ledger
from acoledger.plans.rebuild import SELECTORS, rebuild, rebuild_report
from acoledger.plans.settings import Changes, stored_ledger
from acoledger.plans.status import build_status
from acoledger.session import start_session
from acoledger.sources.delivery import load_delivery
from acoledger.sources.raw import FORMATS, RawTables
from acoledger.sources.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

_MAX_REPORT_ROWS = 100


def _parse_cap(text: str) -> float:
    try:
        return validate_cap(float(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_location(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("a location must not be blank")
    return text


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_group = settings_parser.add_argument_group(
        "settings",
        "A command that starts from a published build keeps those that are not given.",
    )
    settings_group.add_argument(
        "--input", type=_parse_location, help="folder or database of the raw tables"
    )
    settings_group.add_argument(
        "--input-format", choices=FORMATS, help="parquet unless stated"
    )
    settings_group.add_argument(
        "--lookups", type=_parse_location, help="folder of replacement lookup CSV files"
    )
    settings_group.add_argument("--aco-id", help="the ACO of input rows that name none")
    settings_group.add_argument(
        "--cap", type=_parse_cap, help="risk score cap, 0.03 unless stated"
    )

    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument("environment", choices=ENVIRONMENTS)
    target_parser.add_argument(
        "--output", required=True, type=_parse_location, help="root of the built tables"
    )

    parser = argparse.ArgumentParser(prog="acoledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    build_parser = subparsers.add_parser(
        "build", parents=[target_parser, settings_parser], help="publish a new version"
    )
    build_parser.add_argument(
        "--select",
        nargs="+",
        choices=SELECTORS,
        metavar="NAME",
        help="only these layers, groups or tables, and their dependents: %(choices)s",
    )
    build_parser.add_argument(
        "--no-dependents", action="store_true", help="leave the dependents out"
    )
    build_parser.set_defaults(run=_cmd_build)

    test_parser = subparsers.add_parser(
        "test", parents=[target_parser, settings_parser], help="audit the built tables"
    )
    test_parser.add_argument("--only", nargs="+", choices=ALL_CHECKS, metavar="CHECK")
    test_parser.add_argument(
        "--findings", type=_parse_location, help="folder for the offending rows"
    )
    test_parser.set_defaults(run=_cmd_test)

    status_parser = subparsers.add_parser(
        "status", parents=[target_parser], help="list the runs and the tables"
    )
    status_parser.add_argument(
        "--version", type=int, help="an earlier version, not the latest"
    )
    status_parser.set_defaults(run=_cmd_status)

    restore_parser = subparsers.add_parser(
        "restore", parents=[target_parser], help="return to an earlier version"
    )
    restore_parser.add_argument("--version", required=True, type=int)
    restore_parser.set_defaults(run=_cmd_restore)

    release_parser = subparsers.add_parser(
        "release",
        parents=[settings_parser],
        help="release audited facts and quarantine the rest",
    )
    release_parser.add_argument(
        "--output", required=True, type=_parse_location, help="folder of the releases"
    )
    release_parser.set_defaults(run=_cmd_release)

    load_parser = subparsers.add_parser(
        "load", help="load delivered sheet files into the raw layer"
    )
    load_parser.add_argument("--delivery", required=True, type=_parse_location)
    load_parser.add_argument("--raw", required=True, type=_parse_location)
    load_parser.set_defaults(run=_cmd_load)

    run_parser = subparsers.add_parser(
        "run",
        parents=[settings_parser],
        help="run one job",
        epilog=describe_jobs(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of those listed below"
    )
    run_parser.add_argument(
        "--published", type=_parse_location, help="a build's folder to read tables from"
    )
    run_parser.add_argument(
        "--model", type=_parse_location, help="where a job that fits a model saves it"
    )
    run_parser.add_argument(
        "--output", required=True, type=_parse_location, help="new folder for the rows"
    )
    run_parser.set_defaults(run=_cmd_run)
    return parser


def _get_config_overrides(args: argparse.Namespace) -> Changes:
    return Changes(args.cap, args.lookups, args.input, args.input_format, args.aco_id)


def _create_ledger(
    spark: SparkSession, args: argparse.Namespace, base_version: Version | None = None
) -> Ledger:
    """Create a ledger with CLI overrides applied to the settings of ``base_version`` or the defaults."""
    base_ledger = (
        stored_ledger(base_version)
        if base_version
        else Ledger(RawTables(spark, args.input))
    )
    return _get_config_overrides(args).applied_to(base_ledger)


def _get_builds_folder(
    spark: SparkSession, args: argparse.Namespace
) -> VersionedFolder:
    return VersionedFolder(spark, environment_dir(args.output, args.environment))


def _show_report(report_df: DataFrame) -> None:
    report_df.orderBy(*report_df.columns).show(_MAX_REPORT_ROWS, truncate=False)


def _cmd_build(spark: SparkSession, args: argparse.Namespace) -> int:
    if args.select:
        target_dir = environment_dir(args.output, args.environment)
        rebuilt_version = rebuild(
            spark,
            target_dir,
            args.select,
            _get_config_overrides(args),
            not args.no_dependents,
        )
        register_in_catalog(
            rebuilt_version, stored_ledger(rebuilt_version).raw, args.environment
        )
        _show_report(rebuild_report(rebuilt_version))
    else:
        _show_report(build(_create_ledger(spark, args), args.environment, args.output))
    return 0


def _cmd_status(spark: SparkSession, args: argparse.Namespace) -> int:
    builds_folder = _get_builds_folder(spark, args)
    builds_folder.history().orderBy("run", ascending=False).show(
        _MAX_REPORT_ROWS, truncate=False
    )
    _show_report(build_status(builds_folder.open(args.version)))
    return 0


def _cmd_restore(spark: SparkSession, args: argparse.Namespace) -> int:
    restored_version = _get_builds_folder(spark, args).restore(args.version)
    register_in_catalog(
        restored_version, stored_ledger(restored_version).raw, args.environment
    )
    _show_report(build_status(restored_version))
    return 0


def _cmd_release(spark: SparkSession, args: argparse.Namespace) -> int:
    report_df = gate.build_release_report(
        gate.publish_release(_create_ledger(spark, args), args.output)
    )
    _show_report(report_df.filter("error_rows > 0"))
    return 0


def _cmd_test(spark: SparkSession, args: argparse.Namespace) -> int:
    latest_version = _get_builds_folder(spark, args).open()
    ledger = create_published_ledger(
        _create_ledger(spark, args, latest_version), latest_version
    )
    checks = {name: ALL_CHECKS[name] for name in args.only or ALL_CHECKS}
    report_df = run_checks(ledger, checks, args.findings)
    _show_report(report_df)
    return 0 if report_df.filter("status = 'error'").isEmpty() else 1


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> int:
    _show_report(load_delivery(spark, args.delivery, args.raw))
    return 0


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> int:
    base_version = (
        VersionedFolder(spark, args.published).open() if args.published else None
    )
    ledger = _create_ledger(spark, args, base_version)
    source = create_layered_ledger(ledger, base_version) if base_version else ledger
    job = JOBS[args.job]
    available_kwargs = {"published_dir": args.published, "model_path": args.model}
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    job(spark, source, **job_kwargs).write.parquet(args.output)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    has_base_version = args.run is _cmd_test or any(
        vars(args).get(name) for name in ("select", "published")
    )
    if "input" in args and not (args.input or has_base_version):
        parser.error("--input is required")
    try:
        return args.run(start_session(), args)
    except Exception:
        log.exception("the run failed")
        return 1
