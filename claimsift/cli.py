"""The command line: one subcommand per job, ending with status 0 on success and 1 on failure."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimsift.display import format_report
from claimsift.errors import SPARK_ERRORS, ClaimsiftError, VerificationFailed
from claimsift.functions.csv_text import Dialect
from claimsift.layouts import BROKER_COLUMNS, CLAIM_SCHEMA, MOTOR_FILE_SCHEMA
from claimsift.models.fraud_score import fit_fraud_model
from claimsift.operators.counting import count_by_keys
from claimsift.plans import (
    exact_copy,
    landing,
    loading,
    merging,
    profiling,
    publishing,
    repairing,
    scoring,
    versioning,
)
from claimsift.queries.catalog import all_queries
from claimsift.scratch import checkpoint
from claimsift.session import start_session
from claimsift.sources import headers
from claimsift.sources.csv_files import read_text_columns
from claimsift.sources.file_stats import file_stats
from claimsift.sources.inference import stray_values
from claimsift.sources.keyed_table import KeyedTable
from claimsift.storage import require_no_overlap
from claimsift.streaming import intake, running_reports
from claimsift.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

RUNNING_REPORTS = {
    "fraud-distribution": running_reports.keep_fraud_distribution,
    "top-categories": running_reports.keep_top_categories,
    "daily-amounts": running_reports.keep_daily_amounts,
    "latest-claims": running_reports.keep_latest_claims,
}


def _write_or_show(result: DataFrame, output: str | None = None) -> None:
    """Write all of a result to a new Parquet table, or else show its first rows."""
    if output is None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    else:
        result.write.parquet(output)


def _resolve_schema(args: Namespace, default: StructType) -> StructType:
    return StructType.fromDDL(args.schema) if args.schema else default


def _await_queries(*queries: StreamingQuery) -> None:
    """Wait for streams to end. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def land(spark: SparkSession, args: Namespace) -> None:
    """Copy the first CSV dataset that exists over the target, and verify the copy."""
    _write_or_show(
        landing.land(spark, args.candidates, args.target, args.dialect).receipt()
    )


def land_exact(spark: SparkSession, args: Namespace) -> None:
    """Copy any files byte for byte, and replace the target once the copy is verified."""
    _write_or_show(
        exact_copy.land_exact_copy(spark, args.source, args.target), args.output
    )


def profile(spark: SparkSession, args: Namespace) -> None:
    """Load, clean and profile the first CSV dataset that has records, and save the results."""
    result = profiling.profile_dataset(
        spark, args.candidates, args.output, args.null_values, args.dialect
    )
    print(format_report(result.report))


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Save a summary of each CSV dataset; run it again to resume."""
    datasets = {path.rstrip("/").rpartition("/")[2]: path for path in args.datasets}
    if len(datasets) < len(args.datasets):
        raise ClaimsiftError("the datasets' paths must end in different names")
    outcomes = list(
        profiling.summarize_each(spark, datasets, args.output, args.dialect)
    )
    _write_or_show(profiling.outcome_table(spark, outcomes))
    if failed := [outcome.name for outcome in outcomes if outcome.exit_code]:
        raise ClaimsiftError(f"no summary of {', '.join(failed)}")


def measure(spark: SparkSession, args: Namespace) -> None:
    """Count the bytes, lines, columns and records of each CSV file."""
    _write_or_show(file_stats(spark, args.source, args.dialect), args.output)


def strays(spark: SparkSession, args: Namespace) -> None:
    """List the values that make a CSV column of numbers, dates or booleans load as text."""
    text = read_text_columns(spark, args.source, dialect=args.dialect)
    _write_or_show(stray_values(text, args.suspects), args.output)


def check_headers(spark: SparkSession, args: Namespace) -> None:
    """List the CSV files whose header isn't the expected one, and fail if there are any."""
    checked = headers.check_headers(spark, args.source, args.columns, args.dialect)
    misfits = checkpoint(checked.filter("NOT ok"))
    _write_or_show(misfits, args.output)
    if not misfits.isEmpty():
        raise VerificationFailed(f"{misfits.count()} files have another header")


def combine(spark: SparkSession, args: Namespace) -> None:
    """Store CSV files with differing headers as one table, matching columns by name."""
    loading.combine_by_name(spark, args.source, args.columns, args.target, args.dialect)


def load(spark: SparkSession, args: Namespace) -> None:
    """Store CSV files as a typed table, with bad records in a quarantine."""
    schema = _resolve_schema(args, MOTOR_FILE_SCHEMA)
    loaded = loading.load_with_quarantine(
        spark, args.source, schema, args.target, args.dialect
    )
    _write_or_show(
        count_by_keys(loaded.outcome_counts(), "outcome", "column_name", weight="n")
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export a Parquet table as CSV that loads again without loss."""
    publishing.export_csv(spark.read.parquet(args.table), args.target, args.dialect)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Store the cleaned and tagged claims of a Parquet table by incident month."""
    publishing.publish_cleaned(spark.read.parquet(args.table), args.target)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a named Parquet delivery into the table of current claims."""
    merging.merge_claims(
        spark.read.parquet(args.table), args.name, args.target, args.quarantine
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Store claims without copies, stray spellings or missing measures, and a log of changes."""
    repairing.repair(spark.read.parquet(args.table), args.target, args.change_log)


def record_history(spark: SparkSession, args: Namespace) -> None:
    """Add a named Parquet delivery to the history of each case's amount and verdict."""
    delivery = spark.read.parquet(args.table)
    versioning.add_to_history(delivery, args.name, args.target, args.quarantine)


def history(spark: SparkSession, args: Namespace) -> None:
    """Read the versions that record-history keeps: all, or those current at a past moment."""
    found = versioning.get_versions(KeyedTable(spark, args.table))
    _write_or_show(
        versioning.as_of(found, args.as_of) if args.as_of else found, args.output
    )


def refresh_profile(spark: SparkSession, args: Namespace) -> None:
    """Add a named Parquet delivery to a saved numeric profile, and show the profile."""
    _write_or_show(
        merging.refresh_profile(spark.read.parquet(args.table), args.name, args.target)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a fraud model to a Parquet table of claims and save it."""
    fit_fraud_model(spark.read.parquet(args.table)).save(spark, args.model)


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet delivery with a saved model, marking the cases that aren't known."""
    delivery = spark.read.parquet(args.table)
    known = spark.read.parquet(args.known)
    scoring.score_delivery(delivery, known, args.model, args.target)


def stream_land(spark: SparkSession, args: Namespace) -> None:
    """Append the CSV files that arrive in a folder to a table, each exactly once."""
    names = _resolve_schema(args, MOTOR_FILE_SCHEMA).names
    _await_queries(
        intake.land_arriving_files(
            spark, args.inbox, names, args.target, args.every, args.dialect
        )
    )


def stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Send arriving Parquet claims to a cleaned table or, if incomplete, to a quarantine."""
    for table in (args.target, args.quarantine):
        require_no_overlap(spark, [args.inbox], table)
    claims = read_parquet_stream(spark, args.inbox, _resolve_schema(args, CLAIM_SCHEMA))
    _await_queries(
        *intake.clean_arriving_claims(claims, args.target, args.quarantine, args.every)
    )


def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Keep a report on arriving Parquet claims current."""
    require_no_overlap(spark, [args.inbox], args.target)
    claims = read_parquet_stream(spark, args.inbox, _resolve_schema(args, CLAIM_SCHEMA))
    _await_queries(RUNNING_REPORTS[args.report](claims, args.target, args.every))


def current(spark: SparkSession, args: Namespace) -> None:
    """Read the current rows of a table that merge or stream-report keeps."""
    _write_or_show(KeyedTable(spark, args.table).read(), args.output)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the superseded folders of a stored table, one per line, for a retention job."""
    for folder in KeyedTable(spark, args.table).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Answer a ready-made question about a folder of Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args.output)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands; each sets ``run`` to its function."""
    parser = ArgumentParser(
        "claimsift", description="Locations are paths or Hadoop URIs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[..., None], *names: str) -> ArgumentParser:
        """Add ``run`` with its mandatory arguments; one ending in dots takes several values."""
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        for name in names:
            if name.startswith("--"):
                sub.add_argument(name, required=True)
            else:
                sub.add_argument(
                    name.rstrip("."), nargs="+" if name.endswith("...") else None
                )
        return sub

    lander = command(land, "candidates...", "--target")
    copying = command(land_exact, "source", "--target")
    profiler = command(profile, "candidates...", "--output")
    summarizer = command(summarize, "datasets...", "--output")
    measuring = command(measure, "source")
    typing = command(strays, "source")
    checking = command(check_headers, "source")
    combining = command(combine, "source", "--target")
    typed_load = command(load, "source", "--target")
    exporting = command(export, "table", "--target")
    command(publish, "table", "--target")
    command(merge, "table", "--name", "--target", "--quarantine")
    command(repair, "table", "--target", "--change-log")
    command(record_history, "table", "--name", "--target", "--quarantine")
    recalling = command(history, "table")
    command(refresh_profile, "table", "--name", "--target")
    command(train, "table", "--model")
    command(score, "table", "--known", "--model", "--target")
    streams = (
        command(stream_land, "inbox", "--target"),
        command(stream_clean, "inbox", "--target", "--quarantine"),
        command(stream_report, "inbox", "--target"),
    )
    reading = command(current, "table")
    command(unused_folders, "table")
    asking = command(query)

    profiler.add_argument(
        "--null-values", nargs="+", default=(), help="more spellings of null"
    )
    typing.add_argument(
        "--suspects", nargs="+", default=(), help="columns not meant to be text"
    )
    recalling.add_argument(
        "--as-of", type=datetime.fromisoformat, help="such as 2024-06-30T12:00"
    )
    streams[-1].add_argument("--report", required=True, choices=RUNNING_REPORTS)
    asking.add_argument("name", choices=all_queries(), metavar="name")
    asking.add_argument("data_dir")
    asking.formatter_class = RawDescriptionHelpFormatter
    asking.epilog = "\n".join(
        f"{name}: {run.__doc__}" for name, run in all_queries().items()
    )
    inspecting = (measuring, typing, checking)
    converting = (lander, combining, typed_load, exporting, streams[0])
    for sub in (*inspecting, *converting, profiler, summarizer):
        sub.add_argument(
            "--separator", default=",", help="the character between fields"
        )
        sub.add_argument(
            "--escape", default='"', help="the character before a quote within quotes"
        )
        sub.add_argument(
            "--encoding", default="UTF-8", help="UTF-8, ISO-8859-1 or US-ASCII"
        )
        sub.add_argument(
            "--multiline", action="store_true", help="quoted text may span lines"
        )
    for sub in (*inspecting, copying, recalling, reading, asking):
        sub.add_argument("--output", help="write all rows to this new Parquet table")
    for sub in (checking, combining):
        sub.add_argument(
            "--columns", nargs="+", default=BROKER_COLUMNS, help="expected names"
        )
    for sub in (typed_load, *streams):
        sub.add_argument(
            "--schema", help="such as 'id bigint, note string'; default: motor claims"
        )
    for sub in streams:
        sub.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "separator" in args:
        try:
            args.dialect = Dialect(
                args.separator, args.escape, args.encoding, args.multiline
            )
        except (ValueError, LookupError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    try:
        args.run(start_session(), args)
    except (ClaimsiftError, *SPARK_ERRORS) as error:
        log.error("%s", error)
        return 1
    return 0
