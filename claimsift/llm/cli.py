"""The command line of the corpus jobs. Each writes its result as a new Parquet table."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from claimsift.errors import SPARK_ERRORS, ClaimsiftError, VerificationFailed
from claimsift.llm import chat, fixity, packing, queries, warc
from claimsift.llm.bpe import BpeTokenizer
from claimsift.llm.search import build_index, search
from claimsift.scratch import materialise
from claimsift.session import start_session

log = logging.getLogger(__name__)

REPORTS = {
    "languages": queries.document_languages,
    "quality": queries.document_quality,
    "page-texts": queries.page_texts,
    "near-duplicates": queries.near_duplicates,
    "benchmark-overlap": queries.benchmark_overlap,
    "token-round-trip": queries.token_round_trip,
}


def _table(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.parquet(args.table)


def _tokenizer(args: Namespace) -> BpeTokenizer:
    return BpeTokenizer.load(args.tokenizer, folder=".", match_special=False)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job on a folder of corpus tables."""
    REPORTS[args.name](spark, args.data_dir).write.parquet(args.output)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write a table of pages as WARC files into a new folder, and list the files."""
    files = warc.write_archive(
        _table(spark, args), args.folder, datetime.now(timezone.utc)
    )
    files.write.parquet(args.output)


def audit(spark: SparkSession, args: Namespace) -> None:
    """List where replicas of an archive differ from the trusted one, and fail if they do."""
    findings = fixity.audit_replicas(
        spark, args.trusted, {path: path for path in args.replicas}
    )
    if n_findings := materialise(findings, args.output).count():
        raise VerificationFailed(
            f"the replicas differ in {n_findings} places; see {args.output}"
        )


def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Format a table of conversation turns as training windows with loss masks."""
    budget = chat.Budget(max_tokens=args.length)
    windows = chat.format_conversations(
        _table(spark, args), _tokenizer(args), budget, True
    )
    windows.write.parquet(args.output)


def pack(spark: SparkSession, args: Namespace) -> None:
    """Tokenise a table of documents and pack it into training sequences."""
    tokenizer = _tokenizer(args)
    layout = packing.Layout.of(tokenizer, args.length)
    sequences = packing.pack_documents(_table(spark, args), tokenizer, layout)
    packing.write_packed(sequences, args.output)


def index(spark: SparkSession, args: Namespace) -> None:
    """Build the search index of a table of documents."""
    build_index(_table(spark, args), args.output)


def find(spark: SparkSession, args: Namespace) -> None:
    """Find the best documents of an index for each query_id and text of a table."""
    search(spark.read.parquet(args.index), _table(spark, args), args.k).write.parquet(
        args.output
    )


def build_parser() -> ArgumentParser:
    """The parser of all subcommands; each sets ``run`` to its function."""
    parser = ArgumentParser(
        "claimsift.llm", description="Locations are paths or Hadoop URIs."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[..., None], *names: str) -> ArgumentParser:
        summary = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=summary, description=summary
        )
        sub.set_defaults(run=run)
        for name in names:
            sub.add_argument(name, choices=REPORTS if name == "name" else None)
        sub.add_argument("--output", required=True, help="the new Parquet table")
        return sub

    command(report, "name", "data_dir")
    command(archive, "table", "folder")
    command(audit, "trusted").add_argument("replicas", nargs="+")
    for sub in (command(format_chats, "table"), command(pack, "table")):
        sub.add_argument(
            "--tokenizer", required=True, help="a byte-level tokenizer.json file"
        )
        sub.add_argument(
            "--length", type=int, default=packing.SEQUENCE_LENGTH, help="in tokens"
        )
    command(index, "table")
    command(find, "index", "table").add_argument(
        "-k", type=int, default=10, help="hits per query"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        args.run(start_session(), args)
    except (ClaimsiftError, *SPARK_ERRORS) as error:
        log.error("%s", error)
        return 1
    return 0
