"""Command-line interface for the corpus operators: `python -m trialmill.llm`."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialmill.errors import TrialmillError
from trialmill.llm import queries
from trialmill.llm.fixity import audit_replicas
from trialmill.llm.warc import read_archives
from trialmill.session import build_session
from trialmill.sources import files
from trialmill.sources.exchange import write_table

_QUERIES = (
    queries.deduplicated_passages,
    queries.near_duplicate_documents,
    queries.document_languages,
    queries.document_quality,
    queries.personal_data_spans,
    queries.source_mix,
    queries.packed_pieces,
    queries.embedding_neighbours,
    queries.quantised_top_products,
)


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return audit_replicas(
        read_archives(spark, args.primary), read_archives(spark, args.replica)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "trialmill.llm", description="Prepare a training corpus."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for query in _QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.add_argument(
            "--data", required=True, help="a folder of tables as <name>.parquet"
        )
        command.set_defaults(
            run=lambda spark, args, query=query: query(spark, args.data)
        )
    audit = commands.add_parser(
        "fixity_audit", help="Where two folders of WARC archives differ."
    )
    audit.add_argument("--primary", required=True, help="a folder of archives")
    audit.add_argument(
        "--replica", required=True, help="the folder that should be its copy"
    )
    audit.set_defaults(run=_audit)
    for command in commands.choices.values():
        command.add_argument(
            "--output", required=True, help="the folder to write Parquet below"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, write its result to `<output>/<command>`, and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(spark or build_session(f"trialmill {args.command}"), args)
        write_table(result, files.join(args.output, args.command))
    except TrialmillError as error:
        print(f"trialmill.llm {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
