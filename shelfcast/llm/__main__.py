"""CLI for running a corpus query: ``python -m shelfcast.llm QUERY --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.sources.tables import write_table

QUERIES = (
    queries.chat_examples,
    queries.pseudonymized_documents,
    queries.token_round_trip,
    queries.quality_scores,
    queries.packed_pieces,
    queries.rule_verdicts,
    queries.language_model_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result to a table named after the query."""
    parser = argparse.ArgumentParser(
        prog="shelfcast.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--source", required=True, help="folder to read from")
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(options=dict(setting.split("=", 1) for setting in args.conf))
    write_table(args.query(spark, args.source), args.output, args.query.__name__)


if __name__ == "__main__":
    main()
