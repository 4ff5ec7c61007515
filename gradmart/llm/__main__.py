"""The command line of the corpus operators: ``python -m gradmart.llm QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from gradmart.llm import queries, rewrites
from gradmart.session import build_session

QUERIES = (
    queries.fingerprints,
    queries.language_model_scores,
    queries.languages,
    queries.licences,
    queries.near_duplicates,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.repeated_passages,
    queries.secret_findings,
    queries.source_mix,
)
REWRITES = (
    rewrites.mixed_documents,
    rewrites.without_low_quality,
    rewrites.without_near_duplicates,
    rewrites.without_repeated_passages,
    rewrites.without_secrets,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query on a directory of tables and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m gradmart.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES + REWRITES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.add_argument("tables", help="folder that holds documents.parquet")
        subparser.add_argument(
            "output", help="new folder to write the result to as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
