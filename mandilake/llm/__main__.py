"""Run a corpus operator on a dataset: ``python -m mandilake.llm QUERY FOLDER OUTPUT``."""

import argparse
from collections.abc import Sequence

from mandilake.llm import queries
from mandilake.session import build_session

COMMANDS = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.repeated_passages,
    queries.simhash_components,
    queries.embedding_components,
    queries.source_mix,
    queries.piece_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="mandilake.llm", description="Prepare text for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument("source", help="the data set folder")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
