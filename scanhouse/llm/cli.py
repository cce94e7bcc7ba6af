"""Apply one corpus operator to the tables of a data folder and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from scanhouse.llm import queries
from scanhouse.runtime import get_session

QUERIES = (
    queries.toxicity_scores,
    queries.identified_languages,
    queries.url_verdicts,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.nearest_vectors,
    queries.nearest_codes,
    queries.source_mix,
    queries.packed_sequences,
    queries.token_file_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query. Fails without overwriting if the output directory already exists."""
    parser = argparse.ArgumentParser(
        prog="python -m scanhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(get_session(), args.data).write.parquet(args.output)
