"""CLI for the corpus queries: ``python -m strandwork.llm QUERY CORPUS OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from strandwork.llm import queries
from strandwork.session import start_session
from strandwork.sinks.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query on a stored corpus and write the result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog=__package__, description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "folder" in inspect.signature(query).parameters
        ):
            subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
            subparser.add_argument(
                "corpus", help="folder of the corpus's Parquet tables"
            )
            subparser.add_argument("output", help="where to write the rows")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = start_session(args.query.__name__)
    write_table(args.query(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
