"""Run a corpus operator on the tables in a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from styledrift.llm import queries
from styledrift.session import build_session
from styledrift.sources.tables import sink_parquet

QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="styledrift.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {query.__doc__.splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    parser.add_argument("source", help="the folder of the tables")
    parser.add_argument("output", help="where to write")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    sink_parquet(
        QUERIES[args.name](build_session(args.master), args.source), args.output
    ).show()


if __name__ == "__main__":
    main()
