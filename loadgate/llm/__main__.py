"""Run a corpus query: ``python -m loadgate.llm <name> <data folder> <output folder>``."""

import argparse
import inspect

from loadgate.cli import discover_queries
from loadgate.llm import queries
from loadgate.session import session_builder


def main(argv: list[str] | None = None) -> None:
    queries_by_name = {
        name: query
        for name, query in discover_queries(queries).items()
        if "data_dir" in inspect.signature(query).parameters
    }
    parser = argparse.ArgumentParser(
        "loadgate.llm",
        epilog="\n".join(
            f"{name:20}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=queries_by_name, metavar="name")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.name](
        session_builder().getOrCreate(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
