"""`python -m forgesight.llm QUERY DATA OUTPUT` writes a report from `queries` as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from forgesight.llm.queries import QUERIES
from forgesight.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = ArgumentParser(
        prog="python -m forgesight.llm", description="Report on a corpus."
    )
    parser.add_argument("query", choices=sorted(QUERIES))
    parser.add_argument(
        "data", help="folder with documents.parquet or embeddings.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](get_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
