"""Run a corpus operator on its input table in a data directory."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plumehouse.llm import queries
from plumehouse.session import create_cluster_session, create_local_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser("python -m plumehouse.llm", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.ALL:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("``", "")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; without one, show the start",
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    result_df = args.query(
        spark
        or (
            create_local_session(args.local) if args.local else create_cluster_session()
        ),
        args.data_dir,
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
