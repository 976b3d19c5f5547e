"""Run a corpus query on a data folder: `python -m fleetmix.llm QUERY DATA_DIR OUTPUT`."""

import argparse
import inspect

from fleetmix.llm import queries
from fleetmix.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main() -> None:
    parser = argparse.ArgumentParser("fleetmix.llm", description="Run a corpus query.")
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="the folder that holds the corpus tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(f"fleetmix {args.query}")
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
