"""Run one corpus operator over a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from slotledger.llm.queries import QUERIES
from slotledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="slotledger.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--inputs", required=True, help="folder of tables, each <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
