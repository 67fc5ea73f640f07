"""Command-line interface: ``python -m scorewatch.llm QUERY --data FOLDER [--out FOLDER]``."""

import argparse
from collections.abc import Sequence

from scorewatch.llm import queries
from scorewatch.session import build_session

QUERIES = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.repeated_bytes,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.packed_pieces,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="scorewatch.llm", description="Preparing a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("``", "")
        )
        command.add_argument("--data", required=True, help="the folder with the tables")
        command.add_argument(
            "--out",
            help="a new folder for the result; without it, the first rows are printed",
        )
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    result = options.query(build_session(), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
