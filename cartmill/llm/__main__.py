"""Command-line interface: ``python -m cartmill.llm <query> <folder> [--save FOLDER]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartmill.llm import queries
from cartmill.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.personal_data,
    queries.shingle_components,
    queries.removed_repeats,
    queries.duplicate_embeddings,
    queries.five_nearest,
    queries.sentence_piece_ids,
    queries.packed_pieces,
    queries.even_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="cartmill.llm", description="Queries on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument(
            "folder", help="holds documents, labels and embeddings as Parquet"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(build_session(), args.folder)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
