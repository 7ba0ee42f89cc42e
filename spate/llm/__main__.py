"""Run a corpus operator with its production settings: ``python -m spate.llm REPORT CORPUS OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from spate.llm import queries
from spate.runtime import start_session

REPORTS = (
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.repeated_substrings,
    queries.source_mix,
    queries.packed_pieces,
    queries.token_counts,
    queries.token_records,
    queries.shard_placement,
    queries.document_anchors,
    queries.nearest_embeddings,
    queries.infilled_documents,
    queries.repaired_turns,
    queries.encoded_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="spate.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__.replace("_", "-"), help=report.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "corpus",
            help="folder with documents.parquet, or the other tables that the report reads",
        )
        subparser.add_argument("output", help="new folder to write to")
    args = parser.parse_args(argv)
    args.report(
        start_session(f"spate {args.report.__name__}"), args.corpus
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
