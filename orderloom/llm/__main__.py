"""Run one corpus operator over its whole table and store the result as Parquet."""

import argparse
from collections.abc import Sequence

from orderloom.llm import plans
from orderloom.session import build_session

COMMANDS = {
    "quality": plans.quality_scores,
    "toxicity": plans.toxicity_scores,
    "licenses": plans.license_report,
    "exact-copies": plans.exact_copies,
    "repeated-lines": plans.repeated_line_report,
    "near-copies": plans.near_copies,
    "mix": plans.source_mixture,
    "encode": plans.encoded_documents,
    "nearest": plans.nearest_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m orderloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, plan in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=plan.__doc__.partition("\n")[0], description=plan.__doc__
        )
        subparser.add_argument(
            "data", help="folder with the documents, labels and embeddings as Parquet"
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    COMMANDS[args.command](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
