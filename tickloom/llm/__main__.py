"""Run a ready-made corpus query over a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tickloom.cli.options import OUTPUT_OPTION, write_result
from tickloom.llm import queries
from tickloom.session import create_session

_QUERIES = (
    queries.context_tree_scores,
    queries.token_budgets,
    queries.source_mix,
    queries.near_duplicate_classes,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.line_chunk_dedup,
    queries.quality_scores,
    queries.repeated_span_dedup,
    queries.exact_duplicates,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``, which defaults to the command-line arguments."""
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(OUTPUT_OPTION.name, **OUTPUT_OPTION.settings)
    args = parser.parse_args(argv)
    write_result(
        queries_by_name[args.query](create_session("tickloom"), args.data), args.output
    )


if __name__ == "__main__":
    main()
