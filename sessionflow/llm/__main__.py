"""Command-line interface to list the built-in corpus queries, or run one and save its result."""

from collections.abc import Sequence

from sessionflow.llm import queries
from sessionflow.plans.cli import run_one_of

AVAILABLE_QUERIES = (
    queries.license_report,
    queries.identified_languages,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.redacted_secrets,
    queries.pseudonymized_documents,
    queries.token_round_trip,
    queries.packed_sequences,
    queries.top_inner_products,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query from ``AVAILABLE_QUERIES``."""
    run_one_of(
        {query.__name__: query for query in AVAILABLE_QUERIES}, "sessionflow.llm", argv
    )


if __name__ == "__main__":
    main()
