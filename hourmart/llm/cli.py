"""Command-line interface for the corpus jobs."""

from collections.abc import Sequence

from hourmart.cli import run_jobs
from hourmart.llm import queries

JOBS = (
    queries.archived_pages,
    queries.page_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_scan,
    queries.document_duplicates,
    queries.embedding_duplicates,
    queries.embedding_neighbours,
    queries.mixture_weights,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> int:
    return run_jobs("hourmart.llm", JOBS, argv)
