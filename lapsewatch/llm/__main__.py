"""CLI entry point for the corpus jobs: ``python -m lapsewatch.llm JOB FOLDER``."""

from lapsewatch import cli
from lapsewatch.llm import queries

JOBS = (
    queries.mixed_documents,
    queries.document_quality,
    queries.archived_pages,
    queries.toxicity_scores,
    queries.document_shards,
    queries.url_verdicts,
    queries.near_duplicate_documents,
    queries.packed_sequences,
    queries.near_duplicate_embeddings,
    queries.deduplicated_lines,
)

if __name__ == "__main__":
    cli.main(available={job.__name__: job for job in JOBS})
