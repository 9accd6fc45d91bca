"""``python -m linemill.llm JOB TABLES OUTPUT`` runs one operator over a whole table."""

from linemill.llm import queries
from linemill.llm.command import run_as_command

JOBS = {
    "extract": queries.page_texts,
    "languages": queries.languages,
    "rules": queries.rule_verdicts,
    "quality": queries.quality_scores,
    "duplicates": queries.near_duplicate_classes,
    "leaks": queries.benchmark_leaks,
    "secrets": queries.secret_spans,
    "licenses": queries.document_licenses,
    "pack": queries.packed_sequences,
    "shard": queries.shard_manifest,
}

if __name__ == "__main__":
    run_as_command(JOBS)
