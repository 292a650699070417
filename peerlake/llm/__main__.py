"""CLI entry point for the corpus jobs: `python -m peerlake.llm JOB FOLDER`."""

import sys

from peerlake.cli import main
from peerlake.llm import queries

JOBS = (
    queries.quality_rules,
    queries.url_filter,
    queries.license_scan,
    queries.personal_data_spans,
    queries.near_duplicate_groups,
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.sentencepiece_ids,
    queries.warc_round_trip,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
