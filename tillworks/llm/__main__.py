"""Run a corpus job from the command line: `python -m tillworks.llm <job> --data-dir <folder> [options]`."""

from tillworks.cli import main
from tillworks.llm import jobs

COMMANDS = (
    jobs.document_shards,
    jobs.repeated_text_removal,
    jobs.benchmark_contamination,
    jobs.document_licenses,
    jobs.nearest_vectors,
    jobs.page_archive_index,
    jobs.toxicity_scores,
    jobs.near_copy_components,
    jobs.document_token_counts,
    jobs.document_token_digests,
)

if __name__ == "__main__":
    main(jobs=COMMANDS)
