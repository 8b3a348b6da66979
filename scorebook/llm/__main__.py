"""CLI for the corpus jobs: ``python -m scorebook.llm JOB --source FOLDER --output FOLDER``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from scorebook.llm import jobs
from scorebook.session import create_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.document_languages,
        jobs.simhash_duplicates,
        jobs.embedding_duplicates,
        jobs.repeated_spans,
        jobs.benchmark_overlap,
        jobs.line_token_counts,
        jobs.packing_plan,
        jobs.token_store_contents,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m scorebook.llm", description=main.__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--source", required=True, help="folder with the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--target",
        help="for token_store_contents: the folder that keeps the token files",
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="folder with the tokenizer files; default: $TOKENIZER_DIR",
    )
    options = parser.parse_args(arguments)
    job = JOBS[options.job]
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in inspect.signature(job).parameters
    }
    job(create_session(), options.source, **job_kwargs).write.parquet(options.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
