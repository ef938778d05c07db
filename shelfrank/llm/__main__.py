"""Command-line entry point: ``python -m shelfrank.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from shelfrank.llm import jobs
from shelfrank.session import build_session
from shelfrank.sources.tables import stage_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_fingerprints,
        jobs.toxicity_scores,
        jobs.near_duplicate_components,
        jobs.quality_verdicts,
        jobs.deduplicated_lines,
        jobs.mixed_corpus,
        jobs.language_predictions,
        jobs.chat_trees,
        jobs.compression_quality_scores,
        jobs.packing_plan,
        jobs.spelling_variants,
        jobs.filter_interactions,
        jobs.personal_data_report,
        jobs.redacted_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job on a folder of tables, and store its result as Parquet."""
    parser = argparse.ArgumentParser(prog="shelfrank.llm", description=main.__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="the result goes to OUTPUT/JOB")
    args = parser.parse_args(argv)
    result_df = JOBS[args.job](build_session(), args.data)
    stage_table(result_df, f"{args.output}/{args.job}").show()


if __name__ == "__main__":
    main()
