"""Run a predefined corpus plan: ``python -m flatworth.llm PLAN --data FOLDER``."""

import argparse

from flatworth.llm import plans
from flatworth.session import build_session

_PLANS = {
    plan.__name__: plan
    for plan in (
        plans.quality_verdicts,
        plans.toxicity_scores,
        plans.benchmark_contamination,
        plans.near_duplicate_groups,
        plans.repeated_phrases,
        plans.repeated_bytes,
        plans.pseudonymized_texts,
        plans.packed_pieces,
        plans.training_shards,
    )
}


def main() -> None:
    """Run the plan given on the command line and show or save its result."""
    parser = argparse.ArgumentParser(
        prog="python -m flatworth.llm", description="Run a corpus plan."
    )
    parser.add_argument(
        "plan", choices=_PLANS, metavar="PLAN", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the tables",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; by default it is shown",
    )
    args = parser.parse_args()
    result_df = _PLANS[args.plan](build_session(args.plan), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
