"""Command line: run daily refreshes or one job.

    python -m lakeshore refresh --root WAREHOUSE --source CHANGES --run 0 [--run 1 ...]
    python -m lakeshore job NAME --source CHANGES --out FOLDER

``refresh`` runs the given scheduled runs in order (land, silver, gold,
snapshot, checks). A failed data check ends that run with exit status 2 once
its tables are written. ``job`` writes one job's result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from lakeshore.session import build_session

STEP_CHOICES = ["land", "silver", "gold", "snapshot", "checks"]


def _jobs():
    from lakeshore.plans import analytics, backfill, gold, history, inventory, monitoring, quality
    from lakeshore.plans import silver
    from lakeshore.streaming import landing, silver as stream

    jobs = {}
    for module in (silver, analytics, backfill, history, inventory, monitoring, quality,
                   landing, stream):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and fn.__code__.co_varnames[:2] == ("spark", "source_dir"):
                jobs[name] = fn
    jobs.update({"dim_customers": gold.dim_customers_job, "dim_products": gold.dim_products_job,
                 "fact_orders": gold.fact_orders_job})
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeshore")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run scheduled daily refreshes")
    r.add_argument("--root", required=True)
    r.add_argument("--source", required=True)
    r.add_argument("--run", type=int, action="append", required=True)
    r.add_argument("--steps", nargs="*", choices=STEP_CHOICES, default=STEP_CHOICES)
    r.add_argument("--full-refresh", action="store_true")
    j = sub.add_parser("job", help="run one job and write its result")
    j.add_argument("name")
    j.add_argument("--source", required=True)
    j.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        from lakeshore.operators.quality import DataQualityError
        from lakeshore.plans.refresh import refresh

        status = 0
        for run in args.run:
            try:
                refresh(spark, args.root, args.source, run, steps=args.steps,
                        full_refresh=args.full_refresh)
            except DataQualityError as err:
                print(f"run {run}: {err}", file=sys.stderr)
                status = 2
        return status
    _jobs()[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
