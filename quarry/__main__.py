"""Run one job from the command line.

    python -m quarry sales.monthly_totals /data/tables --show 20
    python -m quarry purchases.purchases_clean /data/tables --out /data/out/purchases_clean
    python -m quarry scoring.fraud_stream /data/tables --out /data/out/fraud_scores

The job is ``<module>.<function>`` of ``quarry.plans`` (or ``scoring.<function>``
for the stream jobs); it receives the session and the folder holding the
tables.  With ``--out`` the result is written as Parquet (replacing the
folder), otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from quarry.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    if not module or not func:
        raise SystemExit(f"job must be <module>.<function>, got {name!r}")
    package = "quarry.streaming" if module == "scoring" else "quarry.plans"
    job = getattr(importlib.import_module(f"{package}.{module}"), func, None)
    if not callable(job):
        raise SystemExit(f"no job {name!r}")
    return job


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", help="<module>.<function>, e.g. sales.monthly_totals")
    parser.add_argument("base", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a new session, e.g. local[8]")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    session = spark or build_session(args.master or "local[*]")
    df = job(session, args.base)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
