"""Run one job from the command line and write its result.

    python -m tessera changes.apply_changes_to_accounts /data/crm --output /data/out/accounts
    python -m tessera cells.count_cell_keys /data/crm --show 20

The job is ``<module>.<function>`` of :mod:`tessera.plans`; it receives the session and
the folder of table files.  The result is written as Parquet to ``--output`` (which
must not exist) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function> of tessera.plans, e.g. changes.account_state_as_of")
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), function_name)
    spark = build_session(f"tessera-{function_name}", master=args.master)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
