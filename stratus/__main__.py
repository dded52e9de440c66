"""Run one job over a tables folder: ``python -m stratus QUERY TABLES_DIR [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from stratus import jobs
from stratus.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
                  and name not in ("observations", "landed_responses", "topic_records"))


def main() -> None:
    parser = argparse.ArgumentParser(prog="stratus", description=__doc__)
    parser.add_argument("query", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args()
    spark = build_session(f"stratus-{args.query}")
    result = getattr(jobs, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
