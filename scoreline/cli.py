"""Command line: build, check and publish the warehouse for one target.

    python -m scoreline.cli refresh --root RAW_OR_LANDED --out OUT --target dev [--extract]

Prints the check report and exits with status 1 when any check failed (nothing
is published for a domain whose checks failed).
"""

from __future__ import annotations

import argparse
import sys

from scoreline.plans import warehouse
from scoreline.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="scoreline")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build, check and publish both domains")
    refresh.add_argument("--root", required=True, help="folder with raw tables, or landed documents with --extract")
    refresh.add_argument("--out", required=True, help="output root; marts go under OUT/TARGET")
    refresh.add_argument("--target", default="dev", choices=["dev", "qa"])
    refresh.add_argument("--extract", action="store_true", help="extract raw tables from landed documents first")
    refresh.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    report = warehouse.refresh_warehouse(spark, args.root, args.out, args.target, extract=args.extract, strict=False)
    rows = report.orderBy("domain", "model", "check_name").collect()
    for r in rows:
        print(f"{r.domain:<11} {r.model:<28} {r.check_name:<45} {r.violations:>10} {'PASS' if r.passed else 'FAIL'}")
    failed = [r for r in rows if not r.passed]
    print(f"{len(rows) - len(failed)} of {len(rows)} checks passed")
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
