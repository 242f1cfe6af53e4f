"""Command line: run the export or any job over a snapshot.

    python -m ownerpack export SNAPSHOT OUT [--more-than N] [--cutoff DATE]
    python -m ownerpack job NAME SNAPSHOT OUT_TABLE
"""

from __future__ import annotations

import argparse

from ownerpack import jobs
from ownerpack.config import MAX_BUNDLE_BYTES, RECENT_CUTOFF, SELECTION_THRESHOLD
from ownerpack.plans import export as X
from ownerpack.session import build_session
from ownerpack.sources.snapshot import EXPORT_LAYOUT, FLAT_LAYOUT


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ownerpack")
    sub = parser.add_subparsers(dest="command", required=True)
    ex = sub.add_parser("export", help="write one folder and one zip per selected user")
    ex.add_argument("snapshot")
    ex.add_argument("out")
    ex.add_argument("--more-than", type=int, default=SELECTION_THRESHOLD)
    ex.add_argument("--cutoff", default=RECENT_CUTOFF)
    ex.add_argument("--images", default=None,
                    help="flat folder of image files, instead of the assets table")
    ex.add_argument("--database-export", action="store_true",
                    help="read public.<table>/1/*.parquet instead of <table>.parquet")
    ex.add_argument("--max-bundle-bytes", type=int, default=MAX_BUNDLE_BYTES,
                    help="users with more text and image bytes are quarantined")
    ex.add_argument("--master", default=None)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("snapshot")
    job.add_argument("out_table")
    job.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    if args.command == "export":
        layout = EXPORT_LAYOUT if args.database_export else FLAT_LAYOUT
        plan = X.ExportPlan(jobs.load(spark, args.snapshot, layout), args.more_than, args.cutoff,
                            image_folder=args.images)
        result = X.export_bundles(spark, plan, args.out, max_bundle_bytes=args.max_bundle_bytes)
        result.summary.show(20, truncate=False)
        print(f"tables of this run: {result.layout.tables}")
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None or args.name.startswith("_") or args.name in ("load", "plan_for"):
            parser.error(f"unknown job {args.name!r}")
        fn(spark, args.snapshot).write.parquet(args.out_table)


if __name__ == "__main__":
    main()
