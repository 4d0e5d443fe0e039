"""Run the report job from the command line.

    python -m planlines --sources /data/plans --target /data/report \
        [--provision-type Copay] [--service-id 42] [--mode null_safe]

``--sources`` is a folder of ``<table>.parquet`` tables or a catalog database;
``--target`` receives the three versioned report tables and the run log.
``--refresh`` merges only the provision rows not yet in the report, with the
settings the report was built with.
"""

from __future__ import annotations

import argparse

from planlines.operators.joins import NULL_SAFE, SENTINEL
from planlines.plans.report import provision_report
from planlines.session import build_session
from planlines.sources.tables import load_sources
from planlines.streaming.refresh import refresh_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="planlines", description=__doc__.splitlines()[0])
    parser.add_argument("--sources", required=True)
    parser.add_argument("--target", required=True)
    parser.add_argument("--product-id", type=int)
    parser.add_argument("--provision-type")
    parser.add_argument("--service-id", type=int)
    parser.add_argument("--product-type")
    parser.add_argument("--mode", choices=[SENTINEL, NULL_SAFE], default=SENTINEL)
    parser.add_argument("--refresh", action="store_true")
    parser.add_argument("--shuffle-partitions", type=int,
                        help="starting shuffle width; about input bytes / 256 MB")
    args = parser.parse_args(argv)

    spark = build_session(shuffle_partitions=args.shuffle_partitions)
    sources = load_sources(spark, args.sources)
    if args.refresh:
        final = refresh_report(sources, args.target)
    else:
        final = provision_report(sources, target=args.target, product_id=args.product_id,
                                 provision_type=args.provision_type,
                                 service_id=args.service_id, product_type=args.product_type,
                                 mode=args.mode)
    print(f"final_options: {final.count()} rows under {args.target}")


if __name__ == "__main__":
    main()
