"""Command line: run a refresh job, or any dataset over a folder of tables.

    python -m tidemark medallion-refresh LANDING STORE STATE [--prefix P]
    python -m tidemark sales-dashboard-refresh TABLES_DIR STORE [--prefix P]
    python -m tidemark trading-events-job WIRE_DIR ROOT NAMESPACE
    python -m tidemark show DATASET TABLES_DIR [--rows N]

``show`` runs ``run_<DATASET>`` from the plan modules on the Parquet tables
in TABLES_DIR and prints the first rows.  Settings such as the master and
``spark.checkpoint.dir`` come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse

from tidemark.plans import events, market, orders, risk, sales, search
from tidemark.session import build_session
from tidemark.sources.tables import table_scan

PLAN_MODULES = (market, sales, orders, events, risk, search)


def _runner(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no dataset named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("medallion-refresh")
    p.add_argument("landing")
    p.add_argument("store")
    p.add_argument("--prefix", default="")
    p = sub.add_parser("sales-dashboard-refresh")
    p.add_argument("tables_dir")
    p.add_argument("store")
    p.add_argument("--prefix", default="")
    p = sub.add_parser("trading-events-job")
    p.add_argument("wire_dir")
    p.add_argument("root")
    p.add_argument("namespace")
    p = sub.add_parser("show")
    p.add_argument("dataset")
    p.add_argument("tables_dir")
    p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(f"tidemark {args.command}")
    if args.command == "medallion-refresh":
        result = market.medallion_refresh(spark, args.landing, args.store, args.prefix)
    elif args.command == "sales-dashboard-refresh":
        tx = table_scan(spark, args.tables_dir, "sales_transactions")
        customers = table_scan(spark, args.tables_dir, "sales_customers")
        result = sales.sales_dashboard_refresh(tx, customers, args.store, args.prefix)
    elif args.command == "trading-events-job":
        result = events.trading_events_job(spark, args.wire_dir, args.root, args.namespace)
    else:
        result = _runner(args.dataset)(spark, args.tables_dir)
    result.show(getattr(args, "rows", 20), truncate=False)


if __name__ == "__main__":
    main()
