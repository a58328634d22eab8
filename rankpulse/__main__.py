"""Run one query from the command line.

    python -m rankpulse QUERY TABLES_DIR [--out PATH] [--show N] [--master local[8]]
                        [--workspace PATH] [--statement SQL]

QUERY is a function of ``rankpulse.plans.queries`` or ``rankpulse.plans.streams`` (for example
``velocity``, ``trending_today``, ``trend_run``, ``stream_velocity``). The result is written as
Parquet to --out, or its first rows are printed. Jobs keep their tables under --workspace, so
that later runs go on from there; --statement is the SQL of ``report_sql``.
"""

import argparse

from rankpulse.plans import queries, streams
from rankpulse.session import build_session, ensure_checkpoint_dir


def main() -> None:
    ap = argparse.ArgumentParser(prog="rankpulse")
    ap.add_argument("query")
    ap.add_argument("tables_dir")
    ap.add_argument("--out")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master", default="local[*]")
    ap.add_argument("--workspace")
    ap.add_argument("--statement")
    args = ap.parse_args()
    fn = getattr(queries, args.query, None) or getattr(streams, args.query, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"unknown query: {args.query}")
    spark = build_session(args.master)
    ensure_checkpoint_dir(spark)
    given = {name: getattr(args, name) for name in ("workspace", "statement") if getattr(args, name)}
    df = fn(spark, args.tables_dir, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
