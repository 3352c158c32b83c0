"""Command line for spark-submit: load landing NDJSON, ingest an archive, refresh the layers.

    spark-submit --py-files reelhouse.zip reelhouse/cli.py load --warehouse W \
        --filepath landing/movies.ndjson --table_name movies
    spark-submit --py-files reelhouse.zip reelhouse/cli.py ingest --warehouse W --archive-dir /exports
    spark-submit --py-files reelhouse.zip reelhouse/cli.py refresh --warehouse W [--sql-dir jobs/sql]

The warehouse folder holds the bronze, silver and gold tables; tables left by
earlier runs are re-attached at their newest complete version.
"""

from __future__ import annotations

import argparse
import json

from reelhouse import schemas as S
from reelhouse.session import build_session
from reelhouse.sources.bronze import WRITE_MODES, load_bronze
from reelhouse.sources.landing import landing_lines
from reelhouse.sources.tables import BRONZE, GOLD, SILVER, Lakehouse

def _lake(spark, warehouse: str) -> Lakehouse:
    """The warehouse's tables, re-attached at their newest complete versions.

    A catalog entry of the same name that points outside this warehouse (left
    by another warehouse in the same session) is unregistered first; its files
    are not touched.
    """
    lake = Lakehouse(spark, warehouse)
    root = lake.root.split(":", 1)[-1] if "://" not in lake.root else lake.root
    for layer in (BRONZE, SILVER, GOLD):
        if spark.catalog.databaseExists(lake.namespace(layer)):
            for t in spark.catalog.listTables(lake.namespace(layer)):
                if not t.isTemporary and root not in lake.location(layer, t.name):
                    spark.sql(f"DROP TABLE {lake.name(layer, t.name)}")
    lake.attach_all()
    return lake


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="reelhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load a landing NDJSON into a bronze table")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--filepath", required=True, help="landing NDJSON file or folder")
    load.add_argument("--table_name", required=True, help="bronze table (movies or series use the declared schema)")
    load.add_argument("--infer_rows", type=int, default=10_000, help="lines used to infer other tables' schemas; 0: all")
    load.add_argument("--write_mode", default="append", choices=list(WRITE_MODES))
    ingest = sub.add_parser("ingest", help="archive to landing to bronze for both datasets")
    ingest.add_argument("--warehouse", required=True)
    ingest.add_argument("--archive-dir", required=True, help="folder of *.zip export archives")
    refresh = sub.add_parser("refresh", help="run every silver job, then every gold job")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--sql-dir", default=None, help="extra <layer>/*.sql queries")
    args = parser.parse_args(argv)

    spark = build_session("reelhouse")
    lake = _lake(spark, args.warehouse)
    if args.command == "load":
        lines = landing_lines(spark, args.filepath)
        if args.table_name in S.DOC_SCHEMAS:
            result = load_bronze(lake, lines, args.table_name, S.DOC_SCHEMAS[args.table_name], args.write_mode)
            report = {"table": result.table, "rows": result.rows, "rejected": result.rejected, "stamp": result.stamp}
        elif args.infer_rows == 0:
            from reelhouse.plans.ingest import load_undeclared

            result = load_undeclared(lake, args.filepath, args.table_name, args.write_mode)
            report = {"table": result.table, "rows": result.rows, "rejected": result.rejected, "stamp": result.stamp}
        else:
            from reelhouse.plans.ingest import load_inferred

            report = {"table": args.table_name, "rows": load_inferred(
                lake, lines, args.table_name, args.infer_rows, write_mode=args.write_mode).count()}
    elif args.command == "ingest":
        from reelhouse.plans.ingest import ingest as run_ingest
        from reelhouse.sources.archive import expand_archives

        counts = run_ingest(lake, expand_archives(spark, args.archive_dir))
        report = {d: {"rows": n, "stamp": s} for d, n, s in counts}
    else:
        from reelhouse.plans.refresh import refresh_all_layers

        for dataset, schema in S.BRONZE_SCHEMAS.items():
            lake.declare(BRONZE, dataset, schema)
        report = refresh_all_layers(lake, lake.read(BRONZE, "movies"), lake.read(BRONZE, "series"),
                                    sql_dir=args.sql_dir)
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main()
