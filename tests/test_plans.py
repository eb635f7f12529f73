"""Physical plans of the report path: native expressions, broadcast lookups, pruned scans."""

import contextlib
import io

from tripzones.operators import reports
from tripzones.operators.enrich import enrich_trips, zone_names
from tripzones.plans import jobs, steps
from tripzones.schema import SIDES
from tripzones.sources import tables


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_route_report_plan(spark, sf001):
    records, places = tables.trip_records(spark, sf001), tables.gazetteer(spark, sf001)
    centres = {side: steps.saved_centres(spark, records, side) for side in SIDES}
    names = zone_names(steps.saved_name_rows(spark, records, places))
    plan = _formatted(reports.popular_routes(enrich_trips(jobs.clean_trips(spark, sf001), centres, names)))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    details = [line for line in plan.splitlines() if line.startswith("(")]
    assert sum("BroadcastHashJoin" in line for line in details) == 2
    assert "SortMergeJoin" not in plan
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    # The trip scan reads only the coordinates the route report needs.
    assert any(line.strip() == "ReadSchema: struct<pickup_longitude:float,pickup_latitude:float,"
               "dropoff_longitude:float,dropoff_latitude:float>" for line in scans)


def test_route_report_reads_only_areas_of_the_saved_trips(spark, sf001):
    plan = _formatted(reports.popular_routes(jobs.enrich_trips(spark, sf001)))
    scans = [line.strip() for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans == ["ReadSchema: struct<pickup_area:string,dropoff_area:string>"]


def test_time_report_plan_is_one_scan_and_partial_aggregate(spark, sf001):
    plan = _formatted(reports.rides_by_hour(jobs.clean_trips(spark, sf001)))
    assert "EvalPython" not in plan
    details = [line for line in plan.splitlines() if line.startswith("(")]
    assert sum("HashAggregate" in line for line in details) >= 2  # partial and final
    assert sum("Scan parquet" in line for line in details) == 1
