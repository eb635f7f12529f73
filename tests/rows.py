"""Builders for small hand-made trip tables used by the unit tests."""

import datetime as dt

from tripzones.schema import RECORD_SCHEMA

BASE = {
    "vendor_id": "CMT",
    "pickup_datetime": dt.datetime(2014, 1, 6, 8, 0, 0),
    "dropoff_datetime": dt.datetime(2014, 1, 6, 8, 10, 0),
    "passenger_count": 1,
    "trip_distance": 2.0,
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "rate_code": "1",
    "store_and_fwd_flag": None,
    "dropoff_longitude": -73.95,
    "dropoff_latitude": 40.78,
    "payment_type": "CRD",
    "fare_amount": 10.0,
    "surcharge": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "total_amount": 13.0,
    "source_file": "trips_2014-01.csv",
}


def trips(spark, *changes):
    """One trip row per dict of changes applied to a plain valid trip."""
    rows = []
    for ch in changes:
        r = dict(BASE)
        r.update(ch)
        rows.append(tuple(r[f.name] for f in RECORD_SCHEMA.fields))
    return spark.createDataFrame(rows, RECORD_SCHEMA)
