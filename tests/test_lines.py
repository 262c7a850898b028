"""Raw CSV lines: headers, lenient and strict parsing, typed records, and
reading text files with exact line numbers.

The trip lines below are made up for these tests."""

from __future__ import annotations

import os

import pytest

from hotcube.plans import reports

HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "pickup_longitude,pickup_latitude,RateCodeID,store_and_fwd_flag,dropoff_longitude,"
          "dropoff_latitude,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,"
          "improvement_surcharge,total_amount")


def trip(ts="2029-01-15 07:45:10", lon="-73.993896", lat="40.750111", fare="10.5", flag="N"):
    return (f"1,{ts},2029-01-15 08:00:00,1,1.2,{lon},{lat},1,{flag},-73.98,40.76,1,{fare},"
            f"0,0.5,0,0,0.3,11.3")


def lines_df(spark, values, file_name="a.csv"):
    return spark.createDataFrame([(file_name, i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def test_row_counts_in_one_pass(spark):
    df = lines_df(spark, [HEADER, trip(), trip(lon="-73.70"), trip(lon="-73.5"),
                          trip(lon="abc"), HEADER])
    r = reports.row_counts(df).first()
    assert (r.lines, r.data_lines, r.parsed) == (6, 4, 3)
    assert (r.kept_wide, r.kept_closed, r.kept_open) == (3, 2, 1)


def test_report_from_text_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "report-in")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(HEADER + "\n")
        for day in range(1, 4):
            for k in range(day * 3):
                fh.write(trip(ts=f"2029-01-0{day} 10:00:00", lon=f"-73.98{k}", lat="40.751") + "\n")
    out = os.path.join(scratch_dir, "report-out")
    ranked = reports.hotspot_report(spark, folder, out).collect()
    written = [line for f in sorted(os.listdir(out)) if f.startswith("part-")
               for line in open(os.path.join(out, f)).read().splitlines()]
    assert len(written) == len(ranked) > 0
    for r, line in zip(ranked, written):
        lat, lon, t, z = line.split(",")
        assert (int(lat), int(lon), int(t), float(z)) == (r.lat_cell, r.lon_cell, r.t, r.z)
    # A rerun replaces the target.
    reports.hotspot_report(spark, folder, out)
    assert sum(1 for f in os.listdir(out) if f.startswith("part-")) == 1


def test_peak_activity_prefers_smallest_cell_on_ties(spark):
    df = lines_df(spark, [HEADER, trip(lon="-73.981", lat="40.751"), trip(lon="-73.971", lat="40.751"),
                          trip(lon="-73.70", lat="40.75")])
    r = reports.peak_activity(df).first()
    assert (r.x, r.y, r.t, r.v) == (27, 25, 14, 1)
    assert reports.peak_activity(lines_df(spark, [HEADER])).count() == 0
