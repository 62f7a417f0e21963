"""Geometry on shapes built here with known areas, and the text-file parsers
on small made-up files."""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
from infrascope.sources.reports import melt_ev_reports, parse_properties, parse_water_reports
from infrascope.sources.tables import SCHEMAS


def rect(x0, y0, x1, y1, clockwise=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    if clockwise:
        pts = pts[::-1]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def ragged(n, x, y, seed):
    """A star-shaped boundary of ``n`` points around (x, y)."""
    r = random.Random(seed)
    at = [(2 * math.pi * k / n, r.uniform(0.8, 1.2)) for k in range(n)]
    return [{"x": x + d * math.cos(t), "y": y + d * math.sin(t)} for t, d in at]


def _files(spark, rows):
    ts = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(p, b, ts) for p, b in rows], SCHEMAS["report_files"])


def test_water_report_parsing(spark):
    # A made-up report: upper-case header names, an empty cell, CRLF line ends, trailing blank lines.
    body = ("Daily storage report for a test run\r\n"
            "REPLICATE, Year ,DAY, node_a ,Node_B\r\n"
            "1,2030,1,10.5,\r\n"
            "1,2030,2,11.0,3\r\n\r\n\n")
    got = parse_water_reports(_files(spark, [("water_reports/run_x/storage_2030.csv", body),
                                             ("ev_reports/other.csv", "x")])).collect()
    rows = sorted((r.model_run, r.year, r.day, r.node, r.value) for r in got)
    assert rows == [("run_x", 2030, 1, "Node_B", None), ("run_x", 2030, 1, "node_a", 10.5),
                    ("run_x", 2030, 2, "Node_B", 3.0), ("run_x", 2030, 2, "node_a", 11.0)]


def test_ev_report_melt(spark):
    names = ["MIDNIGHT", "ONEAM", "TWOAM", "THREEAM", "FOURAM", "FIVEAM", "SIXAM", "SEVENAM", "EIGHTAM",
             "NINEAM", "TENAM", "ELEVENAM", "NOON", "ONEPM", "TWOPM", "THREEPM", "FOURPM", "FIVEPM", "SIXPM",
             "SEVENPM", "EIGHTPM", "NINEPM", "TENPM", "ELEVENPM"]
    body = "year,zone," + ",".join(names) + "\n2030, Z1 ," + ",".join(str(i) for i in range(24)) + "\n"
    got = melt_ev_reports(_files(spark, [("ev_reports/a/ev.csv", body)])).collect()
    assert len(got) == 24
    assert all(r.zone == "Z1" and r.year == 2030 and r.value == float(r.hour) and r.interval == r.hour + 1
               and names[r.hour] == r.hour_name for r in got)


def test_properties_files(spark):
    # Made-up properties files; keys in any case, a repeated key, comments and blank lines.
    body = "# comment\ntype = NewRoadLink\nFROMNODE=11  \ntoNode = 12\n\nTechnical_Lifetime = 30\nlanes = 1\nLANES=3\n"
    got = parse_properties(_files(spark, [("road_assets/link_1.properties", body),
                                          ("road_assets/readme.txt", "type = x")])).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.name, r.type, r.lifetime, r.from_node, r.to_node) == ("link_1", "NewRoadLink", 30, 11, 12)
    assert r.props["lanes"] == "3" and "#" not in "".join(r.props)
