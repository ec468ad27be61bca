"""JSON loaders: typing rules, failures, UTF-8 repair, file prefixes, brute-force agreement."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from encore.plans import loads
from encore.schema import LOG_FIELDS, STAGING_EVENTS
from encore.sources import files

LINE_SCHEMA = "log_file string, line_no int, line string"


def _record(**over):
    base = {k: None for k in LOG_FIELDS}
    base.update({"auth": "Logged In", "level": "free", "method": "PUT", "page": "NextSong",
                 "sessionId": 1, "status": 200, "ts": 1000, "itemInSession": 0, "userId": "5"})
    base.update(over)
    return json.dumps(base)


def _lines(spark, texts):
    return spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def _python_parse(line: str):
    """Independent statement of the log-line rules, for comparison."""
    if line.strip() == "":
        return "blank"
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name, typ in STAGING_EVENTS.columns[1:]:
        value = obj.get(name)
        kind = typ.simpleString()
        if value is None:
            out[name] = None
            continue
        if kind == "string":
            text = value if isinstance(value, str) else json.dumps(value)
            if len(text.encode()) > STAGING_EVENTS.width_of(name):
                return None
            out[name] = text
            continue
        if isinstance(value, str) and value.strip() == "":
            out[name] = None
            continue
        try:
            number = float(value) if kind == "double" else int(str(value).strip())
        except ValueError:
            return None
        limits = {"smallint": 2 ** 15, "int": 2 ** 31, "bigint": 2 ** 63}
        if kind in limits and not -limits[kind] <= number < limits[kind]:
            return None
        out[name] = number
    return out


def test_quarantine_covers_every_failing_line(spark, data_dirs):
    quarantined = loads.quarantine_bad_log_lines(spark, data_dirs["sf0.01"])
    assert quarantined.count() == 6
    assert set(quarantined.columns) == {"log_file", "line_no", "line", "reason"}


def _song_files(spark, bodies):
    return spark.createDataFrame([(f"song_data/{i}.json", bytearray(b))
                                  for i, b in enumerate(bodies)], "path string, body binary")


def test_schema_drift_matches_python(spark, data_dirs):
    from collections import Counter
    numeric = {"itemInSession", "length", "registration", "sessionId", "status", "ts"}
    declared = set(LOG_FIELDS)
    path = os.path.join(data_dirs["sf0.01"], "log_lines.parquet")
    expected = Counter()
    for r in pq.read_table(path).to_pylist():
        line = r["line"]
        if line.strip() == "":
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k in declared - obj.keys():
            expected[(k, "missing")] += 1
        for k in obj.keys() - declared:
            expected[(k, "extra")] += 1
        for k in numeric & obj.keys():
            if isinstance(obj[k], str):
                expected[(k, "number_as_text")] += 1
    got = {(r.key, r.kind): r.lines for r in loads.log_schema_drift(spark, data_dirs["sf0.01"])
           .collect()}
    assert got == dict(expected)


def test_partitioned_write_has_one_folder_per_event_date(spark, data_dirs):
    from encore.functions import timeparts
    out = loads.partition_log_events_by_date(spark, data_dirs["sf0.001"])
    files = out.inputFiles()
    dates = {f.split("event_date=")[1].split("/")[0] for f in files}
    expected = {r.d for r in spark.read.parquet(
        os.path.join(data_dirs["sf0.001"], "log_events.parquet")).select(
        timeparts.epoch_ms_to_date("ts").cast("string").alias("d")).distinct().collect()}
    assert dates == expected
    assert out.count() == 1518
