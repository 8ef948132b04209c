"""Reading landed CSV files by header name and counting malformed lines."""

from __future__ import annotations

import os

from featurepulse.sources.landing import malformed_lines, read_landed_csv


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    return path


def test_reads_by_header_name_and_flags_bad_lines(spark, tmp_out):
    # Made-up landed files for the test: reordered header, an extra column,
    # a doubled quote, one line too long, one too short and a blank line.
    _write(
        tmp_out,
        "a.csv",
        "timestamp,user_id,event,feature_id,latency_ms\r\n"
        "2025-01-01T00:00:00Z,NA,e,f,1\r\n"
        "2025-01-01T00:00:01Z,u2,e,f,2,EXTRA\r\n"
        "2025-01-01T00:00:02Z,u3,e\r\n"
        '"2025-01-01T00:00:03Z","x""y",e,f,\r\n'
        "\r\n",
    )
    _write(tmp_out, "b.csv", "user_id,timestamp,feature_id,event,app_version\n 007 ,2025-01-02,g,h,5.1\n")
    files = [os.path.join(tmp_out, n) for n in ("a.csv", "b.csv")]

    collected = read_landed_csv(spark, files).collect()
    got = {(r.user_id, r.timestamp, r.feature_id, r.event, r.latency_ms, r.app_version) for r in collected}
    assert ("NA", "2025-01-01T00:00:00Z", "f", "e", "1", None) in got
    assert ('x"y', "2025-01-01T00:00:03Z", "f", "e", None, None) in got
    assert (" 007 ", "2025-01-02", "g", "h", None, "5.1") in got
    assert sum(r._corrupt_record is not None for r in collected) == 2

    counts = {os.path.basename(r.source_file): (r.lines, r.malformed_lines) for r in malformed_lines(spark, files).collect()}
    assert counts == {"a.csv": (4, 2), "b.csv": (1, 0)}


def test_header_only_file(spark, tmp_out):
    path = _write(tmp_out, "empty.csv", "timestamp,user_id,event,feature_id\n")
    counts = [(r.lines, r.malformed_lines) for r in malformed_lines(spark, [path]).collect()]
    assert counts == [(0, 0)]


def test_files_are_read_once(spark, tmp_out):
    path = _write(tmp_out, "one.csv", "a,b\n1,2\n\n1\n")
    counted = malformed_lines(spark, [path])
    assert [(r.lines, r.malformed_lines) for r in counted.collect()] == [(2, 1)]
    assert counted._jdf.queryExecution().sparkPlan().toString().count("FileScan text") == 1
