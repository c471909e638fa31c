"""Selection and parsing of landing files, on a small made-up landing folder."""

from __future__ import annotations

import datetime as dt
from quotemill.sources import landing

T0 = dt.datetime(2019, 4, 1, 6, 0)
FILES_SCHEMA = "file_id bigint, file_name string, folder string, size_bytes bigint, modified_at timestamp_ntz"
LINES_SCHEMA = "file_id bigint, line_no int, line string"
FOLDER = "landing/prices/"

# Made-up files: a standard file, one with swapped columns and an extra one, one without high,
# one with carriage returns, and entries the load must not select.
FILES = {
    1: ("a.csv", ["date,open,high,low,close,volume,Name", "2019-01-02,1.5,2,1,1.75,100,AAA",
                  "2019-01-03,NaN,,N/A,2,200,AAA", "2019/01/15,1,1,1,1,1,AAA", "2019-01-04,1,1,1,1,1,AAA,extra",
                  "2019-01-07,x,1,1,1,1,AAA", "2019-01-08,1,1", "", "2019-02-30,1,1,1,1,1,AAA"]),
    2: ("b (1).csv", ["date,close,high,low,open,adj_close,volume,Name", "2019-01-02,9,8,7,6,5,400,BBB"]),
    3: ("c.csv.bak", ["date,open,low,close,volume,Name", "2019-01-02,1,0.5,0.7,10,CCC"]),
    4: ("d_csv.txt", ["date,open,high,low,close,volume,Name\r", "2019-01-02,1,2,0.5,1,10,ddd\r"]),
    5: ("E.CSV", ["date,open,high,low,close,volume,Name", "2019-01-02,1,1,1,1,1,EEE"]),
    6: ("notes.txt", ["nothing here"]),
    7: ("_manifest.csv", ["file,rows"]),
    8: (".partial.csv", ["date,open"]),
    9: ("empty.csv", []),
}


def _tables(spark):
    files, lines = [], []
    for fid, (name, text) in FILES.items():
        size = sum(len(line.encode()) + 1 for line in text)
        files.append((fid, name, FOLDER, size, T0))
        lines.extend((fid, i + 1, line) for i, line in enumerate(text))
    files.append((10, "a.csv", "landing/other/", 10, T0))
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)


def test_standard_header_constant():
    assert landing.STANDARD_HEADER == ["date", "open", "high", "low", "close", "volume", "Name"]
