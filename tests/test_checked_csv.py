"""Malformed lines and invalid dates in CSV files as delivered; all lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from trendlens.plans import delivery_jobs
from trendlens.schemas import TREND_COLUMNS
from trendlens.sources import csv_files

HEADER = ",".join(TREND_COLUMNS)


def write(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
        file.write(end.join(lines) + end)


def test_broken_lines_are_set_aside_and_leave_others_alone(spark, tmp_folder):
    good = {
        '"India","IN"," Goa ","IN-GA","a, ""b"" \\","x\\y","2025-01-05","2025-01-09",1,2.5':
            ("India", "IN", " Goa ", "IN-GA", 'a, "b" \\', "x\\y", "2025-01-05", "2025-01-09", 1, 2.5),
        'India,IN,NA,,term,"",None,2025-01-09,,': ("India", "IN", None, None, "term", None, None, "2025-01-09", None, None),
        '"Perú","PE","Lima","PE-LIM","""","é","w","r",x,y': ("Perú", "PE", "Lima", "PE-LIM", '"', "é", "w", "r", None, None),
        ",,,,,,,,,": (None,) * 10,
    }
    bad = ['"India","IN","Goa"', "", "a,b,c,d,e,f,g,h,1,2,x", '"India","IN","Goa","IN-GA","t","t","2025-01-05","2025-01-09,1,',
           '"a","b","c","d","open,"x","w","r",1,', ",,,,,,,,"]
    path = os.path.join(tmp_folder, "in")
    write(path, "a.csv", [HEADER, *good, *bad])
    write(path, "b.csv", [HEADER, *reversed(bad), *good], end="\r\n")
    found = delivery_jobs.load_checked_csv(spark, path, os.path.join(tmp_folder, "out"))
    assert found.columns == [*TREND_COLUMNS, "rejected_line"]
    rows = [tuple(r) for r in found.collect()]
    assert sorted(r[-1] for r in rows if r[-1] is not None) == sorted(bad * 2)
    assert all(set(r[:-1]) == {None} for r in rows if r[-1] is not None)
    assert sorted((r[:-1] for r in rows if r[-1] is None), key=str) == sorted([*good.values()] * 2, key=str)
    tables = {name: spark.read.parquet(f"{tmp_folder}/out/lines/part={name}").count() for name in ("loaded", "rejected")}
    assert tables == {"loaded": 2 * len(good), "rejected": 2 * len(bad)}


def test_columns_bind_by_header_and_a_missing_one_stops_the_load(spark, tmp_folder):
    write(tmp_folder, "a.csv", [",".join(reversed(TREND_COLUMNS)), "1.5,2,r,w,t,o,c,n,I,India"])
    row = csv_files.read_checked_csv(spark, tmp_folder).first()
    assert (row["country_name"], row["rank"], row["score"], row["rejected_line"]) == ("India", 2, 1.5, None)
    write(tmp_folder + "/other", "a.csv", ["country_name,rank", "India,1"])
    with pytest.raises(ValueError, match="lacks the columns"):
        csv_files.read_checked_csv(spark, tmp_folder + "/other")


def test_bad_dates_are_found_at_their_records(spark, tmp_folder):
    def line(week, refresh, term="t"):
        return f'India,IN,Goa,IN-GA,"{term}",t,{week},{refresh},1,'

    files = {
        "one.csv": [line("2025-01-05", "2025-1-9"), line("1/5/25", "2025-01-09"), line("2025-01-05", "2025-01-09", "two\nlines, one\r\nrecord"),
                    line("NA", "2025-02-30"), line("1/5/25", "2025-01-09")],
        "none.csv": [], "two.csv": [line(" 2025-01-05", "2025-01-09")],
    }
    for name, lines in files.items():
        write(tmp_folder, name, [HEADER, *lines])
    rows = csv_files.locate_bad_dates(spark, tmp_folder).collect()
    found = {(os.path.basename(r["file_path"]), r["row"], r["column_name"], r["raw_value"]) for r in rows}
    assert len(rows) == len(found) and found == {
        ("one.csv", 1, "week", "1/5/25"), ("one.csv", 3, "week", None), ("one.csv", 3, "refresh_date", "2025-02-30"),
        ("one.csv", 4, "week", "1/5/25"), ("two.csv", 0, "week", " 2025-01-05")}
