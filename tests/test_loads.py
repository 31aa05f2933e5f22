from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from adlytics.plans import loads
from adlytics.sources import files
from tests.oracle import assert_same


def test_fire_calls_csv_round_trip(spark, scratch):
    # Dispatch rows made up for the test, the second with missing values.
    header = [c.split()[0] for c in loads.FIRE_CALLS_SCHEMA.split(", ")]
    row1 = ["1", "E33", "5000001", "Medical Incident", "03/04/2026", "03/04/2026", "Fire",
            "03/04/2026 07:15:07 PM", "1000 Block of X ST", "Town", "97115", "B10", "16", "7728",
            "3", "3", "3", "false", "Fire", "1", "ENGINE", "1", "3", "8", "Flats",
            '"(46.145690, -131.533687)"', "1-E33", "0.85"]
    row2 = ["2", "C53", "5000002", "Alarm", "03/15/2026", "03/15/2026", "Fire", "", "Addr",
            "", "", "B06", "", "", "", "2", "2", "true", "", "1", "CHIEF", "1", "", "", "Hill",
            '"(1.0, 2.0)"', "2-C53", ""]
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/calls.csv", "w") as fh:
        fh.write(",".join(header) + "\n" + ",".join(row1) + "\n" + ",".join(row2) + "\n")
    result = loads.fire_calls_to_parquet(spark, f"{scratch}/csv", f"{scratch}/out")
    assert result.rows == 2
    rows = {r.CallNumber: r for r in result.table.collect()}
    assert rows[1].Location == "(46.145690, -131.533687)" and rows[1].ALSUnit is False
    assert rows[2].City is None and rows[2].Zipcode is None and rows[2].Delay is None
    assert result.table.columns == header
    with pytest.raises(AnalysisException):
        loads.fire_calls_to_parquet(spark, f"{scratch}/csv", f"{scratch}/out")


def test_people_json_append_doubles(spark, scratch):
    os.makedirs(f"{scratch}/json")
    with open(f"{scratch}/json/p.json", "w") as fh:
        fh.write(json.dumps({"id": 1, "username": "ann", "age": 30}) + "\n")
        fh.write(json.dumps({"id": 2, "username": "Bob "}) + "\n")
    first = loads.people_json_to_parquet(spark, f"{scratch}/json", f"{scratch}/pq")
    assert sorted(tuple(r) for r in first.collect()) == [(1, "ann", 30), (2, "Bob ", None)]
    second = loads.people_json_to_parquet(spark, f"{scratch}/json", f"{scratch}/pq")
    assert second.count() == 4


@pytest.mark.parametrize("people", [[], [{"id": 1, "username": "ann"}]])
def test_people_without_a_single_age(spark, scratch, people):
    os.makedirs(f"{scratch}/json")
    with open(f"{scratch}/json/p.json", "w") as fh:
        fh.writelines(json.dumps(p) + "\n" for p in people)
    found = loads.people_json_to_parquet(spark, f"{scratch}/json", f"{scratch}/pq")
    assert [tuple(r) for r in found.collect()] == [(p["id"], p["username"], None) for p in people]


def test_blog_not_null_enforced(spark, scratch):
    os.makedirs(f"{scratch}/blogs")
    good = {"Id": 1, "First": "A", "Last": "B", "Url": "u", "Published": "1/2/2025", "Hits": 3,
            "Campaigns": []}
    with open(f"{scratch}/blogs/b.json", "w") as fh:
        fh.write(json.dumps(good) + "\n")
        fh.write(json.dumps({**good, "Id": 2, "Campaigns": ["x", None]}) + "\n")
        fh.write(json.dumps({**good, "Id": 3, "Hits": None}) + "\n")
        fh.write(json.dumps({**good, "Id": 4, "Published": "2026-13-40"}) + "\n")  # made-up impossible date
        fh.write(json.dumps({k: v for k, v in good.items() if k != "First"} | {"Id": 5}) + "\n")
    result = loads.blog_load_declared(spark, f"{scratch}/blogs", f"{scratch}/q")
    assert sorted(r.Id for r in result.accepted.collect()) == [1, 2, 4]
    assert sorted(r.Id for r in result.rejected.collect()) == [3, 5]
    assert (result.accepted_rows, result.rejected_rows) == (3, 2)


def test_text_sink_lines(spark, scratch, medium):
    candy = spark.createDataFrame([("CA", "Red", 5), (None, "Blue", None), ("TX", None, 7)],
                                  "State string, Color string, Count int")
    out = loads.sink_text_lines(candy, f"{scratch}/txt")
    assert sorted(r.value for r in out.collect()) == ["(CA,Red,5)", "(TX,null,7)", "(null,Blue,null)"]
    with pytest.raises(AnalysisException):
        files.write_text_lines(candy.select("State"), f"{scratch}/txt")


def test_partition_by_rule_writes_folders(spark, scratch, medium):
    candy = spark.read.parquet(f"{medium}/candy_counts.parquet")
    out = loads.partition_by_rule(candy, f"{scratch}/parts")
    assert_same(out, medium, loads.PARTITION_BY_RULE_SQL)
    assert sorted(d for d in os.listdir(f"{scratch}/parts") if d.startswith("partition=")) == \
        ["partition=0", "partition=1", "partition=2"]


def test_whole_files_reader(spark, scratch):
    os.makedirs(f"{scratch}/w")
    with open(f"{scratch}/w/a.txt", "w") as fh:
        fh.write("x\ny")
    rows = files.read_whole_files(spark, f"{scratch}/w").collect()
    assert [(r.path.endswith("a.txt"), r.content) for r in rows] == [(True, "x\ny")]


def test_word_count_from_text_files(spark, scratch):
    from adlytics.plans import words

    os.makedirs(f"{scratch}/texts")
    # Text made up for the test.
    with open(f"{scratch}/texts/one.txt", "w") as fh:
        fh.write("rain falls on rain\n\nthe  harbour\n")
    with open(f"{scratch}/texts/two.txt", "w") as fh:
        fh.write("harbour lights, harbour bells")
    counts = {r.word: r["count"] for r in words.word_count_files(spark, f"{scratch}/texts").collect()}
    assert counts == {"rain": 2, "falls": 1, "on": 1, "the": 1, "": 2, "harbour": 3, "lights,": 1, "bells": 1}


def test_text_lines_keep_carriage_returns(spark, scratch):
    candy = spark.createDataFrame([("CA", "Re\rd", 1)], "State string, Color string, Count int")
    assert [r.value for r in loads.sink_text_lines(candy, f"{scratch}/lines").collect()] == ["(CA,Re\rd,1)"]


def test_candy_reports_from_csv(spark, scratch):
    from adlytics.plans import candy

    os.makedirs(f"{scratch}/candy")
    with open(f"{scratch}/candy/mnm.csv", "w") as fh:
        fh.write("State,Color,Count\nCA,Red,10\nCA,Red,5\nCA,Blue,20\nTX,Red,7\n,Green,3\nTX,Blue,\n")
    rows = candy.read_candy_csv(spark, f"{scratch}/candy")
    assert dict(rows.dtypes) == {"State": "string", "Color": "string", "Count": "int"}
    top = sorted((r.State, r.rank, r.Color, r.total) for r in candy.top_colors_by_state(rows).collect())
    assert top == [("CA", 1, "Blue", 20), ("CA", 2, "Red", 15), ("TX", 1, "Red", 7)]


def test_csv_value_of_another_type_is_an_error(spark, scratch):
    with open(f"{scratch}/codes.csv", "w") as f:
        f.write("city,code\nOslo,150\nLima,15O\n")  # made up for the test: a letter among digits
    with pytest.raises(Exception, match="(?i)malformed|15O"):
        files.read_csv(spark, f"{scratch}/codes.csv", "city STRING, code INT").collect()
