"""The distributed CSV parser against Python's csv module (a brute-force reading
of each whole object) on the given tables and on small made-up files."""

import csv
import io

import pytest

from tarifflow.operators import csv_records as csv_parsing
from tarifflow.operators.csv_records import parse_delivery_csv, split_headers, csv_records
from tarifflow.operators.standardize import standardize_fields
from tarifflow.sources.landing import read_table


def expected_records(pdf):
    pdf = pdf.drop_duplicates(["object_key", "line_no"]).sort_values(["object_key", "line_no"])
    out = {}
    for key, g in pdf.groupby("object_key"):
        text = "\n".join(l[:-1] if l.endswith("\r") else l for l in g["line"])
        recs = list(csv.reader(io.StringIO(text, newline="")))
        hdr = recs[0]
        if hdr and hdr[0].startswith("﻿"):
            hdr[0] = hdr[0][1:]
        for i, r in enumerate(recs[1:], 1):
            m = {}
            for j, h in enumerate(hdr):
                if h in m:
                    continue
                v = r[j] if j < len(r) else None
                m[h] = v if v != "" else None
            out[(key, i)] = m
    return out


def run(spark, lines, block):
    got = parse_delivery_csv(lines, block_lines=block).collect()
    return {(r["object_key"], r["record_no"]): dict(r["fields"]) for r in got}


@pytest.mark.parametrize("folder_fixture,block", [("small", 1 << 15), ("small", 5), ("odd", 7)])
def test_parse_matches_python_csv(spark, request, folder_fixture, block):
    folder = request.getfixturevalue(folder_fixture)
    lines = read_table(spark, folder, "delivery_lines")
    assert run(spark, lines, block) == expected_records(lines.toPandas())


def test_made_up_edge_cases(spark):
    # Made-up file text for the test: BOM, CRLF, quoted commas, doubled
    # quotes, a field spanning lines, short and long records, a repeated
    # line copy and a final unclosed quote.
    text_lines = [
        "﻿a,b,c\r",
        '1,"x,y",3',
        '2,"he said ""hi""",',
        '3,"multi',
        'line, text",4',
        "5",
        "6,7,8,9",
        '7,"open',
    ]
    rows = [("k", i + 1, t) for i, t in enumerate(text_lines)] + [("k", 2, text_lines[1])]
    lines = spark.createDataFrame(rows, "object_key string, line_no long, line string")
    got = run(spark, lines, 3)
    assert got[("k", 1)] == {"a": "1", "b": "x,y", "c": "3"}
    assert got[("k", 2)] == {"a": "2", "b": 'he said "hi"', "c": None}
    assert got[("k", 3)] == {"a": "3", "b": "multi\nline, text", "c": "4"}
    assert got[("k", 4)] == {"a": "5", "b": None, "c": None}
    assert got[("k", 5)] == {"a": "6", "b": "7", "c": "8"}
    assert got[("k", 6)] == {"a": "7", "b": "open", "c": None}
    headers, data = split_headers(csv_records(lines, 3))
    h = headers.collect()[0]
    assert h["names"] == ["a", "b", "c"] and h["bom"]
    last = data.where("record_no = 6").collect()[0]
    assert not last["closed"]


def test_text_is_never_dealt_out_again_for_a_join(spark):
    lines = spark.createDataFrame([("k", 1, "a,b"), ("k", 2, "1,2")], "object_key string, line_no long, line string")
    plan = parse_delivery_csv(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_share_of_a_task_does_not_grow(spark, monkeypatch):
    monkeypatch.setattr(csv_parsing, "TASK_ROWS", 10)
    for n in (200, 2000):
        lines = spark.range(n).selectExpr("concat('k', id % 2) AS object_key", "id AS line_no", "concat('a,', id) AS line")
        assert csv_parsing.dealt(lines, n, "object_key", "line_no").rdd.getNumPartitions() == n // 10
        assert csv_parsing.csv_records(lines, 16).count() == n
    plan = csv_parsing.csv_records(lines, 16)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [object_key" in plan


def test_standard_columns_are_found_once_per_delivery(spark):
    # made-up delivery: other column order and case, one empty field
    rows = [("k", 1, "PAIS,x,fecha_de_reporte,consumo"), ("k", 2, 'Bolivia,"1,5",11/02/2023,\r')]
    lines = spark.createDataFrame(rows, "object_key string, line_no long, line string")
    headers, data = csv_parsing.headers_and_data(lines)
    directory = spark.createDataFrame([], "full_name string, code string")
    read = standardize_fields(csv_parsing.with_header(data, headers), directory, keep_raw=("pais", "x"))
    row = read.collect()[0]
    assert (row["CTRY_CD"], str(row["RPRT_DT"]), row["CNSMPT"], row["RT"]) == ("BO", "2023-11-02", None, None)
    assert (row["raw_pais"], row["raw_x"]) == ("Bolivia", "1,5")
    places = headers.collect()[0]["places"]
    assert places[:2] == [2, 0] and places[2] == -1
