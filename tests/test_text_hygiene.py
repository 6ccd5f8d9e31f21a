"""Text profile of deliveries: right counts, and no text moved only to drop repeated lines."""

from tarifflow.operators import quality
from tarifflow.operators.csv_records import headers_and_data, with_header


def test_repeated_lines_are_dropped_without_moving_their_text(spark):
    # made-up deliveries: k has a byte-order mark, padded text and one line twice; m has carriage returns
    rows = [("k", 1, "\ufeffa,b"), ("k", 2, " 1,2"), ("k", 2, " 1,2"), ("m", 1, "a,b\r"), ("m", 2, "e\u0301,4\r")]
    lines = spark.createDataFrame(rows, "object_key string, line_no long, line string")
    headers, data = headers_and_data(lines)
    report = quality.text_hygiene(lines, with_header(data, headers).localCheckpoint())
    assert sorted(map(tuple, report.collect())) == [("k", 2, 0, True, 1, 0, 0), ("m", 2, 2, False, 0, 1, 0)]
    assert "first(line" not in report._jdf.queryExecution().optimizedPlan().toString()
