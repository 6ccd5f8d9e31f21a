"""Column functions: file-name dates, month/day/year parsing, codes, prices."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarifflow.functions.codes import country_code
from tarifflow.functions.dates import parse_us_date, read_date_text, serial_datetime_text
from tarifflow.functions.paths import embedded_date, suffix_date
from tarifflow.functions.prices import price_number

D = dt.date


def one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_us_dates(spark):
    cases = {
        "11/01/2023": D(2023, 11, 1),
        "1/5/2023": D(2023, 1, 5),
        "02/29/2024": D(2024, 2, 29),
        "12/31/9999": D(9999, 12, 31),
        "11/01/2023 10:30:00": D(2023, 11, 1),
        "11/01/2023x": D(2023, 11, 1),
        " 11/01/2023": D(2023, 11, 1),
        "11/01/2023 ": D(2023, 11, 1),
        "02/29/2023": None,
        "02/30/2023": None,
        "13/01/2023": None,
        "2023-11-01": None,
        "": None,
        None: None,
        "11/01/23": None,
        "11/01/20234": None,
        "11/ 1/2023": None,
        "011/001/2023": None,
        "10/10/1582": D(1582, 10, 10),
        "sin fecha": None,
    }
    got = one(spark, list(cases), parse_us_date)
    assert dict(zip(cases, got)) == cases


def test_name_dates(spark):
    keys = [
        "sftp/d/public_rate_bo_20231101.xlsx",
        "sftp/d/public_rate_bo_20231101_v2.csv",
        "sftp/20220101/public_rate_bo_20231101.xlsx",
        "sftp/d/public_rate_bo_20231341.csv",
        "sftp/public_rates_gt/_SUCCESS",
    ]
    assert one(spark, keys, suffix_date) == [D(2023, 11, 1), None, D(2023, 11, 1), None, None]
    assert one(spark, keys, embedded_date) == [D(2023, 11, 1), D(2023, 11, 1), D(2022, 1, 1), None, None]


def test_country_codes(spark):
    names = ["Bolivia", "El Salvador", "Salvador", "bolivia", "BO", "Panama", None, "Colombia", "Honduras "]
    assert one(spark, names, country_code) == ["BO", "SV", "SV", None, None, None, None, "CO", None]


def test_prices(spark):
    cases = {
        "0.912": Decimal("0.912000"),
        "0,1800": Decimal("0.180000"),
        "$1.00": Decimal("1.000000"),
        " 13.23 ": Decimal("13.230000"),
        "1.2e-1": None,
        "N/A": None,
        "-": None,
        "": None,
        ".5": Decimal("0.500000"),
        "0.12345650": Decimal("0.123457"),
        "0.1234564999": Decimal("0.123456"),
        "1,234.5": None,
        None: None,
    }
    got = one(spark, list(cases), price_number)
    assert dict(zip(cases, got)) == cases


def test_date_text_forms(spark):
    cases = {
        "2024-10-02 00:00:00": D(2024, 10, 2),
        "2024-1-2T3:04:05": D(2024, 1, 2),
        "10/02/2024": D(2024, 10, 2),
        "10/2/2024 10:30:00": D(2024, 10, 2),
        "2024-02-30": None,
        "24-10-02": None,
        "junk": None,
        "2024-10-02 25:00:00": None,
    }
    got = one(spark, list(cases), read_date_text)
    assert dict(zip(cases, got)) == cases


@pytest.mark.parametrize(
    "serial,system,text",
    [(45597.0, 1900, "2024-11-01 00:00:00"), (45655.518, 1900, "2024-12-29 12:25:55"), (0.0, 1904, "1904-01-01 00:00:00")],
)
def test_serial_dates(spark, serial, system, text):
    df = spark.createDataFrame([(serial, system)], "s double, y int")
    assert df.select(serial_datetime_text(F.col("s"), F.col("y"))).collect()[0][0] == text


def test_price_number_uses_its_text_once():
    assert str(price_number(F.col("price_text"))).count("price_text") == 1


def test_price_number_of_uncommon_texts(spark):
    cases = {
        "5.": "5.000000", ",5": "0.500000", "0": "0.000000", "007.25": "7.250000", " \t$1,5\n": "1.500000", "0.00000049999": "0.000000",
        "0.0000005": "0.000001", ".": None, "$": None, "": None, " ": None, "1,234.5": None, "1,2,3": None, "1.2.3": None, "1 2": None,
        "$$1": None, "$ 1": None, "1\n2": None, "\u0661": None, "1" * 12: "1" * 12 + ".000000", "1" * 13: None, None: None,
    }
    got = one(spark, list(cases), price_number)
    assert [None if g is None else f"{g:f}" for g in got] == list(cases.values())
