"""Column expressions: title case, parsing, blanks, booleans, fingerprints, rounding."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislekit.functions import (
    blank_to_null,
    fingerprint,
    parse_boolean,
    parse_int_truncated,
    percent_of,
    title_case,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,expected", [
    ("eCO t-sHIRT", "Eco T-Shirt"), ("  NIMBUS PHONE ", "Nimbus Phone"), ("pan set", "Pan Set"),
    ("élan vital", "Élan Vital"), ("x2y", "X2Y"), ("", ""), (None, None), ("\tquill  memoir\n", "Quill  Memoir"),
])
def test_title_case(spark, raw, expected):
    assert _one(spark, title_case, raw) == expected


def test_title_case_ignores_input_case(spark):
    names = ["drift T-shirt", "DRIFT t-SHIRT", "dRiFt t-ShIrT"]
    out = {_one(spark, title_case, n) for n in names}
    assert out == {"Drift T-Shirt"}


@pytest.mark.parametrize("raw,expected", [
    (" Yes ", True), ("y", True), ("TRUE", True), ("1", True), ("No", False), ("n", False), ("0", False),
    ("False", False), ("unknown", None), ("", None), (None, None),
])
def test_parse_boolean(spark, raw, expected):
    assert _one(spark, parse_boolean, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("34.0", 34), (" 7 ", 7), ("-2.7", -2), ("2.7", 2), ("n/a", None), ("", None), ("99999999999", None),
])
def test_parse_int_truncated(spark, raw, expected):
    assert _one(spark, parse_int_truncated, raw) == expected


@pytest.mark.parametrize("raw,expected", [(" \t\n", None), ("", None), (" a ", " a "), (None, None)])
def test_blank_to_null(spark, raw, expected):
    assert _one(spark, blank_to_null, raw) == expected


def test_fingerprint_is_sha256_of_joined_text(spark):
    df = spark.createDataFrame([("a", None, "c")], "p string, q string, r string")
    got = df.select(fingerprint(["p", "q", "r"]).alias("f")).first()["f"]
    assert got == hashlib.sha256("a||<NULL>||c".encode()).hexdigest()


def test_fingerprint_needs_columns():
    with pytest.raises(ValueError):
        fingerprint([])


@pytest.mark.parametrize("part,whole,expected", [
    (1, 8, 12.5), (1, 3, 33.33), (2, 3, 66.67), (1, 200000, 0.0), (-1, 8, -12.5), (5, 0, None), (1, 16, 6.25),
    (1, 32, 3.13), (-1, 32, -3.13),
])
def test_percent_of_rounds_half_away_from_zero(spark, part, whole, expected):
    df = spark.createDataFrame([(Decimal(part), Decimal(whole))], "p decimal(20,2), w decimal(20,2)")
    assert df.select(percent_of("p", "w").alias("x")).first()["x"] == expected
