"""Hand-written cases for the column expressions: scores, bands, targets, addresses, text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from exposcope.functions import band, email_is_valid, html_escape, risk_score, service_key, severity, strip_ws, target_kind


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "bonus, malicious, expected",
    [(0, 0, 1), (3, 0, 4), (4, 5, 10), (4, 100, 10), (2, None, 3), (None, None, 1), (1, -5, -3)],
)
def test_risk_score_caps_at_ten_and_treats_null_as_zero(spark, bonus, malicious, expected):
    df = spark.createDataFrame([(bonus, malicious)], "b int, m bigint")
    assert df.select(risk_score("b", "m").alias("r")).first()["r"] == expected


@pytest.mark.parametrize(
    "score, label",
    [(10, "Critical"), (9, "Critical"), (8.9, "High"), (8, "High"), (7, "High"), (6, "Medium"), (4, "Medium"),
     (3, "Low"), (1, "Low"), (0, "Informational"), (-2, "Informational")],
)
def test_severity_bands(spark, score, label):
    assert _one(spark, severity, float(score), "double") == label


@pytest.mark.parametrize("score, label", [(9, "Critical"), (7, "High"), (4, "Medium"), (3.9, "Low"), (0, "Low")])
def test_four_colour_bands_put_zero_in_low(spark, score, label):
    assert _one(spark, band, float(score), "double") == label


@pytest.mark.parametrize(
    "target, kind",
    [
        ("10.0.0.0/24", "cidr"),
        ("999.999.999.999/99", "cidr"),
        ("10.0.0.1", "ipv4"),
        ("010.001.000.255", "ipv4"),
        ("10.0.0.256", "invalid"),
        ("scan.example.org", "hostname"),
        ("Edge-GW01.Core.Example.NET", "hostname"),
        ("demo.web-shop.store", "invalid"),
        ("host.example.c0m", "invalid"),
        ("localhost", "invalid"),
        ("-bad.example.com", "invalid"),
        ("bad-.example.com", "invalid"),
        ("under_score.example.com", "invalid"),
        ("::1", "invalid"),
        ("fe80::1", "invalid"),
        ("１０.0.0.1", "invalid"),
        ("10.0.0.1/", "invalid"),
        ("a" * 63 + ".com", "hostname"),
        ("a" * 64 + ".com", "invalid"),
        ("", "invalid"),
        (None, "invalid"),
    ],
)
def test_target_shapes(spark, target, kind):
    assert _one(spark, target_kind, target, "string") == kind


@pytest.mark.parametrize(
    "address, ok",
    [
        ("soc@example.com", True),
        ("  soc@example.com\t", True),
        ("soc team@example.com", False),
        ("soc@localhost", False),
        ("soc@@example.com", False),
        ("", False),
        ("ops@exämple.de", True),
        (None, False),
    ],
)
def test_email_shape(spark, address, ok):
    assert _one(spark, email_is_valid, address, "string") is ok


def test_strip_removes_unicode_whitespace_but_keeps_inner_spaces(spark):
    assert _one(spark, strip_ws, "　\t a b  \r\n", "string") == "a b"


def test_service_key_lowercases_and_strips(spark):
    assert _one(spark, service_key, " SSH\t", "string") == "ssh"
    assert _one(spark, service_key, "Ms-Wbt-Server", "string") == "ms-wbt-server"


def test_html_escape(spark):
    assert _one(spark, html_escape, "<b>\"R&D\" 'x'</b>", "string") == (
        "&lt;b&gt;&quot;R&amp;D&quot; &#x27;x&#x27;&lt;/b&gt;"
    )
