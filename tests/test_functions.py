"""Tests for column expressions, using synthetic and deliberately malformed strings."""

import csv
import math
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fraudsieve.functions import geo, labels, numbers, times
from fraudsieve.operators.features import prepare_features
from fraudsieve.sources.workspace import create_local_dataframe
from tests.builders import make_dataframe, txn


def evaluate(spark, values, *expressions, kind="string") -> list[tuple]:
    """Evaluate the expressions for each value, exposed as column ``x``."""
    df = create_local_dataframe(spark, zip(values), f"x {kind}").select(*expressions)
    return list(map(tuple, df.collect()))


@pytest.fixture(
    params=[("true", "CORRECTED", "UTC"), ("false", "LEGACY", "America/New_York")]
)
def any_session(request, spark):
    session = spark.newSession()
    config_keys = ("ansi.enabled", "legacy.timeParserPolicy", "session.timeZone")
    for key, value in zip(config_keys, request.param, strict=True):
        session.conf.set(f"spark.sql.{key}", value)
    return session


def test_only_exact_yes_is_labelled_fraud(spark):
    label = labels.binary_label("x")
    actual = evaluate(
        spark, ["yes", "Yes", "yes ", "1", "", None], label, labels.class_name(label)
    )
    assert actual == [(1, "Fraud")] + [(0, "Non-Fraud")] * 5


def test_probability_at_threshold_is_not_fraud(spark):
    actual = evaluate(
        spark, [0.5, 0.500000001, None], labels.probability_class("x"), kind="double"
    )
    assert actual == [("Not Fraud",), ("Fraud",), (None,)]


def test_timestamp_parsing_is_independent_of_session_config(any_session):
    expected = {
        "07-01-2024 00:00": (0, 1),
        "06-01-2024 23:59": (23, 7),
        "31-12-1969 23:59": (23, 4),
        "10-03-2024 02:30": (2, 1),
        "29-02-2024 12:00": (12, 5),
        "29-02-2024": (None, 5),
        "29-02-2024 24:00": (None, 5),
        "29-02-2024 12:00\n": (None, 5),
        "29-02-2023 12:00": (None, None),
        "1-2-2024 12:00": (None, None),
        " 29-02-2024 12:00": (None, None),
        "": (None, None),
        None: (None, None),
    }
    actual = evaluate(
        any_session, expected, times.hour_of_day("x"), times.day_of_week("x")
    )
    assert actual == list(expected.values())


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(), min_size=50, max_size=200))
def test_valid_timestamps_parse_to_epoch_minutes(spark, datetimes):
    texts = [
        f"{t.day:02}-{t.month:02}-{t.year:04} {t.hour:02}:{t.minute:02}"
        for t in datetimes
    ]
    days = [(t.date() - date(1970, 1, 1)).days for t in datetimes]
    expected = [
        (d * 1440 + t.hour * 60 + t.minute,)
        for d, t in zip(days, datetimes, strict=True)
    ]
    assert evaluate(spark, texts, times.event_minute("x")) == expected


def test_coordinates_round_half_away_from_zero(any_session):
    expected = {
        "(Decimal('12.5'), Decimal('-12.5'))": (13, -13),
        "(Decimal('-0.4'), Decimal('0.49999999999999999999999'))": (0, 0),
        "(Decimal('3E-7'), Decimal('400'))": (3, 400),
        "(Decimal('1'),Decimal('2'))": (1, None),
        "(Decimal('NaN'), Decimal('2'))": (2, 2),
        "(Decimal('1.2.3'), Decimal('12345678901'))": (None, None),
        "nowhere": (None, None),
        None: (None, None),
    }
    assert evaluate(any_session, expected, *geo.parse_rounded_coordinates("x")) == list(
        expected.values()
    )


def test_coordinates_parse_to_requested_decimal_scale(spark):
    actual = evaluate(
        spark, ["-179.12345675"], geo.parse_coordinate_decimal("x", scale=7)
    )
    assert actual == [(Decimal("-179.1234568"),)]


def test_great_circle_distance_handles_date_line_and_antipodes(spark):
    point_pairs = [
        [0.0, 179.5, 0.0, -179.5],
        [12.3, 45.6, -12.3, -134.4],
        [5.0, 5.0, 5.0, 5.0],
    ]
    distance = geo.great_circle_km(*(col("x")[i] for i in range(4)))
    actual = [
        km for (km,) in evaluate(spark, point_pairs, distance, kind="array<double>")
    ]
    assert actual == pytest.approx([6371 * math.pi / 180, 6371 * math.pi, 0])


def test_finite_or_null_converts_nan_and_infinity_to_null(spark):
    values = [-1.5, math.nan, math.inf, -math.inf, None]
    actual = evaluate(
        spark,
        values,
        numbers.is_finite("x"),
        numbers.finite_or_null("x"),
        kind="double",
    )
    assert actual == [(True, -1.5)] + [(False, None)] * 4


def test_prepare_features_is_idempotent_and_label_is_optional(spark):
    df = make_dataframe(spark, [txn(1, flagged_fraud="yes")]).withColumn(
        "vpn_usage", lit(True)
    )
    prepared_df = prepare_features(df.withColumnRenamed("vpn_usage", "VPN_usage"))
    assert prepare_features(prepared_df).collect() == prepared_df.collect()
    assert (prepared_df.first().flagged_fraud, prepared_df.first().VPN_usage) == (
        1,
        "true",
    )
    assert prepare_features(df.drop("flagged_fraud")).first().latitude == 11
