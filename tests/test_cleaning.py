"""Tests for cleaning rules against hand-computed results. The malformed values are synthetic."""

import sys
import unicodedata

import pytest

from billwright import schemas
from billwright.functions.values import WHITESPACE_CHARS
from billwright.operators.cleaning import clean_billing, build_cleaning_audit
from tests.support import bill, cleaned, make_dataframe, values

NAN = float("nan")


def test_keeps_only_valid_iso_dates(spark):
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29T00:00:00Z",
        " 2024-02-29",
        None,
    ]
    parsed_dates = values(cleaned(spark, [bill(date=text) for text in dates]), "date")
    assert [str(date) for date in parsed_dates] == ["2024-02-29"]


def test_accepts_extra_date_formats_when_configured(spark):
    raw_df = make_dataframe(
        spark, [bill(date=text) for text in ("01/02/2024", "2024-02-01", "20240201")]
    )
    parsed_dates = values(clean_billing(raw_df, ["dd/MM/yyyy"]), "date")
    assert [str(date) for date in parsed_dates] == ["2024-02-01"] * 2


def test_extra_date_formats_parse_strictly_and_ignore_time_zone(strained_spark):
    valid = ["20240229", "2024-02-29T23:59:59Z", "29/02/2024"]
    invalid = [
        "20230229",
        "2024-02-29t23:59:59z",
        "2024-02-29T24:00:00Z",
        "9/2/2024",
        " 20240229",
    ]
    raw_df = make_dataframe(
        strained_spark, [bill(date=text) for text in valid + invalid]
    )
    parsed_dates = values(
        clean_billing(raw_df, ["yyyyMMdd", "yyyy-MM-ddTHH:mm:ssZ", "dd/MM/yyyy"]),
        "date",
    )
    assert [str(date) for date in parsed_dates] == ["2024-02-29"] * 3


def test_numbers_are_clipped_and_missing_values_are_null(spark):
    columns = ("cpu_utilisation", "memory_utilisation", "usage_hours", "cost_usd")
    rows = [bill(**dict.fromkeys(columns, x)) for x in (-5.0, 120.0, None, NAN)]
    assert values(cleaned(spark, rows), *columns) == [
        (0, 0, 0, 0),
        (100, 100, 24, 120),
        (None,) * 4,
        (None,) * 4,
    ]


def test_storage_gb_is_kept_only_for_exact_storage_service_names(spark):
    cases = [
        ("S3", 50.0),
        ("S3", None),
        ("EBS", NAN),
        ("EC2", 50.0),
        ("s3", 50.0),
        ("S3 ", 50.0),
    ]
    rows = [bill(service=service, storage_gb=size) for service, size in cases]
    assert values(cleaned(spark, rows), "storage_gb") == [50, 0, 0, 0, 0, 0]


def test_names_are_normalised_but_ids_are_not(spark):
    texts = ["\t Night Shift\xa0", "ПЛАТЕЖИ", " N/A ", "None", "", None]
    cleaned_df = cleaned(spark, [bill(team=text, resource_id=text) for text in texts])
    assert values(cleaned_df, "team") == [
        "night shift",
        "платежи",
        None,
        "none",
        None,
        None,
    ]
    assert values(cleaned_df, "resource_id") == [text or None for text in texts]


def test_whitespace_chars_match_unicode_separators_and_control_whitespace():
    separators = (
        chr(n) for n in range(sys.maxunicode) if unicodedata.category(chr(n))[0] == "Z"
    )
    assert set(WHITESPACE_CHARS) == {*separators, *"\t\n\v\f\r\x85"}


def test_date_parts_use_iso_week_and_calendar_year(spark):
    cleaned_df = cleaned(spark, [bill(date="2024-12-30"), bill(date="2024-12-29")])
    assert values(cleaned_df, *schemas.CALENDAR) == [
        (2024, 12, 0, False, 1, 4),
        (2024, 12, 6, True, 52, 4),
    ]
    assert dict(cleaned_df.dtypes) == schemas.BILLING_CLEAN


def test_audit_counts_credits_only_on_valid_rows(spark):
    rows = [
        bill(cost_usd=-3.0),
        bill(cost_usd=-3.0, date="soon"),
        bill(cost_usd=NAN),
        bill(date=None),
    ]
    assert values(build_cleaning_audit(make_dataframe(spark, rows))) == [
        (4, 2, 1, 2, 2)
    ]


def test_error_lists_missing_columns(spark):
    with pytest.raises(schemas.MissingColumnsError, match="team, cost_usd"):
        clean_billing(make_dataframe(spark, [bill()]).drop("cost_usd", "team"))
