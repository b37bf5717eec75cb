"""Tests for column value conversion and row digests."""

from math import inf, nan

from pyspark.sql import functions as F

from skytally.functions.cells import blank_to_null, all_non_empty, to_double, to_integer
from skytally.functions.fingerprints import DIGEST_COLUMNS, digest_sums, with_row_digest
from skytally.functions.text import normalize_text
from skytally.operators.aggregates import aggregate_by
from tests.support.compare import assert_same_rows
from tests.support.frames import frame

NBSP = "\N{NO-BREAK SPACE}"

# (input text, expected integer, expected double)
VALID_NUMBER_CASES = [
    ("12", 12, 12.0),
    (" \t12\v\r\n", 12, 12.0),
    ("+7", 7, 7.0),
    ("-007", -7, -7.0),
    (str(2**63 - 1), 2**63 - 1, 2.0**63),
    (str(-(2**63)), -(2**63), -(2.0**63)),
    (str(2**63), None, 2.0**63),
    ("12.0", None, 12.0),
    (".5", None, 0.5),
    ("5.", None, 5.0),
    ("2.5E+2", None, 250.0),
    ("1e400", None, inf),
    (" nAn ", None, nan),
    ("+INF", None, inf),
    ("\t-infinity", None, -inf),
]
INVALID_NUMBERS = [
    *(None, "", " ", "+", ".", "1e", "1 2", "1,5", "1.234,5"),
    *("1_000", "1d", "1.5f", "0x1A", "0x1p3"),
    *("-NaN", "n/d", "12 kg", "\x0112", f"12{NBSP}", "\N{ARABIC-INDIC DIGIT THREE}"),
]


def test_numeric_casts_accept_only_valid_numbers(spark):
    cases = VALID_NUMBER_CASES + [(text, None, None) for text in INVALID_NUMBERS]
    df = frame(spark, cases, "text string")
    assert_same_rows(df.select("text", to_integer("text"), to_double("text")), cases)


def test_unicode_whitespace_is_trimmed_but_counts_as_non_empty(spark):
    cases = [
        (None, None, False),
        ("", None, False),
        (" ", None, True),
        (f"\t{NBSP}\N{IDEOGRAPHIC SPACE}", None, True),
        (f"{NBSP}S P\n", "S P", True),
        ("\N{ZERO WIDTH SPACE}à", "\N{ZERO WIDTH SPACE}à", True),
    ]
    df = frame(spark, cases, "text string")
    assert_same_rows(
        df.select("text", blank_to_null("text"), all_non_empty("text")), cases
    )


def test_normalize_text_ignores_case_accents_and_unicode_form(spark):
    accent = "\N{COMBINING ACUTE ACCENT}"
    cases = [
        (" DOMÉSTICA", "domestica"),
        (f"Dome{accent}stica", "domestica"),
        (accent, None),
    ]
    assert_same_rows(
        frame(spark, cases, "text string").select("text", normalize_text("text")), cases
    )


def test_row_digest_is_consistent_with_row_equality(spark):
    rows = [
        *[("a", None, nan)] * 2,
        (None, "a", nan),
        ("a", "", nan),
        ("", "a", nan),
        ("a", "b", 0.0),
        ("a", "b", -0.0),
        ("ab", None, 0.0),
        ("a", "b", None),
    ]
    hashed_df = with_row_digest(
        frame(spark, rows, "a string, b string, c double"), ["a", "b", "c"]
    )
    assert (
        hashed_df.distinct().count()
        == hashed_df.select(*DIGEST_COLUMNS).distinct().count()
        == 7
    )


def test_group_digest_ignores_order_but_not_duplicates(spark):
    groups = {1: "xxy", 2: "yxx", 3: "xyy", 4: "y"}
    rows = [(group, letter) for group, letters in groups.items() for letter in letters]
    hashed_df = with_row_digest(
        frame(spark, rows, "group int, letter string"), ["letter"]
    )
    sums_df = aggregate_by(hashed_df, ["group"], **digest_sums())
    digests = dict(sums_df.select("group", F.struct(*DIGEST_COLUMNS)).collect())
    assert digests[1] == digests[2]
    assert len(set(digests.values())) == 3
