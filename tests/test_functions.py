"""Column functions on hand-picked values."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spoolhouse.functions import factors, identifiers, positions, times
from tests.support import position

SNAKE_CASES = {
    "PartCADTypeID": "part_cad_type_id",
    "Part2Name": "part2_name",
    "Size3D": "size3_d",
    "Wall_Max": "wall__max",
    "Ship To Name": "ship _to _name",
    "already_snake": "already_snake",
    "GrößeCode": "größe_code",
    "ZIP": "zip",
}


@pytest.fixture
def assert_maps(frame):
    def check(function, expected: dict, kind: str = "string") -> None:
        values = frame([(value,) for value in expected], f"value {kind}")
        assert (
            dict(values.select("value", function(F.col("value"))).collect()) == expected
        )

    return check


def test_snake_case_is_the_same_for_names_and_for_data(assert_maps):
    assert {name: identifiers.snake_case(name) for name in SNAKE_CASES} == SNAKE_CASES
    assert_maps(identifiers.snake_case_text, SNAKE_CASES)


@given(st.text("abXY1_ é"))
def test_snake_case_changes_a_name_only_once(name):
    assert identifiers.snake_case(
        identifiers.snake_case(name)
    ) == identifiers.snake_case(name)


def test_find_column_prefers_the_exact_spelling():
    assert identifiers.find_column(["ID", "Id"], "Id") == "Id"
    assert identifiers.find_column(["ModifiedDt"], "modifieddt") == "ModifiedDt"
    assert identifiers.find_column(["Id"], "Key") is None
    assert identifiers.find_column(["Id"], "") is None


def test_column_takes_any_name(frame):
    rows = frame([(1,)], "a int").toDF("odd.`name` here")
    assert rows.select(identifiers.column("odd.`name` here")).first()[0] == 1


def test_nominal_size_reads_plain_numbers_only(assert_maps):
    readable = {
        '"3"': 3.0,
        '.75"': 0.75,
        " 2.5\t": 2.5,
        "16.": 16.0,
        "1e1": 10.0,
        "-1": -1.0,
    }
    unreadable = dict.fromkeys(
        ["1/2", "1d", "28f", "3_6", "inf", "nan", "", "1 2", "٣", None]
    )
    assert_maps(factors.nominal_size, readable | unreadable)


def test_carbon_steel_wins_over_stainless(assert_maps):
    expected = {
        " carbon steel A53": 1.0,
        "Stainless Steel 316": 2.0,
        "STAINLESS STEEL clad CARBON STEEL": 1.0,
        "Carbon  Steel": None,
        None: None,
    }
    assert_maps(factors.material_factor, expected)


def test_time_text_is_parsed_only_if_it_is_iso(assert_maps):
    expected = {
        " 2024-02-29 ": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T23:59:59.123456789": datetime(2025, 1, 1, 23, 59, 59, 123456),
    }
    refused = dict.fromkeys(
        ["2025", "2025-3-1", "2025-02-30", "2025-01-01T10:00:00Z", "TBD", None]
    )
    assert_maps(times.parse_time_text, expected | refused)


def test_time_text_faults(assert_maps):
    expected = {
        "  ": "blank",
        "\t": "format",
        "2025-01-01\n": "format",
        "0000-01-01": "impossible",
        "2025-01-01 24:00:00": "impossible",
        "2025-01-01 10:00:60": "impossible",
        "0001-01-01": None,
        None: None,
    }
    assert_maps(times.time_text_fault, expected)


def test_calendar_helpers_ignore_daylight_saving(assert_maps):
    skipped = datetime(2025, 3, 9, 2, 30, 0, 500_000)
    assert_maps(times.hour_start, {skipped: datetime(2025, 3, 9, 2)}, "timestamp_ntz")
    assert_maps(times.week_start, {skipped: date(2025, 3, 3)}, "timestamp_ntz")
    end = times.literal(datetime(2025, 3, 9, 4))
    assert_maps(
        lambda start: times.seconds_between(start, end),
        {skipped: 5399.5},
        "timestamp_ntz",
    )


def test_positions_survive_being_written_as_text(assert_maps):
    text = positions.format_position(position(0xAB))
    assert_maps(positions.position_text, {position(0xAB): text, None: None}, "binary")
    malformed = dict.fromkeys(
        ["", "0xab", text[2:], text + "\n", "0x" + "g" * 20, None]
    )
    expected = {text: position(0xAB), text.upper(): position(0xAB)}
    assert_maps(positions.parse_position, expected | malformed)


def test_masks_of_any_length_are_read_from_their_low_end(assert_maps):
    def words(mask):
        numbers = positions.mask_word_indices(mask)
        return F.transform(numbers, lambda number: positions.mask_word(mask, number))

    expected = {
        b"\x01\x02": [0x0102],
        b"\xff" * 7: [2**56 - 1],
        b"\x80" + b"\x00" * 13 + b"\x05": [5, 0, 0x80],
        b"": [None],
        None: [None],
    }
    assert_maps(words, expected, "binary")
