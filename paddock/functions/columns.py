"""Scalar column functions.  All are built-in Spark expressions, so they stay
inside whole-stage code generation; none raises on dirty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of a race start: date and UTC clock time.
RACE_TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"


def string_concat(*parts: Column | str) -> Column:
    """Join columns and plain texts, such as separators; null when any part is
    null (unlike ``concat_ws``)."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, exactly as given; null if either is null."""
    return F.concat(forename, F.lit(" "), surname)


def string_split_index(s: Column, sep: str, index: int) -> Column:
    """Element ``index`` (0-based) of ``s`` split on ``sep``; null when absent."""
    return F.get(F.split(s, sep), index)


def first_word(s: Column) -> Column:
    """Text before the first space, or the whole text when it has none."""
    return string_split_index(s, " ", 0)


def second_word(s: Column) -> Column:
    """Text between the first and second space; null when there is no space."""
    return string_split_index(s, " ", 1)


def string_upper(s: Column) -> Column:
    return F.upper(s)


def parse_timestamp(date: Column, time: Column) -> Column:
    """``date time`` read as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the
    session zone; null for a placeholder, an empty or an unparsable time."""
    text = F.concat(date, F.lit(" "), time, F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_PATTERN + "XXX"))


parse_race_timestamp = parse_timestamp


def format_date(d: Column, pattern: str = "dd-MM-yyyy") -> Column:
    return F.date_format(d, pattern)


def audit_timestamp() -> Column:
    """One 'now' for every row of a query."""
    return F.current_timestamp()


def position_score(position: Column, base: int = 11) -> Column:
    """Score of a finishing position: ``base - position``."""
    return F.lit(base) - position


def case_when(cond: Column, value: Column) -> Column:
    """A conditional with an implicit null branch."""
    return F.when(cond, value)


def count_when(cond: Column) -> Column:
    """Number of rows meeting ``cond``; 0 when none do."""
    return F.count(F.when(cond, F.lit(1)))
