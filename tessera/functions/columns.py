"""Column functions: built-in Spark expressions only, so they stay inside
whole-stage code generation and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names for day numbers 1 (Monday) to 7 (Sunday).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Miles to kilometres as the flight analyses use it (a rounded factor).
MILES_TO_KM = 1.6

# Arrival delay categories and their bounds in minutes: below 15 'None',
# 15 up to 60 'Slight', otherwise 'Huge'.
DELAY_SLIGHT_FROM = 15
DELAY_HUGE_FROM = 60

# Lower-case accented Latin vowels and the base vowel each one folds to (ñ is kept).
ACCENTED = "áàäâéèëêíìïîóòöôúùüû"
UNACCENTED = "aaaaeeeeiiiioooouuuu"

# Emoji code point ranges (Java regex class): pictographs U+1F300-U+1FAFF,
# symbols and dingbats U+2600-U+27BF, regional indicators U+1F1E6-U+1F1FF and the
# variation selector U+FE0F.
EMOJI_CLASS = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}\x{FE0F}]"
# The same ranges without the variation selector: the emoji proper.
EMOJI_CHAR_CLASS = r"[\x{1F300}-\x{1FAFF}\x{2600}-\x{27BF}\x{1F1E6}-\x{1F1FF}]"

# A link: 'http' followed by non-space characters.
LINK_PATTERN = r"http\S+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(*cols: str | Column) -> Column:
    """Parts joined by single spaces, null parts skipped (``CONCAT_WS`` semantics)."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def delay_category(c: str | Column) -> Column:
    """'None' below 15, 'Slight' from 15 to below 60, else 'Huge'.

    A null delay falls through to 'Huge', as the original rule does when rows are
    not cleaned first.
    """
    c = _col(c)
    return (
        F.when(c < DELAY_SLIGHT_FROM, F.lit("None"))
        .when(c < DELAY_HUGE_FROM, F.lit("Slight"))
        .otherwise(F.lit("Huge"))
    )


def delay_class(c: str | Column) -> Column:
    """Numeric delay class 0/1/2 with the bounds of :func:`delay_category`; null stays null."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c < DELAY_SLIGHT_FROM, F.lit(0))
        .when(c < DELAY_HUGE_FROM, F.lit(1))
        .otherwise(F.lit(2))
    )


def weekday_name(c: str | Column) -> Column:
    """Day number 1..7 to its English name (list index base 1)."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(c).cast("int"))


def miles_to_km(c: str | Column) -> Column:
    return _col(c) * F.lit(MILES_TO_KM)


def non_blank(c: str | Column) -> Column:
    """True when the value is present and not a single space (the empty string passes)."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(" "))


def year_between(c: str | Column, first: int, last: int) -> Column:
    """Year of a date column within [first, last]."""
    return F.year(_col(c)).between(first, last)


def cap(c: str | Column, n: int) -> Column:
    """Values above ``n`` become ``n``."""
    return F.least(_col(c), F.lit(n))


def presence_flag(c: str | Column) -> Column:
    """1 when the value is present and non-empty, else 0."""
    c = _col(c)
    return F.when(c.isNotNull() & (c.cast("string") != F.lit("")), 1).otherwise(0)


def portion_year(c: str | Column) -> Column:
    """Day of year divided by 365.0."""
    return F.dayofyear(_col(c)) / F.lit(365.0)


def utc_date_of_seconds(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def sentinel_to_int(c: str | Column) -> Column:
    """Text minutes to integer: 'NA' (any case, spaces ignored), '' and null give null."""
    t = F.trim(_col(c))
    return F.when(t.isNull() | (t == "") | (F.upper(t) == "NA"), F.lit(None).cast("int")).otherwise(
        t.try_cast("int")
    )


def fold_accents(c: str | Column) -> Column:
    """Lower-case, then accented vowels to their base vowel."""
    return F.translate(F.lower(_col(c)), ACCENTED, UNACCENTED)


def strip_emoji(c: str | Column) -> Column:
    """Each emoji code point replaced by one space."""
    return F.regexp_replace(_col(c), EMOJI_CLASS, " ")


def count_emoji(c: str | Column) -> Column:
    """Number of emoji code points (variation selectors included)."""
    return F.regexp_count(_col(c), F.lit(EMOJI_CLASS))


def has_link(c: str | Column) -> Column:
    return _col(c).rlike(LINK_PATTERN)


def clean_text(c: str | Column) -> Column:
    """Newlines to spaces, links removed, double spaces halved in one pass, lower case.

    The double-space replacement is a single left-to-right pass, so a run of three
    spaces becomes two.
    """
    t = F.regexp_replace(_col(c), "\n", " ")
    t = F.regexp_replace(t, LINK_PATTERN, "")
    t = F.regexp_replace(t, "  ", " ")
    return F.lower(t)


def count_pieces(c: str | Column, sep: str = " ") -> Column:
    """Pieces of the trimmed text split on ``sep`` (0 for an empty text)."""
    t = F.trim(_col(c))
    return F.when(t == "", F.lit(0)).otherwise(F.size(F.split(t, sep, -1)))


def split_trim(c: str | Column, sep: str = ",") -> Column:
    """Delimited text to an array with white space trimmed from each element."""
    return F.transform(F.split(_col(c), sep, -1), lambda x: F.trim(x))


def zip_pairs(ids: str | Column, names: str | Column, sep: str = ",") -> Column:
    """Pair two delimited lists by position into array<struct<id, name>>.

    The result has the length of the shorter list; a null list gives an empty array.
    """
    a = F.coalesce(split_trim(ids, sep), F.array().cast("array<string>"))
    b = F.coalesce(split_trim(names, sep), F.array().cast("array<string>"))
    n = F.least(F.size(a), F.size(b))
    zipped = F.arrays_zip(a.alias("id"), b.alias("name"))
    sliced = F.when(n > 0, F.slice(zipped, 1, n)).otherwise(F.array().cast(zipped_type()))
    return F.transform(sliced, lambda s: F.struct(s["id"].alias("id"), s["name"].alias("name")))


def zipped_type() -> str:
    return "array<struct<id:string,name:string>>"
