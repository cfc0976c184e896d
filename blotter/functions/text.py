"""Text keys and value conversions used by the analyses and loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TEXT = "null"
# A cast to double also takes ``25D`` and ``25f``, which are no numbers in data.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token(text, sep: str, index: int) -> Column:
    """Piece ``index`` (0-based) of the text split on the regex ``sep``; null when out of range."""
    return F.get(F.split(_col(text), sep), index)


def composite_key(*cols, sep: str = "_") -> Column:
    """Join key parts into one text, writing a null part as ``null``.

    Because the result is one text, different pairs that join to the same
    text (``A_B`` + ``C`` and ``A`` + ``B_C``) become one key.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(NULL_TEXT)) for c in cols])


def upper_text(text) -> Column:
    """Upper case; null stays null."""
    return F.upper(_col(text))


def double_or_zero(text) -> Column:
    """Parse a double; anything unparsable (or null) gives 0.0."""
    return F.coalesce(_col(text).try_cast("double"), F.lit(0.0))


def client_address(line) -> Column:
    """The text before the first ``-`` of a log line, trimmed; the whole line when it has none.

    A host name is therefore cut at its first hyphen
    (``dial-12.pool-3.example.net`` gives ``dial``).
    """
    return strip_white_space(F.substring_index(_col(line), "-", 1))


def strip_white_space(text) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` removes only spaces)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def numeric_equals(text, number: float) -> Column:
    """True where the text reads as a number equal to ``number`` (``025`` and ``25.0`` match 25)."""
    return _col(text).rlike(NUMBER_PATTERN) & (_col(text).try_cast("double") == F.lit(float(number)))


def plain_decimal(text) -> Column:
    """The number that the text writes as digits with an optional minus sign and fraction; null for anything else."""
    return F.when(_col(text).rlike(PLAIN_DECIMAL_PATTERN), _col(text).try_cast("double"))
