"""Column expressions for cleaning and deriving race data.

Each returns a ``Column`` made of built-in functions only, so it stays
inside whole-stage code generation. ANSI mode is on in Spark 4: every parse
of data that can be dirty uses ``try_cast`` so bad text becomes null instead
of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.schemas import CLIP_HIGH, CLIP_LOW, POINTS_BY_PLACE


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# A decimal number; casts alone would also read '7d' and 'NaN'.
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def position_number(col: str | Column) -> Column:
    """Place text such as ``'7'``, ``' 7 '`` or ``'7.0'`` as a double; ``'DNF'``, ``'7d'``, blanks -> null."""
    text = F.trim(_c(col))
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def json_value(col: str | Column) -> Column:
    """Text that is exactly one JSON value, as a VARIANT; other text -> null.

    The parser ignores what follows the first value it reads. Inside a list, text
    after the value is an error or a second element; inside an object, text that
    would close the list early is an error. So only whole values pass both.
    """
    text = _c(col)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value": '), text, F.lit(', "complete": true}')))
    whole = F.try_variant_get(named, "$.complete", "boolean") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(whole, F.try_variant_get(listed, "$[0]", "variant"))


def int_text(col: str | Column) -> Column:
    """Number text trimmed and read as a long; anything else -> null."""
    return F.trim(_c(col)).try_cast("bigint")


def is_sprint_name(col: str | Column) -> Column:
    """A session name containing 'sprint' in any letter case; null names are not sprints."""
    return F.coalesce(F.lower(_c(col)).contains("sprint"), F.lit(False))


def sprint_format(col: str | Column) -> Column:
    """A calendar format equal to 'sprint' ignoring case; null -> False."""
    return F.coalesce(F.lower(_c(col)) == F.lit("sprint"), F.lit(False))


# 'D days HH:MM:SS.ffffff', the text form of a lap duration in the stored tables.
_DURATION = r"^(\d+) days (\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$"


def duration_seconds(col: str | Column) -> Column:
    """Duration text ``'0 days 00:01:29.708000'`` in seconds; null, 'NaT' or other text -> null.

    One pattern test decides validity; the parts then come from a single
    split on blanks and colons: [days, 'days', hours, minutes, seconds].
    """
    c = _c(col)
    parts = F.split(c, "[ :]")
    days, hours, minutes, secs = (F.element_at(parts, i).try_cast("double") for i in (1, 3, 4, 5))
    return F.when(c.rlike(_DURATION), days * 86400 + hours * 3600 + minutes * 60 + secs)


def points_for_place(place: str | Column) -> Column:
    """Championship points of a finishing place: 25, 18, ..., 1 for places 1-10, else 0."""
    p = _c(place)
    table = F.array(*[F.lit(float(v)) for v in POINTS_BY_PLACE])
    whole = p.isNotNull() & (p == F.floor(p)) & p.between(1, len(POINTS_BY_PLACE))
    return F.when(whole, F.element_at(table, p.cast("int"))).otherwise(F.lit(0.0))


def clip(col: str | Column, low: float = CLIP_LOW, high: float = CLIP_HIGH) -> Column:
    """Clamp to ``[low, high]``; null stays null."""
    return F.least(F.greatest(_c(col), F.lit(low)), F.lit(high))


def season_weight(year: str | Column, weights: dict[int, float], default: float) -> Column:
    """Training weight of a season from a small literal map, ``default`` for other seasons."""
    pairs = []
    for y, w in sorted(weights.items()):
        pairs += [F.lit(int(y)), F.lit(float(w))]
    lookup = F.create_map(*pairs) if pairs else None
    if lookup is None:
        return F.lit(float(default))
    return F.coalesce(F.element_at(lookup, _c(year).cast("int")), F.lit(float(default)))


def null_if_not_finite(col: str | Column) -> Column:
    """NaN and plus or minus infinity become null."""
    c = _c(col)
    return F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None)).otherwise(c)


def date_value(date_text: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; other text -> null."""
    return F.try_to_date(_c(date_text), "yyyy-MM-dd")


def utc_midnight(date_text: str | Column) -> Column:
    """A ``YYYY-MM-DD`` day at 00:00 UTC as a timestamp, whatever the session time zone."""
    return F.try_to_timestamp(
        F.concat(F.trim(_c(date_text)), F.lit(" 00:00:00 +0000")),
        F.lit("yyyy-MM-dd HH:mm:ss Z"),
    )
