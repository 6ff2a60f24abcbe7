"""Parsing object keys into device, log type, nominal duration and start time.

Keys are never opened; everything is read from the name. The rules below are
the catalogue's definition of a log file and its time span.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start stamp shapes, searched anywhere in the key (directories included). Each digit is
# written out, which Java searches faster than counted digits.
_TWO = "[0-9][0-9]"
DASHED_STAMP = "-".join([_TWO + _TWO] + [_TWO] * 5)
UNDERSCORED_STAMP = "-".join([_TWO + _TWO, _TWO, "_".join([_TWO] * 4)])
# Device serial: 'C1' and four digits, case-sensitive, first match in the key.
DEVICE_SERIAL = r"C1\d{4}"

# Log type rules as SQL LIKE patterns, first match wins ('_' is a one-character
# wildcard), then the nominal length of each type in minutes.
LOG_TYPE_RULES = (
    ("%.bag", "bag"),
    ("%_sess_%", "driveu_session"),
    ("%_h264.mcap", "video"),
)
UNKNOWN_TYPE = "unknown"
LOG_MINUTES = {"bag": 10, "video": 1}
# The longest span a log index row can have.
LOG_MAX_SECONDS = 60 * max(LOG_MINUTES.values())

# Default index range: starts from 2025-01-01 00:00:00 to 2025-12-15 00:00:00,
# both ends inclusive.
INDEX_FROM = "2025-01-01 00:00:00"
INDEX_TO = "2025-12-15 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stamp_text(key: Column | str) -> Column:
    """The stamp a key's start is read from, or '' when it has none.

    The underscored stamp wins wherever it sits; otherwise the dashed one,
    which is only searched for then. The stamp is chosen before it is parsed,
    so an impossible underscored stamp is not replaced by a valid dashed one.
    """
    k = _col(key)
    return F.coalesce(F.regexp_substr(k, F.lit(UNDERSCORED_STAMP)), F.regexp_extract(k, DASHED_STAMP, 0))


def stamp_to_timestamp(stamp: Column | str) -> Column:
    """Parse a stamp of either shape as a zone-less timestamp; impossible values give NULL.

    The stamp's parts, which have fixed places, are joined as ISO text and cast
    with ``try_cast`` to ``TIMESTAMP_NTZ``, which involves no time zone and rejects
    days such as February 30 and hours such as 24. Empty or NULL stamps give NULL.
    """
    s = _col(stamp)
    time = F.concat_ws(":", *[F.substring(s, place, 2) for place in (12, 15, 18)])
    iso = F.concat(F.substring(s, 1, 10), F.lit(" "), time)
    return F.when(s != "", iso.try_cast("timestamp_ntz"))


def log_device(key: Column | str) -> Column:
    """First device serial in the key, or the empty string when there is none."""
    return F.regexp_extract(_col(key), DEVICE_SERIAL, 0)


def log_type(key: Column | str) -> Column:
    """Log type label by the first matching suffix rule, else 'unknown'.

    The text between a pattern's wildcards is compared first, which is much cheaper than
    the pattern. At the end of a key it suffices: one more character before it means that
    the key isn't the text alone.
    """
    k = _col(key)
    expr = None
    for pattern, label in LOG_TYPE_RULES:
        text = pattern.strip("%_")
        if pattern.endswith("%"):
            cond = k.contains(text) & k.like(pattern)
        else:
            cond = k.endswith(text) & (k != text) if "_" in pattern else k.endswith(text)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_TYPE))


def log_duration(type_col: Column | str) -> Column:
    """Nominal length in minutes of a log type (NULL for types without one)."""
    t = _col(type_col)
    expr = None
    for label, minutes in LOG_MINUTES.items():
        cond = t == F.lit(label)
        val = F.lit(minutes).cast("int")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def log_end(start: Column | str, minutes: Column | str) -> Column:
    """Start plus the nominal minutes; NULL when either is NULL."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(start))


def percent_encode(key: Column | str) -> Column:
    """Percent-encode a key's UTF-8 bytes for a restore manifest.

    Letters, digits and ``. - * _`` stay, a space becomes ``%20`` and every
    other byte (``/`` included) becomes ``%XX`` in upper case. ``url_encode``
    implements form encoding, which differs only in writing spaces as ``+``;
    a literal plus is already ``%2B``, so each remaining ``+`` was a space.
    """
    return F.replace(F.url_encode(_col(key)), F.lit("+"), F.lit("%20"))
