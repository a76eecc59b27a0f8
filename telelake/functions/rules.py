"""Validation rules and column expressions for viewing events.

All expressions are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation. Patterns use ``\\z`` (end of input) rather than
``$`` because Java's ``$`` also matches before a trailing newline, and the
rules must match the whole value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed contract id: 2 to 5 ASCII capitals, then ASCII digits, whole value.
CONTRACT_PATTERN = r"^[A-Z]{2,5}[0-9]+\z"
# Profiler's stricter contract pattern (2 to 4 capitals) and its sampling pattern (2 to 6).
PROFILE_CONTRACT_PATTERN = r"^[A-Z]{2,4}[0-9]+\z"
PROFILE_CONTRACT_SAMPLE_PATTERN = r"^[A-Z]{2,6}[0-9]+\z"
# Device MAC: 12 hex digits, or six hex pairs joined by colons, either case.
MAC_PATTERN = r"^([0-9A-Fa-f]{12}|([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2})\z"
# Event id: one or more of A-Z, a-z, 0-9, underscore and hyphen.
EVENT_ID_PATTERN = r"^[A-Za-z0-9_-]+\z"
# Duration text: optional minus, ASCII digits, optional fractional part.
DURATION_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A normalised MAC: 12 upper-case hex digits.
UPPER_HEX12_PATTERN = r"^[0-9A-F]{12}\z"

# Longest valid viewing session, in seconds (one day).
MAX_DURATION_SECONDS = 86400
# Default number of distinct devices per contract per day above which a contract is a sharing suspect.
DEFAULT_DEVICE_THRESHOLD = 10

# Violation labels, in the order they are joined into fraud_reasons.
LABEL_MISSING_EVENT_ID = "Missing event_id"
LABEL_MISSING_CONTRACT = "Missing contract_id"
LABEL_MISSING_MAC = "Missing device_mac"
LABEL_INVALID_DURATION = "Invalid total_duration_seconds"
LABEL_TEST_APP = "Test app BHD"
LABEL_INVALID_CONTRACT = "Invalid contract_id format"
LABEL_INVALID_MAC = "Invalid MAC format"
LABEL_TOO_MANY_DEVICES = "Too many devices"
REASON_SEPARATOR = ", "

# The test application whose rows are never trusted.
TEST_APP = "BHD"

# Device flags.
FLAG_NORMAL = "normal"
FLAG_MULTI = "multi_device"
FLAG_SUSPECT = "fraud_suspect"

# Text that stands in for NULL inside hashed keys.
NULL_KEY_TEXT = "_null_"


def blank(c: Column) -> Column:
    """True when the value is NULL or holds only U+0020 spaces (tabs and no-break spaces are not blank)."""
    return c.isNull() | (F.btrim(c, F.lit(" ")) == F.lit(""))


def space_trim(c: Column) -> Column:
    """Trim leading and trailing U+0020 spaces only."""
    return F.btrim(c, F.lit(" "))


def matches(c: Column, pattern: str) -> Column:
    """Regex test that is NULL-safe: a NULL value never matches."""
    return F.coalesce(c.rlike(pattern), F.lit(False))


def is_valid_contract(c: Column) -> Column:
    return matches(c, CONTRACT_PATTERN)


def is_valid_mac(c: Column) -> Column:
    return matches(c, MAC_PATTERN)


def duration_seconds(text: Column) -> Column:
    """Whole seconds from duration text, truncated toward zero; NULL unless the text is a plain decimal.

    ``'12.7'`` gives 12, ``'-3.9'`` gives -3, ``'NaN'``, ``''`` and NULL give NULL. A value too
    large for a long also gives NULL rather than failing the job.
    """
    integer_part = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    return F.when(matches(text, DURATION_PATTERN), integer_part.try_cast("bigint"))


def duration_value(text: Column) -> Column:
    """Duration text as a double when it is a plain decimal number, else NULL."""
    return F.when(matches(text, DURATION_PATTERN), text.try_cast("double"))


def normalize_mac(c: Column) -> Column:
    """Accepted MAC forms lose their colons and are upper-cased; any other value is returned unchanged."""
    return F.when(is_valid_mac(c), F.upper(F.translate(c, ":", ""))).otherwise(c)


def surrogate_key(*cols: Column) -> Column:
    """Lower-case hex MD5 over the UTF-8 text of the columns joined by '-', NULL written as '_null_'."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(text)


def round_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals, as a double.

    Exact integer arithmetic (a double quotient such as 3618/3600 is not exactly 1.005 and
    would round the wrong way). Both inputs are whole numbers; the denominator is positive.
    With q = floor((2 * |n| * 10^scale + d) / (2 * d)), the result is sign(n) * q / 10^scale.
    """
    unit = 10**scale
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    doubled = F.abs(n) * F.lit(2 * unit) + d
    q = floor_div(doubled, d * F.lit(2))
    return (F.signum(n) * q.cast("double")) / F.lit(float(unit))


def floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative whole numbers, exactly (the dividend is made a multiple of b first)."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
