"""The two access-log line grammars as Java regular expressions.

Both formats begin::

    ip ident user [dd/Mon/yyyy:HH:mm:ss +zzzz] "method path protocol" status bytes "referer" "agent"

Traefik continues `` counter "router" "backend" <digits>ms``; Combined allows
``-`` for bytes and one optional trailing token, the request time in seconds.
Neither pattern is anchored at the end, so a Traefik line also matches
Combined (its counter read as seconds): Traefik is always tried first.

"White space" here is exactly space, tab, newline, form feed and carriage
return, so ``S`` below is spelled out instead of relying on ``\\S``, whose
Java meaning also excludes the vertical tab.

Each field is pulled out with one regular-expression pass per line: the
whole match is rewritten to the captured groups joined by a newline and then
split. Lines never hold a newline (they are split on it), so the separator
cannot collide with field text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_S = r"[^\t\n\f\r ]"  # one non-white-space character
_WS = r"[\t\n\f\r ]"  # one white-space character

_COMMON = (
    rf"^({_S}+) "  # 1 ip
    rf"{_S}+ "  # ident
    rf"({_S}+) "  # 2 user
    r"\[([^\]]+)\] "  # 3 timestamp
    rf'"({_S}+) ({_S}+) ([^"]+)" '  # 4 method, 5 path, 6 protocol
    r"(\d+) "  # 7 status
)

# Traefik extended CLF: 13 groups; the request counter is not captured.
TRAEFIK_PATTERN = (
    _COMMON
    + r"(\d+) "  # 8 bytes
    + r'"([^"]*)" '  # 9 referer
    + r'"([^"]*)" '  # 10 user agent
    + r"\d+ "  # request counter
    + r'"([^"]*)" '  # 11 router
    + r'"([^"]*)" '  # 12 backend
    + r"(\d+)ms"  # 13 duration in ms
)

# Apache/Nginx Combined with an optional request time: 11 groups.
COMBINED_PATTERN = (
    _COMMON
    + r"(\d+|-) "  # 8 bytes or '-'
    + r'"([^"]*)" '  # 9 referer
    + r'"([^"]*)"'  # 10 user agent
    + rf"(?:{_WS}+({_S}+))?"  # 11 request time in seconds
)

TRAEFIK_GROUPS = 13
COMBINED_GROUPS = 11

# Timestamp layout inside the brackets, with a numeric UTC offset.
CLF_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# A request-time token counts as a number when it is digits with an optional
# sign, decimal point and exponent.
SECONDS_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_SEP = "\n"


def _fields(line: Column, pattern: str, groups: int) -> Column:
    """Array of the captured groups, or null when the line does not match."""
    replacement = _SEP.join(f"${i}" for i in range(1, groups + 1)) + _SEP
    rewritten = F.regexp_replace(line, F.lit(pattern), F.lit(replacement))
    parts = F.split(rewritten, _SEP, -1)
    return F.when(rewritten != line, parts)


def traefik_fields(line: Column) -> Column:
    """The 13 Traefik groups of ``line`` as an array (1-based order), else null."""
    return _fields(line, TRAEFIK_PATTERN, TRAEFIK_GROUPS)


def combined_fields(line: Column) -> Column:
    """The 11 Combined groups of ``line`` as an array (1-based order), else null."""
    return _fields(line, COMBINED_PATTERN, COMBINED_GROUPS)


def matches_traefik(line: Column) -> Column:
    return line.rlike(TRAEFIK_PATTERN)


def matches_combined(line: Column) -> Column:
    return line.rlike(COMBINED_PATTERN)
