"""Text helpers for Java regular expressions.

Java's ``\\s`` only knows ASCII white space unless ``(?U)`` is on, and even then it
leaves out the information separators U+001C to U+001F, which Python-style
``str.isspace`` treats as white space. ``WS_CLASS`` covers both, and ``trim``
(which removes only the space character) is replaced by ``strip_ws``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: Unicode White_Space plus U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, rf"(?U)^{WS_CLASS}+|{WS_CLASS}+$", "")


def collapse_ws(c: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(c, rf"(?U){WS_CLASS}+", " ")
