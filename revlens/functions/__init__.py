"""Column helpers built from Spark's own expressions (no Python UDFs)."""

from revlens.functions.dates import boundary_diff, month_start, months_between_starts, quarter_start
from revlens.functions.money import cents_to_dollars, div0, dollars_to_cents
from revlens.functions.text import WS_CLASS, collapse_ws, strip_ws
from revlens.functions.versions import latest_by_key

__all__ = [
    "boundary_diff", "month_start", "months_between_starts", "quarter_start",
    "cents_to_dollars", "div0", "dollars_to_cents",
    "WS_CLASS", "collapse_ws", "strip_ws", "latest_by_key",
]
