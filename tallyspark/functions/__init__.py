"""Column expressions shared by the operators."""

from .dates import order_day
from .numbers import lenient_amount, pct, rate_pct, round2
from .text import blank, clean_header, clean_headers, scrub, scrub_cells, split_terms, strip_ws

__all__ = [
    "blank",
    "clean_header",
    "clean_headers",
    "lenient_amount",
    "order_day",
    "pct",
    "rate_pct",
    "round2",
    "scrub",
    "scrub_cells",
    "split_terms",
    "strip_ws",
]
