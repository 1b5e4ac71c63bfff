"""Text cleaning as built-in column expressions (JVM-side, codegen-friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.isspace() defines it: the ASCII controls
# tab to carriage return, the separators 0x1C-0x1F, space, next-line, no-break
# space, ogham space, the spaces 0x2000-0x200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class body.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# Characters removed anywhere in a cell: tab, carriage return, line feed.
LINE_CONTROLS = "\t\r\n"
BOM = "\ufeff"


def strip_ws(c: Column) -> Column:
    """Strip outer Unicode white space (inner spaces stay)."""
    return F.btrim(c, F.lit(WHITESPACE))


def drop_line_controls(c: Column) -> Column:
    """The text without tabs and line breaks. Most texts have none, and ``replace`` hands those on as they are."""
    for control in LINE_CONTROLS:
        c = F.replace(c, F.lit(control), F.lit(""))
    return c


def scrub(c: Column) -> Column:
    """One export cell: drop tabs and line breaks, strip, null becomes ''.

    Idempotent, never null, never starts or ends with white space.
    """
    return F.coalesce(strip_ws(drop_line_controls(c)), F.lit(""))


def scrub_cells(cells: Column) -> Column:
    """Scrub every cell of an array, keeping its length and order."""
    return F.transform(cells, scrub)


def clean_header(c: Column) -> Column:
    """One header cell: drop BOMs, tabs and line breaks, strip, unquote once."""
    s = strip_ws(F.translate(c, BOM + LINE_CONTROLS, ""))
    quoted = (F.length(s) >= 2) & s.startswith('"') & s.endswith('"')
    return strip_ws(F.when(quoted, F.substring(s, F.lit(2), F.length(s) - 2)).otherwise(s))


def clean_headers(header: Column) -> Column:
    return F.transform(header, clean_header)


def blank(c: Column) -> Column:
    """NULL, or after stripping '', '-' or 'nan' in any case."""
    return c.isNull() | F.lower(strip_ws(c)).isin("", "-", "nan")


def split_terms(text: Column) -> Column:
    """Search terms: split on ',', full-width comma, CR and LF; strip; drop empties."""
    parts = F.split(F.coalesce(text, F.lit("")), "[,，\r\n]")
    return F.filter(F.transform(parts, strip_ws), lambda t: t != "")
