"""Single-pass decoding of HTML character references, as a Spark expression.

The text is cut into pieces that are either one character reference, a run
without ``&``, or a lone ``&``; each reference piece is decoded and the
pieces are joined again.  Decoded output is never scanned a second time, so
``&amp;amp;`` becomes ``&amp;``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentiframe.functions.text import col_of

# Named references that are decoded, with their characters.
NAMED_REFERENCES = {
    "&amp;": "&",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&apos;": "'",
    "&nbsp;": "\u00a0",
}

_PIECES = r"&(?:amp|lt|gt|quot|apos|nbsp);|&#[0-9]+;|&#[xX][0-9a-fA-F]+;|[^&]+|&"

#: Decoding drops one leading mark; with this one in front, a decoded U+FEFF stays.
_BYTE_ORDER_MARK = "0000FEFF"


def _code_point_char(cp: Column) -> Column:
    valid = (cp >= 1) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.concat(F.lit(_BYTE_ORDER_MARK), F.lpad(F.hex(cp), 8, "0"))), "UTF-32"))


def _decode_piece(p: Column) -> Column:
    named = None
    for ref, ch in NAMED_REFERENCES.items():
        named = F.when(p == ref, F.lit(ch)) if named is None else named.when(p == ref, F.lit(ch))
    body = F.regexp_extract(p, r"^&#0*([0-9]{1,7});$", 1)
    dec = F.when(body != "", _code_point_char(body.cast("long")))
    hbody = F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]{1,6});$", 1)
    hexa = F.when(hbody != "", _code_point_char(F.conv(hbody, 16, 10).cast("long")))
    return F.coalesce(named, dec, hexa, p)


def decode_html(text: str | Column) -> Column:
    """Decode each known character reference once; anything else stays as written."""
    t = col_of(text)
    pieces = F.regexp_extract_all(t, F.lit(_PIECES), 0)
    return F.when(t.isNotNull(), F.array_join(F.transform(pieces, _decode_piece), ""))
