"""Text cleaning as Spark column expressions.

Source text arrives padded with spaces, tabs and no-break spaces and in mixed
case. Plain ``trim`` only removes ASCII spaces, so stripping trims an explicit
set of white-space characters; ``initcap`` lower-cases after a hyphen, so
title case is rebuilt from letter runs. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space stripped from both ends of text: tab to carriage return,
# the four information separators, space, next line, no-break space, ogham
# space, the en quad to hair space range, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = ("\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")
# Runs of letters or of anything else; title case capitalises each letter run.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space at both ends; empty text becomes NULL."""
    stripped = F.btrim(_col(c), F.lit(WHITESPACE))
    return F.when(stripped == "", F.lit(None).cast("string")).otherwise(stripped)


def title_case(c) -> Column:
    """Upper-case the first letter of every letter run, lower-case the rest.

    ``t-shirts`` gives ``T-Shirts`` and ``maren & co`` gives ``Maren & Co``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(_RUNS), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def clean_text(c, case: str | None = None) -> Column:
    """Strip, optionally apply ``'title'`` or ``'upper'`` case, empty to NULL."""
    s = strip_text(c)
    if case == "title":
        return title_case(s)
    if case == "upper":
        return F.upper(s)
    if case == "lower":
        return F.lower(s)
    return s
