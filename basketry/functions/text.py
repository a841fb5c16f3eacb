"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.config import MISSING_TOKENS

# Every character that Unicode counts as white space.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACE_RUN = r"(?U)\s+"
# Zero-width split point after every character that is not a letter.
_AFTER_NON_LETTER = r"(?<=[^\p{L}])"
# Text that is in title form already, as nearly all codes are.
_TITLED = r"^[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def missing_to_null(c: Column) -> Column:
    """Null when the raw text is one of the missing-value tokens, else the text unchanged."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_all(c: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.btrim(c, F.lit(_SPACES))


def title_form(c: Column) -> Column:
    """Trim, collapse white-space runs to one blank, then upper-case every letter
    that is first or follows a non-letter and lower-case the others.

    `o'rourke` -> `O'Rourke`, `non-binary` -> `Non-Binary`, `PayPal` -> `Paypal`.
    Spark's `initcap` only starts words at blanks, so the text is cut after
    every non-letter and each piece is capitalised, unless it needs no change.
    """
    collapsed = F.regexp_replace(trim_all(c), _SPACE_RUN, " ")
    pieces = F.split(F.lower(collapsed), _AFTER_NON_LETTER)
    return F.when(c.rlike(_TITLED), c).otherwise(F.array_join(F.transform(pieces, lambda p: F.initcap(p)), ""))
