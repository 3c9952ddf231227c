"""Column normalizers for registry identifiers, codes, names and addresses.

Every function maps Columns to a Column and stays a native Spark expression, so
it runs inside whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: ASCII tab to carriage return, space,
# next line, no-break space, ogham space mark, the spaces U+2000 to U+200A,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.  Spelled out because an explicit class is much
# faster in Java regex than the (?U) Unicode-class flag, and matches the same set.
UNICODE_SPACE = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_UNICODE_SPACE_RUN = UNICODE_SPACE + "+"
_UNICODE_EDGE_SPACE = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def pad_identifier(c: Column | str, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are kept whole, NULL stays NULL."""
    s = _text(c)
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def normalize_industry_code(c: Column | str) -> Column:
    """Keep ASCII letters and digits, upper-case: ``62.01z`` gives ``6201Z``."""
    return F.upper(F.regexp_replace(_text(c), "[^0-9A-Za-z]", ""))


def normalize_postal_code(c: Column | str) -> Column:
    """Industry-code cleaning, then zero-pad to 5 (``""`` gives ``00000``, ``[ND]`` gives ``000ND``)."""
    return pad_identifier(normalize_industry_code(c), 5)


def strip_first_dot(c: Column | str) -> Column:
    """Remove only the first literal dot: ``1.2.3`` gives ``12.3``."""
    return F.regexp_replace(_text(c), r"^([^.]*)\.", "$1")


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(_text(c), "[^0-9]", "")


def clean_siret(c: Column | str, pad: bool = True) -> Column:
    """Keep digits; optionally zero-pad to 14 (never cut)."""
    d = digits_only(c)
    return pad_identifier(d, 14) if pad else d


def compose_siret(siren: Column | str, nic: Column | str) -> Column:
    """SIREN followed by NIC; NULL when either part is NULL."""
    return F.concat(_text(siren), _text(nic))


def siren_of(siret: Column | str) -> Column:
    """First nine characters of a SIRET."""
    return F.substring(_text(siret), 1, 9)


def strip_unicode(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(_text(c), _UNICODE_EDGE_SPACE, "")


def collapse_spaces(c: Column | str) -> Column:
    """Collapse every run of Unicode white space to one space and strip the ends."""
    # After collapsing, the only white space left is single ASCII spaces.
    return F.trim(F.regexp_replace(_text(c), _UNICODE_SPACE_RUN, " "))


def format_address(*parts: Column | str) -> Column:
    """One-line address: parts joined by spaces, NULLs as empty, white space collapsed.

    All parts NULL gives empty text, never NULL.
    """
    return collapse_spaces(F.concat_ws(" ", *[_text(p) for p in parts]))


def lead_name(denomination: Column | str, sign: Column | str,
              first_name: Column | str, last_name: Column | str) -> Column:
    """Company name, else shop sign, else "first last" (NULL if either part is NULL)."""
    person = F.concat(_text(first_name), F.lit(" "), _text(last_name))
    return F.coalesce(_text(denomination), _text(sign), person)


def legal_name(denomination: Column | str, last_name: Column | str,
               first_name: Column | str) -> Column:
    """Company name, else surname, else first name, else empty text; stripped."""
    return strip_unicode(F.coalesce(_text(denomination), _text(last_name),
                                    _text(first_name), F.lit("")))


def number_text(c: Column | str) -> Column:
    """A double as plain decimal text (``652345.1``), never in exponent notation.

    Values in Spark's plain-print range are cast directly; others go through a
    decimal, whose text is then trimmed to the shortest form with one decimal.
    """
    x = F.col(c) if isinstance(c, str) else c
    ax = F.abs(x)
    via_decimal = F.regexp_replace(x.try_cast("decimal(38,12)").cast("string"), r"(\.\d*?)0+$", "$1")
    via_decimal = F.regexp_replace(via_decimal, r"\.$", ".0")
    plain = ((ax >= F.lit(1e-3)) & (ax < F.lit(1e7))) | (x == F.lit(0.0)) | F.isnan(x)
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(plain, x.cast("string")) \
        .otherwise(F.coalesce(via_decimal, x.cast("string")))


def date_text(c: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd")


def null_tokens_to_null(c: Column | str, tokens: list[str]) -> Column:
    """NULL where the value equals one of ``tokens`` exactly (case-sensitive, untrimmed)."""
    col = F.col(c) if isinstance(c, str) else c
    if not tokens:
        return col
    return F.when(~col.isin(*tokens), col)


def siret_problem(key: Column | str) -> Column:
    """Why an establishment key cannot be valid (``null_key``, ``non_digit``,
    ``wrong_length``, first match), or NULL when it can."""
    k = F.col(key) if isinstance(key, str) else key
    return (F.when(k.isNull(), F.lit("null_key"))
            .when(k.rlike("[^0-9]"), F.lit("non_digit"))
            .when(F.length(k) != 14, F.lit("wrong_length")))
