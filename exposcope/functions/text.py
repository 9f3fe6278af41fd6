"""String helpers: whitespace stripping, service keys, e-mail checks, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace()), as a Java regex
# character class: ASCII controls \t \n \v \f \r, the separators \x1c-\x1f,
# space, NEL, NBSP and the Unicode space separators.
PY_WHITESPACE = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

_STRIP_PATTERN = f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$"

# An address is one or more characters other than '@' and whitespace, '@',
# more such characters, a dot and more such characters.
_NOT_AT_OR_SPACE = f"[^@{PY_WHITESPACE[1:-1]}]"
EMAIL_PATTERN = f"^{_NOT_AT_OR_SPACE}+@{_NOT_AT_OR_SPACE}+\\.{_NOT_AT_OR_SPACE}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    Spark's ``trim`` removes only the space character, so a regex is used.
    """
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _STRIP_PATTERN, "")


def service_key(service: Column | str) -> Column:
    """Catalog lookup key of a reported service name: lower case, stripped."""
    return F.lower(strip_ws(service))


def email_is_valid(address: Column | str) -> Column:
    """True when the stripped address has the shape ``local@domain.tld``.

    A null address is not valid.
    """
    stripped = strip_ws(address)
    return F.coalesce(stripped.rlike(EMAIL_PATTERN), F.lit(False))


def html_escape(col: Column | str) -> Column:
    """Escape the five HTML special characters of a text value."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return F.replace(c, F.lit("'"), F.lit("&#x27;"))
