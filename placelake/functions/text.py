"""Text column functions: folding, slugs, markup and section breaks.

All but :func:`fold_ascii` are JVM-side expressions that stay inside
whole-stage code generation. Spark has no Unicode normalisation function, so
folding is an Arrow-batched pandas UDF: a small per-value helper.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Any Unicode white space, as Python's str.strip() understands it.
_WS = r"(?U)\s"


def _fold_one(text):
    if text is None:
        return None
    return unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def _fold_series(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_one, na_action="ignore")


# Ship this module's helpers to Python workers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_ascii(col: Column | str) -> Column:
    """NFKD decomposition, then every non-ASCII code point removed.

    Accents go (``á`` gives ``a``), ligatures expand (``ﬁ`` gives ``fi``) and
    letters without an ASCII decomposition (``ß``, ``Ł``, CJK) vanish. Case,
    spaces and punctuation are kept; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    # ASCII-only values are already folded: skip the Python round trip.
    return F.when(c.rlike("^[\\x00-\\x7F]*$"), c).otherwise(_fold_series(c))


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def strip_parentheticals(col: Column) -> Column:
    """Remove every shortest ``(...)``, then trim white space."""
    return trim_unicode(F.regexp_replace(col, r"\([^)]*\)", ""))


def slugify(col: Column) -> Column:
    """Storage-safe name: ``'Shop: Tea (green), (1 box)'`` gives ``'shop_tea'``.

    Lower-case; drop each ``(`` up to the next ``)``; each of ``, : - /`` with
    the white space around it becomes ``_``; each remaining white-space run
    becomes ``_``; one ``_`` is removed at each end.
    """
    s = F.lower(col)
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, rf"{_WS}*[,:\-/]{_WS}*", "_")
    s = F.regexp_replace(s, rf"{_WS}+", "_")
    return F.regexp_replace(s, r"^_|_$", "")


def markup_to_html(col: Column) -> Column:
    """Newlines to ``<br/>`` first, then ``**x**`` to ``<b>x</b>``.

    Bold may span former lines; an unclosed ``**`` stays; nothing is escaped.
    """
    s = F.regexp_replace(col, "\n", "<br/>")
    return F.regexp_replace(s, r"(?s)\*\*(.*?)\*\*", "<b>$1</b>")


# Section headings of Spanish event descriptions, in the order they are tried.
SECTION_HEADINGS = (
    "Que vas a disfrutar",
    "Información(?: adicional)?:?",
    "Descripción",
    "Intérprete(?:s)?:?",
    "Programa Candlelight[A-Za-z0-9 ]*:",
    "Opiniones[^\n]*\U0001F4AC",
)

# Emoji code point ranges that open a new line: U+23F3, U+24C2-U+1F251
# (covering the dingbats, and CJK too), U+1F300-U+1F64F, U+1F680-U+1FAFF.
EMOJI_RUN = r"[\x{23F3}\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+"


def break_sections(col: Column, headings=SECTION_HEADINGS, emoji=EMOJI_RUN) -> Column:
    """Two newlines before and one after each heading, one before each emoji run."""
    pattern = "|".join(headings)
    s = F.regexp_replace(col, pattern, "\n\n$0\n")
    return F.regexp_replace(s, emoji, "\n$0")


def apply_aliases(col: Column, rules) -> Column:
    """Apply ordered ``(regex, replacement)`` rewrites."""
    for pattern, replacement in rules:
        col = F.regexp_replace(col, pattern, replacement)
    return col
