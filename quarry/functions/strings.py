"""String, formatting and key expressions.

The line formats these jobs read were produced by Java programs, so trimming and
splitting follow Java's rules: ``trim`` strips every character up to U+0020, and
``split`` drops trailing empty fields. Spark's own ``trim`` strips only spaces and
its ``split`` keeps trailing empties, hence the helpers below. Patterns use ``\\A``
and ``\\z`` rather than ``^`` and ``$`` because ``$`` also matches before a final
carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim removes: U+0000 through U+0020.
_JAVA_TRIM_PATTERN = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# Whitespace that separates words for the tokenizer of the line word count:
# space, TAB, LF, CR and form feed.
_WORD_PATTERN = r"[^ \t\n\r\f]+"

# Display pattern of TF-IDF weights: at most five decimals, half-even rounding,
# thousands separators, no trailing zeros.
WEIGHT_PATTERN = "#,##0.#####"


def java_trim(col: Column | str) -> Column:
    """Strip characters up to U+0020 at both ends, like Java's ``String.trim``."""
    return F.regexp_replace(_col(col), _JAVA_TRIM_PATTERN, "")


def tab_fields(col: Column | str) -> Column:
    """Split at TABs and drop trailing empty fields, like Java's ``split("\\t")``.

    An empty string gives one empty field.
    """
    return F.split(F.regexp_replace(_col(col), r"\t+\z", ""), "\t", -1)


def whitespace_words(col: Column | str) -> Column:
    """Maximal runs of characters other than space, TAB, LF, CR and form feed."""
    return F.regexp_extract_all(_col(col), F.lit(_WORD_PATTERN), 0)


def space_words(col: Column | str) -> Column:
    """Cut at every U+0020, dropping trailing empty pieces.

    Leading and repeated spaces yield the empty word; an empty line yields one empty
    word and a line of spaces yields none.
    """
    c = _col(col)
    stripped = F.regexp_replace(c, r" +\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def pair_key(a: Column | str, b: Column | str) -> Column:
    """Order-independent key: the smaller handle, ``_``, the larger."""
    a, b = _col(a), _col(b)
    return F.concat_ws("_", F.least(a, b), F.greatest(a, b))


def mask_first(col: Column | str) -> Column:
    """Keep the first code point and append ``***``; NULL stays NULL."""
    c = _col(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.substring(c, 1, 1), F.lit("***"))
    )


def row_label(first: Column | str, second: Column | str, sep: str = "-") -> Column:
    """Two columns joined by ``sep``; NULL prints as ``null``."""
    return F.concat_ws(
        sep,
        F.coalesce(_col(first).cast("string"), F.lit("null")),
        F.coalesce(_col(second).cast("string"), F.lit("null")),
    )


def key_slice(col: Column | str, offset: int, length: int) -> Column:
    """``length`` bytes of the UTF-8 key starting at 0-based ``offset``."""
    raw = F.substring(_col(col).cast("binary"), offset + 1, length)
    return F.coalesce(raw, F.lit(b"").cast("binary")).cast("string")


def format_weight(col: Column | str) -> Column:
    """Display text of a weight, e.g. ``1234.567891`` gives ``1,234.56789``."""
    return F.call_function("format_number", _col(col), F.lit(WEIGHT_PATTERN))


def date_label(ts: Column | str) -> Column:
    """Unpadded ``y-M-d`` label of a timestamp or date, such as ``1951-7-3``."""
    t = _col(ts)
    return F.concat_ws("-", F.year(t), F.month(t), F.dayofmonth(t))


def format_rank_state(rank: Column | str, links: Column | str) -> Column:
    """``rank TAB link TAB ...``; the rank alone when there are no links."""
    r, ls = _col(rank), _col(links)
    return F.concat_ws("\t", r.cast("string"), F.coalesce(ls, F.array().cast("array<string>")))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plus_one(digits: Column | str) -> Column:
    """A string of decimal digits raised by one, whatever its length; leading zeros go."""
    digits = F.regexp_replace(digits, "^0+(?=.)", "")
    nines = F.regexp_extract(digits, "9*$", 0)
    head = F.substring(digits, F.lit(1), F.length(digits) - F.length(nines))
    last = F.coalesce(F.right(head, F.lit(1)).try_cast("int"), F.lit(0)) + 1
    return F.concat(F.substring(head, F.lit(1), F.length(head) - 1), last.cast("string"), F.repeat(F.lit("0"), F.length(nines)))
