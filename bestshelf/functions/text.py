"""Column functions for names, paths, tokens and amounts.

Everything here builds JVM-side Column expressions, so it runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine characters that cannot appear in a file name on common file
# systems; each is replaced by '_' one for one.
RESERVED_CHARACTERS = '<>:"/\\|?*'

# Values that count as missing when a CSV export is landed, compared with
# the whole field (case-sensitive, no trimming).  These are the default
# missing-value markers of the common CSV readers.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

DEFAULT_BASE_URL = "https://shop.example/best"
DEFAULT_PREFIX = "shop"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_name(c) -> Column:
    """Replace each reserved file-name character with '_', keeping length."""
    return F.translate(col_of(c), RESERVED_CHARACTERS, "_" * len(RESERVED_CHARACTERS))


def dataset_name(group, sub_group, prefix: str = DEFAULT_PREFIX) -> Column:
    """'<prefix>_<safe group>[_<safe subgroup>]'; a null group is '<prefix>_all'."""
    group, sub_group = col_of(group), col_of(sub_group)
    named = F.concat_ws("_", F.lit(prefix), safe_name(group), safe_name(sub_group))
    return F.when(group.isNull(), F.lit(f"{prefix}_all")).otherwise(named)


def listing_url(group_code, sub_group_code, base: str = DEFAULT_BASE_URL) -> Column:
    """Base URL; '?groupCode=G' for a group; '&subGroupCode=S' for a non-zero subgroup.

    A null group code means the overall list.  A subgroup code of 0 or null
    counts as absent.
    """
    group_code, sub_group_code = col_of(group_code), col_of(sub_group_code)
    sub = F.nullif(sub_group_code, F.lit(0))
    with_group = F.concat(F.lit(base + "?groupCode="), group_code.cast("string"),
                          F.coalesce(F.concat(F.lit("&subGroupCode="), sub.cast("string")),
                                     F.lit("")))
    return F.when(group_code.isNull(), F.lit(base)).otherwise(with_group)


def file_name(path) -> Column:
    """Text after the last '/'."""
    return F.regexp_extract(col_of(path), r"(?s)([^/]*)$", 1)


_STEM = r"(?s)\A(\.*[^.].*)\.[^.]*\z"


def file_stem(name) -> Column:
    """File name without its last extension; leading dots are not an extension."""
    name = col_of(name)
    return F.when(name.rlike(_STEM), F.regexp_extract(name, _STEM, 1)).otherwise(name)


def null_if_missing(c, tokens=MISSING_TOKENS) -> Column:
    """Null when the whole value is a missing-value token, else the value."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def whole_number(c, max_digits: int = 18) -> Column:
    """Integer value of text made of 1..max_digits ASCII digits, else null."""
    c = col_of(c)
    return F.when(c.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), c.cast("long"))


# What an inference over text values can tell apart, from the narrowest kind to the widest.
VALUE_KINDS = ("bigint", "double", "string")


def value_kind(c) -> Column:
    """The place in ``VALUE_KINDS`` of the narrowest kind that holds the value; null for null.

    Whole numbers have an optional '-' and 1 to 18 digits; other decimal numbers may have a
    sign, a point and an exponent.
    """
    c = col_of(c)
    return (F.when(c.rlike(r"\A-?[0-9]{1,18}\z"), 0)
            .when(c.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), 1)
            .when(c.isNotNull(), 2))


def is_digits(c, max_digits: int) -> Column:
    return F.coalesce(col_of(c).rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), F.lit(False))


def price_amount(c) -> Column:
    """Whole won amount of a price display text, else null.

    Trims white space, drops one trailing '원', removes all commas; what
    remains must be 1 to 18 ASCII digits.  '12,900', '12900' and '12,900원'
    all give 12900.
    """
    text = F.regexp_replace(trim_space(col_of(c)), "원$", "")
    text = F.regexp_replace(text, ",", "")
    return whole_number(text)


def trim_space(c) -> Column:
    """Strip leading and trailing Unicode white space (not only ' ')."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def normal_spaces(c) -> Column:
    """Every run of white space (including line breaks) as one space, trimmed."""
    return trim_space(F.regexp_replace(col_of(c), r"(?U)\s+", " "))
