"""Column expressions for cleaning posting text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen. Whitespace follows Python's notion of it: Java's Unicode
``\\s`` (which includes the no-break space) plus the separators
U+001C to U+001F. Spark's ``trim`` alone only removes ASCII spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_CLASS = r"[\s\x{1c}-\x{1f}]"
WS_RUN = r"(?U)" + WS_CLASS + "+"

# The characters Python's str.strip() removes: ASCII tab to carriage
# return, U+001C to U+001F, space, U+0085, no-break space, U+1680,
# U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Bracketed notes removed from a title to get the position: each shortest
# "(...)" or "[...]", scanning from the left.
BRACKETED_NOTE = r"\(.*?\)|\[.*?\]"

# A posting id as the board sends it: 1 to 18 ASCII digits, so it always
# fits a 64-bit integer.
POSTING_ID_PATTERN = r"^[0-9]{1,18}\z"

# Letters of the Russian alphabet; other Cyrillic letters (such as Uzbek
# ў or қ) do not count.
RUSSIAN_LETTER = "[а-яА-ЯёЁ]"

# Home country and the default city of the analysis.
DEFAULT_COUNTRY = "Uzbekistan"
DEFAULT_CITY = "Tashkent"

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (Python ``str.strip``); a
    character-set trim, so no regular expression runs per value."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def clean_text(c: Column | str) -> Column:
    """Collapse whitespace runs to one space and trim; empty becomes NULL."""
    collapsed = F.trim(F.regexp_replace(_col(c), WS_RUN, " "))
    return F.nullif(collapsed, F.lit(""))


def normalize_skill(c: Column | str) -> Column:
    """Trim whitespace, lower-case, and turn en and em dashes into '-'."""
    hyphen = F.lit("-")
    return F.replace(F.replace(F.lower(strip_ws(c)), F.lit("–"), hyphen), F.lit("—"), hyphen)


def infer_position(title: Column | str) -> Column:
    """Title without bracketed notes; the title itself when nothing is left."""
    t = _col(title)
    stripped = strip_ws(F.regexp_replace(t, BRACKETED_NOTE, ""))
    return F.coalesce(F.nullif(stripped, F.lit("")), t)


def date_text(published_at: Column | str) -> Column:
    """The first 10 characters of an ISO timestamp."""
    return F.substring(_col(published_at), 1, 10)


def publish_date(published_at: Column | str) -> Column:
    """Date of the first 10 characters of an ISO timestamp, in the posting's
    own offset. Anything that is not a valid ``yyyy-MM-dd`` date is NULL."""
    head = date_text(published_at)
    return F.when(head.rlike(_DATE_TEXT), head.try_cast("date"))


def split_area(area_name: Column | str) -> tuple[Column, Column]:
    """(country, city) of an area name.

    Empty gives (home country, ''); a name without a comma is a city of the
    home country; otherwise the first two trimmed comma parts.
    """
    name = _col(area_name)
    parts = F.split(name, ",", -1)
    blank = name.isNull() | (name == "")
    single = F.size(parts) == 1
    country = (
        F.when(blank | single, F.lit(DEFAULT_COUNTRY))
        .otherwise(strip_ws(F.get(parts, 0)))
    )
    city = (
        F.when(blank, F.lit(""))
        .when(single, strip_ws(name))
        .otherwise(strip_ws(F.get(parts, 1)))
    )
    return country, city


def category_text(roles: Column | str, specializations: Column | str) -> Column:
    """Category of a posting as landed: the first role's name when any role exists
    (even a NULL name), else the first specialization's area name, or its name when
    that is empty."""
    r = _col(roles)
    s = F.get(_col(specializations), 0)
    from_spec = F.coalesce(F.nullif(s["profarea_name"], F.lit("")), s["name"])
    return F.when(F.size(r) > 0, F.get(r, 0)["name"]).otherwise(from_spec)


def extract_category(roles: Column | str, specializations: Column | str) -> Column:
    """The ``category_text`` of a posting, cleaned like any other text."""
    return clean_text(category_text(roles, specializations))


def skill_names(key_skills: Column | str) -> Column:
    """Normalized, non-empty skill names of a posting, in order, repeats kept."""
    normalized = F.transform(_col(key_skills), normalize_skill)
    return F.filter(normalized, lambda n: n.isNotNull() & (n != ""))


def skill_list_text(normalized: Column | str) -> Column:
    """The ';'-joined list, stored on a posting, of its normalized skill names; ''
    when there is none."""
    # Joining leaves out missing names.
    return F.coalesce(F.array_join(F.array_remove(_col(normalized), ""), ";"), F.lit(""))


def is_posting_id(c: Column | str) -> Column:
    """True when the id is 1 to 18 ASCII digits."""
    return F.coalesce(_col(c).rlike(POSTING_ID_PATTERN), F.lit(False))


def has_russian_letter(c: Column | str) -> Column:
    """True when the text contains a Russian letter; NULL text is false."""
    return F.coalesce(_col(c).rlike(RUSSIAN_LETTER), F.lit(False))


def name_key(c: Column | str) -> Column:
    """Case- and spacing-insensitive form of a name, for finding variants."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), WS_RUN, " "))
