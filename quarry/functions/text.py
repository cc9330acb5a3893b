"""Tokenisation of free text as column expressions.

The rules, in order:

1. delete every character that is neither a Unicode letter, a Unicode number
   character, an underscore nor white space, so neighbours fuse ('re-use'
   becomes 'reuse', a URL becomes one token);
2. lower-case (no case folding: 'ß' stays);
3. split on runs of Unicode white space;
4. keep tokens made only of letters and at least three code points long, so
   'abc1' and 'foo_bar' are dropped whole.

Everything runs inside the JVM as regular expressions, so tokenising stays in
whole-stage code generation and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace defines it: the C0 separators TAB..CR and
# FS..US, NEL, and the Unicode separator categories (Zs, Zl, Zp).
WHITESPACE_CLASS = "\\t-\\r\\x1c-\\x1f\\x85\\p{Z}"

# Characters to delete: anything but letters, number characters, '_' and white space.
DELETE_PATTERN = f"[^\\p{{L}}\\p{{N}}_{WHITESPACE_CLASS}]"

# Token separator: one or more white-space characters.
SPLIT_PATTERN = f"[{WHITESPACE_CLASS}]+"

# A kept token: letters only, at least three code points.
KEEP_PATTERN = "^\\p{L}{3,}\\z"


def post_text(title: Column | str = "title", body: Column | str = "body") -> Column:
    """title, one space, body, with null read as the empty string."""
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(body) if isinstance(body, str) else body
    return F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(b, F.lit("")))


def tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of the kept tokens of `text`, in order, repeats kept."""
    c = F.col(text) if isinstance(text, str) else text
    cleaned = F.lower(F.regexp_replace(c, DELETE_PATTERN, ""))
    parts = F.split(cleaned, SPLIT_PATTERN)
    return F.filter(parts, lambda w: w.rlike(KEEP_PATTERN))
