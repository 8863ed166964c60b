"""Line and word splitting with the single-space rule.

Words are what splitting a line at every single space gives, keeping leading
and inner empty tokens and dropping trailing ones: ``"a  b"`` gives
``a, "", b``, ``" a"`` gives ``"", a``, ``"a  "`` gives ``a``, an empty line gives
one empty word and a line of spaces gives none.  Tabs and other white space are
ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators: CRLF first so that it counts as one terminator.
LINE_BREAK = r"\r\n|\r|\n"


def split_lines(body: Column | str) -> Column:
    """Array of the lines of a text body; a final terminator adds no empty line.

    An empty body gives no lines and ``"a\\n"`` gives one.  The final terminator
    is cut off before splitting, so the body is split only once.
    """
    c = F.col(body) if isinstance(body, str) else body
    n = F.length(c)
    trimmed = (
        F.when(c.endswith("\r\n"), c.substr(F.lit(1), n - 2))
        .when(c.endswith("\n") | c.endswith("\r"), c.substr(F.lit(1), n - 1))
        .otherwise(c)
    )
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.split(trimmed, LINE_BREAK, -1))


def split_words(line: Column | str) -> Column:
    """Array of the words of one line under the single-space rule."""
    c = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(c)
    return F.when((F.length(c) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def drop_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (``"a\\r\\r"`` keeps one)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
