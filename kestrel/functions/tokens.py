"""Line and token splitting with the semantics of Java's ``String.split``.

Java's split on a single space keeps leading and inner empty tokens and drops trailing
ones. An empty line therefore yields one empty token, and a line made only of spaces yields
none. Spark's ``split`` keeps trailing empties, so the line is right-trimmed of spaces
first and the two edge cases are handled explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column | str) -> Column:
    """Tokens of ``line`` split at each single space U+0020, trailing empty tokens dropped."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def split_lines(text: Column | str) -> Column:
    """Lines of a multi-line text, cut at every ``\\n``; a final newline ends the last line."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(F.regexp_replace(text, "\\n\\z", ""), "\\n", -1)
