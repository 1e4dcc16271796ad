"""Ingestion parsers for raw text lines: vectors, labelled points, links and access logs.

Each parser tags every input row as accepted or rejected in one narrow projection and
returns both sides, so a job can write the rejected lines to a quarantine table while the
accepted rows flow on. Nothing here shuffles except the optional ``line_id`` de-duplication
of access logs, which runs after parsing so that only the parsed fields a job keeps cross
the network.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.tokens import split_tokens

# A decimal number: optional minus, digits, optional dot and digits, optional exponent.
NUMBER = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Apache combined log format, anchored at the first character; anything may follow the
# agent. (?d) makes only "\n" a line terminator for ".", as in most regex dialects.
ACCESS_LOG = (
    r'(?d)^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'
)
ACCESS_LOG_FIELDS = ["ip", "ident", "user", "time", "request", "status", "bytes", "referer", "agent"]

# ASCII white space, the separators of the link file.
_WS = "[ \\t\\n\\x0B\\f\\r]"

_SEP = "\u0001"


@dataclass
class Parsed:
    """Accepted rows and the rejected input lines of one parse."""

    valid: DataFrame
    rejected: DataFrame


def computed_once(df: DataFrame, keep: list, exprs: list[Column]) -> DataFrame:
    """``keep`` columns plus ``exprs``, evaluated once per row.

    The expressions are emitted through a one-element ``inline`` generator. Catalyst does
    not push a filter on generated columns beneath the generator, so a later filter on a
    parsed field reuses the parsed value instead of running the parse a second time below
    it (and before any repartition that spreads the parsing out).
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def _split(tagged: DataFrame, ok: str, valid_cols: list, rejected_cols: list) -> Parsed:
    return Parsed(
        valid=tagged.filter(F.col(ok)).select(*valid_cols),
        rejected=tagged.filter(~F.col(ok)).select(*rejected_cols),
    )


def is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER), F.lit(False))


def parse_vectors(lines: DataFrame, dim: int = 3, id_col: str = "line_id", value_col: str = "value") -> Parsed:
    """Lines of ``dim`` numbers separated by single spaces into ``features ARRAY<DOUBLE>``.

    Trailing empty pieces are dropped (a trailing space is fine); a leading or doubled
    space, a wrong count, an empty line or a non-number rejects the line.
    """
    toks = split_tokens(F.col(value_col))
    step = lines.select(F.col(id_col), F.col(value_col), toks.alias("_t"))
    t = F.col("_t")
    ok = F.coalesce(F.size(t) == dim, F.lit(False)) & F.forall(t, lambda x: x.rlike(NUMBER))
    feats = F.when(ok, F.array(*[F.get(t, i).cast("double") for i in range(dim)]))
    tagged = computed_once(step, [id_col, value_col], [ok.alias("_ok"), feats.alias("features")])
    return _split(tagged, "_ok", [id_col, "features"], [id_col, value_col])


def parse_labeled_points(
    lines: DataFrame, dim: int = 10, id_col: str = "line_id", value_col: str = "value"
) -> Parsed:
    """A label of 1 or -1 followed by ``dim`` features, split at runs of spaces.

    Leading and trailing spaces are ignored and pieces after the ``dim``-th feature are
    skipped. Tabs stay inside pieces. Any other label, label 0 included, rejects the line.
    """
    pieces = F.split(F.trim(F.col(value_col)), " +", -1)
    step = lines.select(F.col(id_col), F.col(value_col), pieces.alias("_t"))
    t = F.col("_t")
    head = F.slice(t, 1, dim + 1)
    label = F.get(t, 0).try_cast("double")
    ok = (
        F.coalesce(F.size(t) >= dim + 1, F.lit(False))
        & F.forall(head, lambda x: x.rlike(NUMBER))
        & F.coalesce(label.isin(1.0, -1.0), F.lit(False))
    )
    feats = F.when(ok, F.array(*[F.get(t, i + 1).cast("double") for i in range(dim)]))
    tagged = computed_once(
        step, [id_col, value_col], [ok.alias("_ok"), F.when(ok, label).alias("label"), feats.alias("features")]
    )
    return _split(tagged, "_ok", [id_col, "label", "features"], [id_col, value_col])


def parse_edges(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> Parsed:
    """``source target`` lines: trailing white space removed, then split at runs of it.

    The first two pieces are the link; later pieces are ignored. A line with leading white
    space has the empty string as its source. Fewer than two pieces rejects the line.
    """
    stripped = F.regexp_replace(F.col(value_col), _WS + "+\\z", "")
    pieces = F.split(stripped, _WS + "+", -1)
    step = lines.select(F.col(id_col), F.col(value_col), pieces.alias("_t"))
    t = F.col("_t")
    tagged = computed_once(
        step,
        [id_col, value_col],
        [F.coalesce(F.size(t) >= 2, F.lit(False)).alias("_ok"), F.get(t, 0).alias("src"), F.get(t, 1).alias("dst")],
    )
    return _split(tagged, "_ok", [id_col, "src", "dst"], [id_col, value_col])


def access_log_columns(df: DataFrame, value_col: str = "value", fields: list[str] | None = None) -> DataFrame:
    """Adds ``matched`` and the combined-format fields (all nine, or ``fields``) to every row.

    The common path runs the pattern once: ``regexp_replace`` rewrites a matching line into
    its nine captures joined by U+0001 behind a leading U+0001, which also marks the match.
    A line whose captures themselves contain U+0001 falls back to one extract per field.
    Unmatched and null lines get ``matched`` false and null fields. ``bytes`` is null unless
    its capture is all digits.
    """
    full = ACCESS_LOG + "(?s:.*)"
    repl = "".join(_SEP + f"${i}" for i in range(1, 10))
    v = F.col(value_col)
    rewritten = df.select("*", F.regexp_replace(v, full, repl).alias("_rep"))
    rep = F.col("_rep")
    matched = F.coalesce(rep.startswith(_SEP) & ~v.startswith(_SEP), F.lit(False))
    step = rewritten.select(*df.columns, matched.alias("_m"), F.split(rep, _SEP, -1).alias("_p"))
    fast = F.size("_p") == 10
    wanted = [f for f in ACCESS_LOG_FIELDS if fields is None or f in fields]
    raws = []
    for i, name in enumerate(ACCESS_LOG_FIELDS, start=1):
        if name not in wanted:
            continue
        raw = F.when(fast, F.get(F.col("_p"), i)).otherwise(F.regexp_extract(v, ACCESS_LOG, i))
        raws.append((name, F.when(F.col("_m"), raw)))
    out = step.select("*", *[c.alias("_raw_" + n) for n, c in raws])
    conv = [F.col("_m").alias("matched")]
    for name in wanted:
        raw = F.col("_raw_" + name)
        if name == "status":
            c = raw.try_cast("int")
        elif name == "bytes":
            c = F.when(raw.rlike("^[0-9]+$"), raw.try_cast("bigint"))
        else:
            c = raw
        conv.append(c.alias(name))
    return computed_once(out, list(df.columns), conv)


def parse_access_log(
    lines: DataFrame, dedupe: bool = True, keep: list[str] | None = None, fields: list[str] | None = None
) -> Parsed:
    """Parse ``weblog_lines`` into combined-format fields, one row per distinct ``line_id``.

    ``valid`` holds every distinct line with ``matched`` and the nine fields (unmatched lines
    included, as ``matched`` false); ``rejected`` holds the unmatched and null lines with
    ``line_id``, ``log_file`` and ``value`` for quarantine. ``keep`` names extra input columns
    to carry along, and ``fields`` limits the parsed fields to those a job uses.

    Rows with equal ``line_id`` are re-delivered copies of one line, so their parsed fields
    are equal too: de-duplication is a ``distinct`` over the columns a job keeps, which runs
    as a hash aggregate with map-side partial results, after column pruning has dropped the
    fields the job does not use.
    """
    keep = list(keep or [])
    chosen = ACCESS_LOG_FIELDS if fields is None else [f for f in ACCESS_LOG_FIELDS if f in fields]
    parsed = access_log_columns(lines, fields=chosen)
    cols = ["line_id", *keep, "matched", *chosen]
    valid = parsed.select(*cols)
    rej_cols = [c for c in ["line_id", "log_file", "value"] if c in lines.columns]
    rejected = parsed.filter(~F.col("matched")).select(*rej_cols)
    if dedupe:
        valid = valid.distinct()
        rejected = rejected.distinct()
    return Parsed(valid=valid, rejected=rejected)
