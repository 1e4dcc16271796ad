"""Allows or blocks URLs by rules, and by a character language model where no rule fits.

URLs that a rule decides teach two Markov models, one of allowed and one of blocked URLs. A
model mixes the frequencies of a character after contexts of every length up to the longest, so
a rare context leans on the shorter ones. The score of a URL is the mean difference of its
characters' log-likelihoods in both models. The score from which a URL is allowed is the one
that best parts the fifth of the decided URLs that the models did not learn from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import stored

#: Characters that the models tell apart; digits count as 0, all others as one more character.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0./-?"
SYMBOLS = len(ALPHABET) + 1
#: Characters of the longest context and the one after it.
LONGEST = 3


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (host and start of path) that fits, or null.

    A rule holds for its host and all subdomains.
    """

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)

    by_length = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in by_length))


def _codes(url: Column) -> Column:
    """The number of each character of a URL."""
    folded = F.regexp_replace(F.lower(url), "[0-9]", "0")
    characters = F.regexp_extract_all(folded, F.lit("(?s)."), F.lit(0))
    return F.transform(characters, lambda c: F.position(c, F.lit(ALPHABET)))


def _grams(codes: Column) -> Column:
    """For each character its number and those of the characters before it, as one integer."""
    return F.transform(
        codes,
        lambda _, at: reduce(
            Column.__add__,
            (F.coalesce(F.get(codes, at - k), F.lit(0)) * SYMBOLS**k for k in range(LONGEST)),
        ),
    )


def _log_ratios(counts: DataFrame) -> DataFrame:
    """The log-likelihood ratio of every possible gram, by Witten-Bell interpolation."""
    spark = counts.sparkSession
    lower = None
    for length in range(1, LONGEST + 1):
        n_grams = SYMBOLS**length
        observed = counts.groupBy((F.col("gram") % n_grams).alias("gram")).agg(
            F.sum("allow").alias("allow"), F.sum("block").alias("block")
        )
        contexts = observed.groupBy(F.floor(F.col("gram") / SYMBOLS).alias("context")).agg(
            *(F.sum(c).alias(f"{c}_total") for c in ("allow", "block")),
            *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("allow", "block")),
        )
        grams = (
            spark.range(n_grams)
            .select(
                F.col("id").alias("gram"),
                F.floor(F.col("id") / SYMBOLS).alias("context"),
                (F.col("id") % (n_grams // SYMBOLS)).alias("shorter"),
            )
            .join(observed, "gram", "left")
            .join(contexts, "context", "left")
            .fillna(0)
        )
        if lower is None:
            grams = grams.withColumns({f"{c}_p": F.lit(1 / SYMBOLS) for c in ("allow", "block")})
        else:
            grams = grams.join(lower, "shorter")
        likelihood = {
            c: F.when(
                F.col(f"{c}_total") > 0,
                (F.col(c) + F.col(f"{c}_kinds") * F.col(f"{c}_p"))
                / (F.col(f"{c}_total") + F.col(f"{c}_kinds")),
            ).otherwise(F.col(f"{c}_p"))
            for c in ("allow", "block")
        }
        lower = grams.select(
            F.col("gram").alias("shorter"), *(p.alias(f"{c}_p") for c, p in likelihood.items())
        )
    return lower.select(
        F.col("shorter").alias("gram"), F.log(F.col("allow_p") / F.col("block_p")).alias("ratio")
    )


def _threshold(decided: DataFrame) -> float:
    """The score that best parts allowed from blocked URLs, both counting the same in all."""
    step = F.round(F.greatest(F.least("score", F.lit(10.0)), F.lit(-10.0)), 2)
    by_step = decided.groupBy(step.alias("step")).agg(
        F.count_if(F.col("_decision") == "allow").alias("allow"),
        F.count_if(F.col("_decision") == "block").alias("block"),
    )
    # 2,001 steps at most, so one partition holds them.
    upwards = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(0))

    def below(c: str) -> Column:
        total = F.sum(c).over(everywhere)
        return F.coalesce(F.sum(c).over(upwards), F.lit(0)) / F.greatest(total, F.lit(1))

    # Between two scores that occur, the middle leaves both sides the same room.
    before = F.coalesce(F.lag("step").over(Window.orderBy("step")), "step")
    best = (
        by_step.withColumn("gain", below("block") - below("allow"))
        .withColumn("middle", (before + F.col("step")) / 2)
        .orderBy(F.desc("gain"), F.abs("step"), "step")
        .first()
    )
    return best["middle"] if best else 0.0


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``pages`` with host, path, rule, verdict and score.

    ``rules`` maps a host and start of a path, such as ``net/es/``, to ``allow`` or ``block``;
    the longest one that fits decides. Elsewhere the language model does. A null or empty URL
    has a score of 0, and a URL without ``://`` an empty host and path. Existing columns with
    the new names are replaced.
    """
    made = ["host", "path", "rule", "verdict", "score"]
    kept = [c for c in pages.columns if c not in made]
    url = F.col("url")
    judged = (
        pages.select(*kept)
        .withColumns({"host": host_of(url), "path": path_of(url)})
        .withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    )
    decision = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()))
    rows = stored(
        judged.withColumns({"_decision": decision, "_row": F.monotonically_increasing_id()}),
        "url_filter",
    )
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    # The codes are a column of their own, so they are made once and not for each character.
    grams = rows.select(
        "_row", "_decision", held_out.alias("held_out"), _codes(url).alias("codes")
    ).select("_row", "_decision", "held_out", F.explode(_grams(F.col("codes"))).alias("gram"))
    counts = stored(
        grams.filter("_decision is not null and not held_out")
        .groupBy("gram")
        .agg(*(F.count_if(F.col("_decision") == c).alias(c) for c in ("allow", "block"))),
        "url_filter",
    )
    # One row for each possible gram: SYMBOLS ** LONGEST, however many URLs there are.
    ratios = F.broadcast(stored(_log_ratios(counts), "url_filter"))
    scores = grams.select("_row", "gram").join(ratios, "gram").groupBy("_row").agg(F.avg("ratio").alias("score"))
    scored = stored(rows.join(scores, "_row", "left").fillna(0.0, "score"), "url_filter")
    least = _threshold(scored.filter(held_out & F.col("_decision").isNotNull()))
    by_model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce("_decision", by_model)).select(*kept, *made)
