"""Reports over parsed access logs that need more than one grouping: subtotals, load, failures.

Inputs are the ``valid`` side of :func:`kestrel.sources.parsers.parse_access_log`. Requests are its
matched lines whose time is a real date and time. One client may send a tenth of all of them, so
nothing here puts the requests of one client in order in a single task: they are first cut into
minutes, and only one row per minute and client is looked at as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.logtime import log_time_to_utc
from kestrel.operators.keyed import broadcast_lookup
from kestrel.operators.logs import matched_lines, sessions
from kestrel.session import stored
from kestrel.sources.parsers import computed_once

_MINUTES_A_DAY = 24 * 60


def timed_requests(parsed: DataFrame) -> DataFrame:
    """Matched lines with their ``request_time`` in UTC, without those that have none."""
    lines = matched_lines(parsed)
    keep = [c for c in lines.columns if c not in ("matched", "time")]
    return computed_once(lines, keep, [log_time_to_utc("time").alias("request_time")]).filter(
        F.col("request_time").isNotNull()
    )


def minute_number(time: str) -> Column:
    """Whole minutes from 1970 to a TIMESTAMP_NTZ; the session's time zone has no say."""
    return F.unix_date(F.to_date(time)).cast("bigint") * _MINUTES_A_DAY + F.hour(time) * 60 + F.minute(time)


def minute_start(number: Column) -> Column:
    """The TIMESTAMP_NTZ at which a minute starts."""
    day = F.date_from_unix_date(F.floor(number / _MINUTES_A_DAY).cast("int"))
    left = F.pmod(number, F.lit(_MINUTES_A_DAY)).cast("int")
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.floor(left / 60).cast("int"), left % 60, F.lit(0)
    )


def log_cube(parsed: DataFrame, networks: DataFrame) -> DataFrame:
    """Requests, bytes and clients by day, status class and network owner, with all subtotals.

    There are eight reports in one, from all three traits down to the grand total. ``by_day``,
    ``by_status_class`` and ``by_owner`` name the traits a row is grouped by, so the unknown owner,
    which is null, and the total over all owners are different rows. Requests are summed by day,
    status class and client first; only these sums are looked up and repeated for the subtotals.
    """
    per_client = (
        timed_requests(parsed)
        .groupBy(F.to_date("request_time").alias("day"), F.floor(F.col("status") / 100).cast("int").alias("status_class"), "ip")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("bytes", F.lit(0))).alias("bytes"))
        .withColumn("net_prefix", F.substring_index("ip", ".", 2))
    )
    traits = ["day", "status_class", "owner"]
    return (
        broadcast_lookup(per_client, networks.select("net_prefix", "owner"), "net_prefix")
        .cube(*traits)
        .agg(
            *((F.grouping(t) == 0).alias(f"by_{t}") for t in traits),
            F.sum("n").cast("bigint").alias("n"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.count_distinct("ip").alias("clients"),
        )
        .select(*(f"by_{t}" for t in traits), *traits, "n", "bytes", "clients")
    )


def open_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How many visits are under way in each minute: ``(minute, open_sessions)``.

    A visit is open from the minute of its first request to that of its last one. It adds one at
    its start and takes one away after its end. Running totals are formed within each day, from
    what the days before have left open, so no task sees more than the minutes of one day.
    """
    visits = sessions(parsed, gap_minutes)
    change = F.struct("minute", "change")
    changes = (
        visits.select(
            F.explode(
                F.array(
                    F.struct(minute_number("session_start").alias("minute"), F.lit(1).alias("change")),
                    F.struct((minute_number("session_end") + 1).alias("minute"), F.lit(-1).alias("change")),
                )
            ).alias("c")
        )
        .groupBy("c.minute")
        .agg(F.sum("c.change").alias("change"))
        .withColumn("day", F.floor(F.col("minute") / _MINUTES_A_DAY))
    )
    by_day = Window.orderBy("day")
    days = (
        changes.groupBy("day")
        .agg(F.sum("change").alias("left_open"), F.min(change).alias("first"))
        .select(
            "day",
            F.coalesce(F.sum("left_open").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
            F.lead("first.minute").over(by_day).alias("next_day_starts"),
        )
    )
    in_day = Window.partitionBy("day").orderBy("minute")
    n = F.col("before") + F.sum("change").over(in_day)
    until = F.coalesce(F.lead("minute").over(in_day), F.col("next_day_starts"))
    return (
        changes.join(days, "day")
        .select("minute", n.cast("bigint").alias("open_sessions"), until.alias("until"))
        .filter("open_sessions > 0")
        .select(F.explode(F.sequence("minute", F.col("until") - 1)).alias("number"), "open_sessions")
        .select(minute_start(F.col("number")).alias("minute"), "open_sessions")
    )


def last_success_before_failure(parsed: DataFrame) -> DataFrame:
    """Each request that ended in a server error, with its client's last success before it.

    A success has status 200 to 399 and an earlier time; among those of the latest such time it is
    the one of greatest line_id. It is found in the failure's own minute if there is one there, and
    else carried over from the latest earlier minute in which the client had a success.
    """
    ok = F.col("status").between(200, 399)
    events = (
        timed_requests(parsed)
        .filter(ok | F.col("status").between(500, 599))
        .select("line_id", "ip", "request_time", "request", ok.alias("ok"), minute_number("request_time").alias("minute"))
    )
    # At equal times failures come first, so they do not see successes of their own time.
    so_far = Window.partitionBy("ip", "minute").orderBy("request_time", "ok", "line_id")
    success = F.when(F.col("ok"), F.struct("request_time", "line_id", "request"))
    seen = events.withColumn("success", F.last(success, ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("ip").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        events.groupBy("ip", "minute")
        .agg(F.max(success).alias("latest"))
        .select("ip", "minute", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    )
    found = F.coalesce("success", "carried")
    return (
        seen.filter(~F.col("ok"))
        .join(carried, ["ip", "minute"])
        .select(
            "line_id",
            "ip",
            F.col("request_time").alias("failed_at"),
            "request",
            found["line_id"].alias("success_line_id"),
            found["request_time"].alias("success_at"),
            found["request"].alias("success_request"),
        )
    )


#: Minutes within which a client's next success counts as the recovery from a failure.
RECOVERY_MINUTES = 10


def recoveries(events: DataFrame) -> DataFrame:
    """The first success of the same client within ten minutes after each failure.

    ``events`` are failures and successes: ``line_id``, ``ip``, ``request_time`` and ``ok``. A success
    at the very time of a failure does not count; among successes of equal time the one of least
    line_id does. It lies in the failure's own ten minutes of the clock or is the first of the next
    ten, so a busy client is never put in order as a whole.
    """
    slot = F.floor(minute_number("request_time") / RECOVERY_MINUTES)
    rows = events.select("line_id", "ip", "request_time", "ok", slot.alias("slot"))
    success = F.when(F.col("ok"), F.struct("request_time", "line_id"))
    # Backwards in time; at equal times failures come first, so they see only later successes.
    ahead = Window.partitionBy("ip", "slot").orderBy(F.desc("request_time"), "ok", F.desc("line_id"))
    here = F.last(success, ignorenulls=True).over(ahead.rowsBetween(Window.unboundedPreceding, 0))
    following = rows.groupBy("ip", (F.col("slot") - 1).alias("slot")).agg(F.min(success).alias("following"))
    limit = F.col("request_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(RECOVERY_MINUTES))
    soon = F.when(F.col("following.request_time") <= limit, F.col("following"))
    found = F.coalesce("here", soon)
    return (
        rows.withColumn("here", here)
        .filter(~F.col("ok"))
        .join(following, ["ip", "slot"], "left")
        .select(
            "line_id",
            "ip",
            F.col("request_time").alias("failed_at"),
            found["line_id"].alias("recovery_line_id"),
            found["request_time"].alias("recovered_at"),
        )
    )


def daily_clients(parsed: DataFrame, lg_k: int = 15) -> DataFrame:
    """``(day, clients)``: a sketch of each day's client addresses, of 2^lg_k hashes at most."""
    return (
        timed_requests(parsed)
        .groupBy(F.to_date("request_time").alias("day"))
        .agg(F.theta_sketch_agg("ip", lg_k).alias("clients"))
    )


def client_retention(summaries: DataFrame, lg_k: int = 15) -> DataFrame:
    """``(day, later_day, clients, returned)``: about how many clients of a day come back later.

    ``summaries`` are rows of :func:`daily_clients`; several of one day, from separate runs, count
    as one. Sketches of any two days are compared as they are, without the requests behind them.
    The standard error is about 0.6 % of the clients of the two days.
    """
    days = summaries.groupBy("day").agg(F.theta_union_agg("clients", lg_k).alias("clients"))
    later = days.select(F.col("day").alias("later_day"), F.col("clients").alias("later_clients"))
    both = F.theta_intersection("clients", "later_clients")
    return days.join(later, F.col("day") < F.col("later_day")).select(
        "day",
        "later_day",
        F.theta_sketch_estimate("clients").alias("clients"),
        F.theta_sketch_estimate(both).alias("returned"),
    )


def page_of(request: str) -> Column:
    """The page that a request asks for: its second piece up to the first ``?``, or ''."""
    return F.coalesce(F.substring_index(F.get(F.split(request, " "), 1), "?", 1), F.lit(""))


def visited_pages(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``(ip, visit, pages)``: the pages of each visit of two requests or more, in order.

    Which visit a request belongs to follows from its client and half hour alone, so only these
    are put in order, as in :func:`~kestrel.operators.logs.sessions`. Requests are gathered by them
    once; visits of a single request are left out before pages are put together.
    """
    requests = timed_requests(parsed).select(
        "ip", "line_id", "request_time", page_of("request").alias("page"),
        F.floor(minute_number("request_time") / gap_minutes).alias("slot"),
    )
    asked = F.struct("request_time", "line_id", "page")
    # The join below would filter one use of the slots by this, and they would then be gathered twice.
    slots = requests.filter("slot IS NOT NULL").groupBy("ip", "slot").agg(F.sort_array(F.collect_list(asked)).alias("requests"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.coalesce(F.col("first") > F.lag("last").over(in_order) + gap, F.lit(True))
    next_starts = F.coalesce(F.lead("starts").over(in_order), F.lit(True))
    visits = (
        slots.select(
            "ip",
            "slot",
            F.get("requests", 0)["request_time"].alias("first"),
            F.element_at("requests", -1)["request_time"].alias("last"),
            (F.size("requests") == 1).alias("single"),
        )
        .withColumn("starts", starts)
        .select(
            "ip",
            "slot",
            F.sum(F.col("starts").cast("int")).over(in_order).alias("visit"),
            (F.col("single") & F.col("starts") & next_starts).alias("alone"),
        )
        .filter(~F.col("alone"))
    )
    return (
        slots.join(visits, ["ip", "slot"])
        .groupBy("ip", "visit")
        .agg(F.sort_array(F.collect_list(F.struct("slot", F.col("requests.page").alias("pages")))).alias("slots"))
        .select("ip", "visit", F.flatten("slots.pages").alias("pages"))
    )


def frequent_paths(visits: DataFrame, least_share: float = 0.02) -> DataFrame:
    """``(path, visits, share)``: sequences of two pages or more that many visits go through.

    A visit contains a path if its pages come in that order, with any others between. Pages that
    too few visits hold cannot be on such a path, so they are left out before paths are grown.
    """
    from pyspark.ml.fpm import PrefixSpan

    visits = stored(visits.select("pages"), "frequent_paths")
    n = visits.count()
    least = math.ceil(round(least_share * n, 6)) or 1
    common = (
        visits.select(F.explode(F.array_distinct("pages")).alias("page"))
        .groupBy("page").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
    )
    # These are few: 1 / least_share for each page that a visit has on average.
    known = [r["page"] for r in common.collect()]
    sequences = visits.select(
        F.transform(F.filter("pages", lambda p: p.isin(known)), lambda p: F.array(p)).alias("sequence")
    )
    found = PrefixSpan(minSupport=(least - 0.5) / max(n, 1), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(sequences)
    return found.filter(F.size("sequence") > 1).select(
        F.array_join(F.flatten("sequence"), " ").alias("path"),
        F.col("freq").alias("visits"),
        (F.col("freq") / n).alias("share"),
    )
