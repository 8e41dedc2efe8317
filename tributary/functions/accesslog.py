"""Column expressions over raw web-server access-log lines.

Two readings of a line exist. ``request_url`` is the loose one: the target of
the first quoted request found anywhere on the line, as a line counter needs.
``parse_log_line`` is the strict one: the whole line must be in common or
combined log format, and it yields typed fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A double quote, the method (ASCII word characters), whitespace, then the
# shortest non-empty target followed by whitespace and "HTTP"; first match wins.
REQUEST_URL_PATTERN = r'"\w+\s+(.+?)\s+HTTP'

# English month abbreviations, as written in log time stamps.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# host ident user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD target HTTP/d.d" status bytes ["referrer" "agent"]
# Groups: 1 host, 2 ident, 3 user, 4 stamp, 5 method, 6 target, 7 protocol,
# 8 status, 9 bytes, 10 quoted referrer, 11 quoted agent.
LOG_LINE_PATTERN = (
    r"(?s)^([^ ]+) ([^ ]+) ([^ ]+) "
    r"\[([0-9]{2}/(?:" + MONTH_ABBREVIATIONS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "
    r'"([^ ]+) (.*) (HTTP/[0-9]\.[0-9])" ([0-9]{3}) ([0-9]+|-)'
    r'(?: ("[^"]*") ("[^"]*"))?\z'
)

STAMP_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def request_url(line: Column) -> Column:
    """Target of the first quoted request on the line; empty when there is none."""
    return F.regexp_extract(line, REQUEST_URL_PATTERN, 1)


GROUP_COUNT = 11
_SEPARATOR = "\u0000"


def _groups_one_pass(line: Column) -> Column:
    """All groups of a matching line from a single regular-expression pass.

    The anchored pattern rewrites a matching line into its groups joined by
    NUL and leaves any other line unchanged, so splitting gives eleven parts
    exactly when the line matched. Lines that hold a NUL themselves take the
    per-group path instead.
    """
    joined = F.regexp_replace(line, LOG_LINE_PATTERN, _SEPARATOR.join(f"${i}" for i in range(1, GROUP_COUNT + 1)))
    return F.split(joined, _SEPARATOR, -1)


def _groups_per_group(line: Column) -> Column:
    return F.array(*[F.regexp_extract(line, LOG_LINE_PATTERN, i) for i in range(1, GROUP_COUNT + 1)])


def _unquote(quoted: Column) -> Column:
    """Strip the quotes of an optional quoted field; null when it was absent."""
    return F.when(F.length(quoted) >= 2, quoted.substr(F.lit(2), F.length(quoted) - 2)).otherwise(
        F.lit(None).cast("string")
    )


def _fields(groups: Column) -> Column:
    """Typed struct from the array of eleven group texts; all null without them."""
    g = lambda i: F.get(groups, F.lit(i))
    user, size = g(2), g(8)
    count = size.try_cast("bigint")
    # A line whose byte count fits no integer does not parse, so it gets no time either.
    stamp = F.when((size == "-") | count.isNotNull(), F.try_to_timestamp(g(3), F.lit(STAMP_FORMAT)))
    return F.struct(
        g(0).alias("host"),
        F.when(user == "-", F.lit(None).cast("string")).otherwise(user).alias("user"),
        stamp.alias("event_ts"),
        g(4).alias("method"),
        g(5).alias("url"),
        g(6).alias("protocol"),
        g(7).cast("int").alias("status"),
        count.alias("bytes"),
        _unquote(g(9)).alias("referrer"),
        _unquote(g(10)).alias("agent"),
    )


def parse_log_line(line: Column) -> Column:
    """Typed fields of a log line, or null when the line does not parse.

    The result is a struct of host, user, event_ts, method, url, protocol,
    status, bytes, referrer and agent. A line parses only if it matches the
    format in full and its time stamp is a real date and time; the stamp
    becomes a UTC instant using the offset written in it. Prefer
    ``parse_log_lines`` on a DataFrame, which runs the expression once per line.
    """
    has_separator = line.contains(_SEPARATOR)
    groups = F.when(has_separator, _groups_per_group(line)).otherwise(_groups_one_pass(line))
    rec = _fields(groups)
    return F.when((F.size(groups) == GROUP_COUNT) & line.rlike(LOG_LINE_PATTERN) & rec["event_ts"].isNotNull(), rec)


def parse_log_lines(df: DataFrame, line_col: str = "line", out_col: str = "rec") -> DataFrame:
    """Add ``out_col``: the typed fields of each line, or null when it does not parse.

    The groups are produced by a one-element ``explode`` (a generator node),
    which the optimizer neither merges with the projections above it nor
    pushes filters through. The regular expression therefore runs once per
    line, however many fields and filters read its groups.
    """
    line = F.col(line_col)
    has_separator = line.contains(_SEPARATOR)
    fast = _groups_one_pass(line)
    groups = F.when(has_separator, F.when(line.rlike(LOG_LINE_PATTERN), _groups_per_group(line))).otherwise(fast)
    staged = df.select("*", F.explode(F.array(groups)).alias("_groups"))
    matched = F.coalesce(F.size("_groups") == GROUP_COUNT, F.lit(False))
    typed = staged.withColumn("_rec", F.when(matched, _fields(F.col("_groups"))))
    return typed.withColumn(out_col, F.when(F.col("_rec.event_ts").isNotNull(), F.col("_rec"))).drop("_groups", "_rec")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)
