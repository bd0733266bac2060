"""robots.txt: bodies parsed into ordered rules, URLs decided per RFC 9309.

Parsing is built-in expressions: bodies are split into numbered lines with
``posexplode``, and each line's user-agent group comes from a running count
over the (small, bounded) lines of one file.  A URL is joined to one row with
its host's rules in order of precedence, and the first that matches decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.values import strip_ws


def parse_rules(robots: DataFrame) -> DataFrame:
    """Rules of every stored robots.txt with status 200.

    Output: ``host``, ``agent`` (lower-cased), ``line_no``, ``rule``
    (``allow``/``disallow``), ``path`` (trimmed value; ``''`` for an empty
    Disallow).  Consecutive user-agent lines open a group; the rules that
    follow belong to every agent of the group until a user-agent line after a
    rule starts the next group.
    """
    ok = robots.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    lines = ok.select("host", F.posexplode(F.split("body", r"\r\n|\r|\n")).alias("pos", "raw"))
    text = strip_ws(F.regexp_replace("raw", "#.*$", ""))
    field = F.lower(strip_ws(F.regexp_extract(text, r"^([^:]*):", 1)))
    value = strip_ws(F.regexp_replace(text, r"^[^:]*:", ""))
    parsed = lines.select(
        "host",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.when(text.contains(":"), field).alias("field"),
        value.alias("value"),
    ).where(F.col("field").isin("user-agent", "allow", "disallow"))
    w = Window.partitionBy("host").orderBy("line_no")
    is_ua = F.col("field") == "user-agent"
    prev_ua = F.lag(is_ua, 1).over(w)
    starts = F.when(is_ua & ~F.coalesce(prev_ua, F.lit(False)), 1).otherwise(0)
    grouped = parsed.withColumn("grp", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    agents = grouped.where(is_ua).select("host", "grp", F.lower(F.col("value")).alias("agent"))
    rules = grouped.where(~is_ua).select("host", "grp", "line_no", F.col("field").alias("rule"), F.col("value").alias("path"))
    return rules.join(agents, ["host", "grp"]).select("host", "agent", "line_no", "rule", "path").dropDuplicates(
        ["host", "agent", "line_no"]
    )


def rule_regex(path: Column) -> Column:
    """A rule path as an anchored regex: ``*`` matches anything, a final ``$`` ends the match."""
    anchored = path.endswith("$")
    body = F.when(anchored, F.regexp_replace(path, "[$]$", "")).otherwise(path)
    parts = F.split(body, r"\*", -1)
    quoted = F.transform(parts, lambda p: F.when(p == "", F.lit("")).otherwise(F.concat(F.lit(r"\Q"), p, F.lit(r"\E"))))
    rx = F.concat(F.lit("^"), F.array_join(quoted, ".*"))
    return F.when(anchored, F.concat(rx, F.lit("$"))).otherwise(rx)


def path_and_query(url: Column) -> Column:
    """The path (``/`` when empty) plus ``?query`` of an absolute URL."""
    m = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)(\?[^#]*)?"
    path = F.regexp_extract(url, m, 1)
    return F.concat(F.when(path == "", F.lit("/")).otherwise(path), F.regexp_extract(url, m, 2))


def host_rules(robots: DataFrame, rules: DataFrame, agent: str = "*") -> DataFrame:
    """One row per stored robots.txt: ``robots_host``, ``robots_status`` and the ``rules`` for
    ``agent``, as an array in order of precedence.

    The agent's own groups count when the host has any, else the ``*`` groups.  Longer
    paths come first, allow before disallow; empty paths are left out.
    """
    agent = agent.lower()
    own = rules.where(F.col("agent").isin(agent, "*")).groupBy("host", (F.col("agent") == agent).alias("named")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(F.length("path").alias("length"), (F.col("rule") == "allow").alias("allow"), rule_regex(F.col("path")).alias("pattern"))
            ),
            asc=False,
        ).alias("rules")
    )
    chosen = own.groupBy("host").agg(F.max_by("rules", "named").alias("rules"))
    listed = F.filter("rules", lambda r: r["length"] > 0).alias("rules")
    status = robots.select("host", F.col("http_status").alias("robots_status"))
    return status.join(chosen, "host", "left").select(F.col("host").alias("robots_host"), "robots_status", listed)


def decide(urls: DataFrame, rules: DataFrame, robots: DataFrame, agent: str = "*") -> DataFrame:
    """``allowed`` for every row of ``urls`` (which carries ``host`` and ``absolute_url``).

    The longest matching path wins, allow wins a tie, no match allows.  A host without
    a stored robots.txt or with a 4xx status is fully allowed; a 5xx status disallows
    everything.  Each URL meets one row with all rules of its host.
    """
    path = path_and_query(F.col("absolute_url"))
    judged = urls.join(host_rules(robots, rules, agent), F.col("host") == F.col("robots_host"), "left")
    first = F.get(F.filter("rules", lambda r: F.rlike(path, r["pattern"])), 0)
    allowed = (
        F.when(F.col("robots_status").between(500, 599), F.lit(False))
        .when(F.col("robots_status") == 200, F.coalesce(first["allow"], F.lit(True)))
        .otherwise(F.lit(True))
    )
    return judged.select(*[urls[c] for c in urls.columns], allowed.alias("allowed"))


def filter_robots(urls: DataFrame, robots: DataFrame, agent: str = "*") -> DataFrame:
    """Rows of ``urls`` (with ``host`` and ``absolute_url``) that the stored
    robots.txt of their host allows for ``agent``."""
    return decide(urls, parse_rules(robots), robots, agent).where("allowed").drop("allowed")
