"""Which URLs to use: rules first, then what the link graph says of their hosts.

Trust starts at the hosts that rules allow and follows links. Distrust starts at
the hosts that rules block and follows links backwards, to those that link there.
Both are personalised PageRank over links between hosts; a host with more
distrust than trust is blocked where no rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hosiery.llm.store import saved, table

ALLOW, BLOCK = "allow", "block"
FOLLOW = 0.85
#: Ranks are done once a round moves less than this share of all rank.
SETTLED = 1e-4

#: Host, path prefix and verdict.
DEFAULT_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    return (F.coalesce(_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit("")))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts, with the number of pages' links as weight."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    return (pages.where("html is not null and host != ''").select("host", F.explode(targets).alias("to"))
            .select("host", _lower(F.col("to")).alias("to")).where("host != to")
            .groupBy("host", "to").agg(F.count("*").cast("double").alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank, for several ranks at once.

    ``links`` has ``rank, host, to, weight`` and ``seeds`` has ``rank, host, start``,
    which adds up to 1 for each rank. Returns ``rank, host, value`` for hosts reached.
    """
    totals = links.groupBy("rank", "host").agg(F.sum("weight").alias("total"))
    links = saved(links.join(totals, ["rank", "host"]).select("rank", "host", "to", (F.col("weight") / F.col("total")).alias("share")))
    seeds = saved(seeds)
    now = seeds.withColumnRenamed("start", "value")
    if links.isEmpty():
        return now
    while True:
        moved = now.join(links, ["rank", "host"]).select("rank", F.col("to").alias("host"), (FOLLOW * F.col("value") * F.col("share")).alias("value"))
        parts = seeds.select("rank", "host", ((1 - FOLLOW) * F.col("start")).alias("value")).unionAll(moved)
        new = saved(parts.groupBy("rank", "host").agg(F.sum("value").alias("value")))
        change = new.join(now.withColumnRenamed("value", "was"), ["rank", "host"], "full").agg(
            F.sum(F.abs(F.coalesce("value", F.lit(0.0)) - F.coalesce("was", F.lit(0.0))))).first()[0]
        now = new
        if (change or 0.0) < SETTLED:
            return now


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = DEFAULT_RULES) -> DataFrame:
    """Allow or block each page's URL.

    ``pages`` has ``url`` and ``html``. Returns its other columns (but for any named
    like a result) with ``host``, ``path``, ``rule`` (host and path of the rule that decided, or null) and
    ``verdict``. A rule fits its host and all subdomains where the path starts with the
    rule's; the longest one wins. Other pages follow their host's trust and distrust;
    a host that neither reaches is allowed.

    A URL that is null or has no ``://`` has an empty host and path, fits no rule and
    is allowed. Null html has no links. Repeated rows stay.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    known = spark.createDataFrame(rules, "rule_host string, rule_path string, judgement string")
    hosts = saved(pages.groupBy("host").agg(F.count("*").alias("pages")).where("host != ''"))
    labels = F.split("host", r"\.")
    ends = hosts.select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("rule_host"))
    fitting = saved(ends.join(known, "rule_host").groupBy("host").agg(F.collect_set(F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"), F.concat("rule_host", "rule_path").alias("rule"),
        "rule_path", "judgement")).alias("rules")))

    blocked = F.exists("rules", lambda r: (r["judgement"] == BLOCK) & r["rule_path"].isin("", "/"))
    trusted = F.exists("rules", lambda r: r["judgement"] == ALLOW) & ~blocked
    seeds = fitting.select("host", F.when(blocked, "distrust").when(trusted, "trust").alias("rank")).where("rank is not null")
    seeds = seeds.join(seeds.groupBy("rank").agg((1 / F.count("*")).alias("start")), "rank").select("rank", "host", "start")
    links = saved(host_links(pages))
    both = links.select(F.lit("trust").alias("rank"), "host", "to", "weight").unionAll(
        links.select(F.lit("distrust").alias("rank"), F.col("to").alias("host"), F.col("host").alias("to"), "weight"))
    doubtful = propagate(both, seeds).groupBy("host").agg(
        (F.sum(F.when(F.col("rank") == "distrust", F.col("value")).otherwise(-F.col("value"))) > 0).alias("doubtful"))

    verdicts = hosts.select("host").join(fitting, "host", "left").join(doubtful, "host", "left")
    starting = F.filter("rules", lambda r: F.startswith(F.col("path"), r["rule_path"]))
    return (pages.join(verdicts, "host", "left").withColumn("best", F.array_max(starting))
            .withColumns({"rule": F.col("best")["rule"],
                          "verdict": F.coalesce(F.col("best")["judgement"], F.when(F.col("doubtful"), BLOCK), F.lit(ALLOW))})
            .drop("rules", "doubtful", "best"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule and verdict for every page's URL."""
    return judge_urls(table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")
