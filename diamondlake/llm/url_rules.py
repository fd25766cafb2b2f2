"""Allow and block rules for hosts and paths, joined to URLs by a sorted sweep.

A host written from its last label to its first (``com.example.www.``) is the
prefix of all its subdomains, so a rule's host is an interval of such keys. URLs
and interval ends are sorted together, and every URL takes over the stack of
hosts that are open where it stands. The starts of its path, as long as the paths of
these hosts' rules, are then joined to the rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for null or if there is no ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for null or if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """A table of rules from (verdict, host, path) triples."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _open_hosts(rules: DataFrame) -> DataFrame:
    """The stack of hosts with rules from each end of a host's interval on: ``key``, ``stack``.

    Each host comes with the lengths that its rules' paths have.
    """
    own = (rules.where("host != ''").groupBy("host").agg(F.array_sort(F.collect_set(F.length("path"))).alias("lengths"))
           .select(_key(F.col("host")).alias("key"), F.array(F.struct("host", "lengths")).alias("own")))
    above = own.select(F.col("key").alias("inner"), F.explode(F.expr(
        "transform(sequence(1, size(split(key, '[.]')) - 1), "
        "i -> concat(array_join(slice(split(key, '[.]'), 1, i), '.'), '.'))")).alias("key"))
    held = above.join(own, "key").withColumn("outer", F.expr("CASE WHEN key != inner THEN own END"))
    stacks = held.groupBy("inner").agg(F.flatten(F.collect_list("own")).alias("all"),
                                       F.flatten(F.collect_list("outer")).alias("outer"))
    # '/' follows '.', so this end comes right after the last subdomain.
    return stacks.select(F.explode(F.array(
        F.struct(F.col("inner").alias("key"), F.col("all").alias("stack")),
        F.struct(F.expr("concat(left(inner, length(inner) - 1), '/')").alias("key"), F.col("outer").alias("stack"))))
        .alias("end")).select("end.*")


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """The rule and verdict for every URL.

    ``rules`` has ``verdict``, ``host`` and ``path``; a rule fits URLs on its host
    or a subdomain whose path starts with its path. The rule with the longest
    host and path together wins; of equally long ones that with the longer host, then
    the later in order of its text. Returns one row per input row: the id, ``host``,
    ``path``, ``rule`` (host and path as one text, null if none fits) and
    ``verdict`` (``default`` if none fits). Null and malformed URLs have no host
    and fit no rule. Other columns are not read.

    URLs are dealt at random over as many sorted partitions as the session
    shuffles to, so that no host fills one; each partition gets the ends of all intervals.
    A host can have any number of rules: only the different lengths of their paths are held together.
    """
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                        url_path(F.col(url_col)).alias("path"))
    urls = urls.withColumn("part", F.expr(f"pmod(xxhash64(id, host, path), {parts})")).withColumn("key", _key(F.col("host")))
    ends = _open_hosts(rules).withColumn("part", F.expr(f"explode(sequence(0L, {parts - 1}L))"))
    swept = (ends.withColumn("is_url", F.lit(False))
             .unionByName(urls.withColumn("is_url", F.lit(True)), allowMissingColumns=True))
    order = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.flatten(F.transform("above", lambda h: F.transform(
        F.filter(h["lengths"], lambda n: n <= F.length("path")),
        lambda n: F.struct(h["host"].alias("rule_host"), F.left(F.col("path"), n).alias("rule_path")))))
    tried = (swept.withColumn("above", F.last("stack", ignorenulls=True).over(order)).where("is_url")
             .select("row", "id", "host", "path", F.explode_outer(starts).alias("start"))
             .select("row", "id", "host", "path", "start.*"))
    known = (rules.where("host != ''").groupBy(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
             .agg(F.max("verdict").alias("verdict")))
    fits = F.when(F.col("verdict").isNotNull(), F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.concat("rule_host", "rule_path").alias("rule"), "verdict"))
    return (tried.join(known, ["rule_host", "rule_path"], "left").groupBy("row", "id", "host", "path").agg(F.max(fits).alias("best"))
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
