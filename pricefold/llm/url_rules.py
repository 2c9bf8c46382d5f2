"""Judge page addresses by rules for hosts and paths, in one sorted sweep.

A host's labels in reverse order make a key under which a host and all its
subdomains lie side by side: ``blog.example.org`` becomes ``org.example.blog.``.
A rule's host is then an interval of keys, and intervals are nested or apart.
Addresses and interval ends are sorted together. Each end carries the stack of
rule hosts that are open from there on, and an address takes the stack of the
last end before it. Among the rules of those hosts, the longest whose path begins
the address's path decides.

The sweep runs apart for each top-level label, which no interval crosses. A busy
label is dealt out over many parts, each with its own copy of the rules' ends.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricefold.llm.tables import read_table

#: Parts that the addresses of one top-level label are dealt to.
PARTS = 256


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII letters in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """``top, key, stack``: from ``key`` on, the rules of the hosts in ``stack`` are open."""
    hosts = rules.groupBy("host").agg(F.collect_set(F.struct("path", "verdict")).alias("paths"))
    hosts = hosts.withColumn("labels", _labels(F.col("host")))
    # A host and the hosts above it: these are the intervals around it.
    above = F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: _key(F.slice("labels", 1, n)))).alias("around")
    around = hosts.select(F.col("labels")[0].alias("top"), _key(F.col("labels")).alias("at"), above).join(
        hosts.select(_key(F.col("labels")).alias("around"), F.struct("host", "paths").alias("entry")), "around"
    )
    stacks = around.groupBy("top", "at").agg(
        F.collect_list("entry").alias("stack"), F.collect_list(F.when(F.col("around") != F.col("at"), F.col("entry"))).alias("outer")
    )
    # "/" follows "." in byte order, so it ends the keys that begin with the host's.
    end = F.concat(F.expr("left(at, length(at) - 1)"), F.lit("/"))
    both = F.array(F.struct(F.col("at").alias("key"), "stack"), F.struct(end.alias("key"), F.col("outer").alias("stack")))
    return stacks.select("top", F.inline(both))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", parts: int = PARTS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` from ``rules(host, path, verdict)``.

    A rule fits its host and all subdomains where the address's path begins with
    the rule's. The longest rule (host and path together) wins, then the longer
    host, then the verdict that sorts last. Without a fitting rule, ``rule`` is null
    and the verdict is ``default``. A null address, or one without ``://``, has an empty host and path,
    which no rule fits; rules with a null or empty host are ignored. Columns of
    ``pages`` with the four names are replaced; repeated rows are judged alike.
    """
    ends = _interval_ends(rules.where("host <> '' AND path IS NOT NULL"))
    ends = ends.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    labels = _labels(F.col("host"))
    addresses = pages.select(F.struct("*").alias("page"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    addresses = addresses.select(
        "page", "host", "path", labels[0].alias("top"), _key(labels).alias("key"),
        F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int").alias("part")
    )
    swept = Window.partitionBy("top", "part").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = addresses.unionByName(ends, allowMissingColumns=True).withColumn("open", F.last("stack", ignorenulls=True).over(swept))
    fitting = F.flatten(
        F.transform(
            "open",
            lambda entry: F.transform(
                F.filter(entry["paths"], lambda p: F.startswith(F.col("path"), p["path"])),
                lambda p: F.struct(
                    (F.length(entry["host"]) + F.length(p["path"])).alias("length"),
                    F.length(entry["host"]).alias("host_length"),
                    p["verdict"].alias("verdict"),
                    F.concat(entry["host"], p["path"]).alias("rule"),
                ),
            ),
        )
    )
    judged = met.where("page IS NOT NULL").select("page", "host", "path", F.array_max(fitting).alias("best"))
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


PAGE_RULES_SQL = """
SELECT * FROM VALUES
  ('org', '/', 'allow'),
  ('example.org', '/es/', 'block'),
  ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'),
  ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def page_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(PAGE_RULES_SQL)).select("page_id", "host", "path", "rule", "verdict")
