"""Allow or block URLs by pattern rules, each indexed by its rarest token.

A rule is a regular expression over host and path with the literal tokens that
any match must hold.  Token counts over the URLs choose the rarest one as the
rule's key.  A URL's tokens fetch the rules to try, and only those run.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, functions as F

#: (host, path, verdict): a host with all subdomains, and how the path begins.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Path folders that hold no prose; used where no site rule fits.
FOLDER_RULES = ["ads", "cart", "casino", "checkout", "login", "porn", "signup"]
_TOKEN = "[^a-z0-9]+"


def site_rule(host: str, path: str, verdict: str) -> tuple:
    """A rule for a host, its subdomains and a path prefix; longer ones win."""
    ended = re.split(_TOKEN, path.lower())[:-1]  # the last one may go on in the URL, unless a mark ends it
    tokens = [t for t in re.split(_TOKEN, host.lower()) + ended if t]
    return host + path, rf"^(?:[^/]*\.)?\Q{host}\E(?=/|$)\Q{path}\E", tokens, verdict, 1, len(host + path)


def folder_rule(folder: str, verdict: str = "block") -> tuple:
    """A rule for a folder anywhere in the path; weaker than every site rule."""
    return None, rf"(?i)^[^/]*/(?:.*/)?\Q{folder}\E(?:/|$)", [folder.lower()], verdict, 0, len(folder)


def judge_urls(pages: DataFrame, rules: list[tuple], default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a column url.

    The host is what follows the first `://` up to `/`, `?`, `#` or the end,
    A-Z lower-cased; the path goes on up to `?`, `#` or the end.  The strongest
    fitting rule gives the verdict, `default` holds where none fits.  rule names
    the site rule, and is null for others.  A missing url, or one without
    `://`, has an empty host and path.  Columns with these names are replaced,
    all others stay, and repeated rows stay apart.
    """
    spark = pages.sparkSession
    after = F.expr("CASE WHEN instr(url, '://') > 0 THEN substring(url, instr(url, '://') + 3) ELSE '' END")
    pages = pages.drop("host", "path", "rule", "verdict").withColumn("_rest", F.coalesce(after, F.lit("")))
    host = F.translate(F.regexp_extract("_rest", r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pages = pages.withColumns({"host": host, "path": F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1)}).drop("_rest")

    places = pages.groupBy("host", "path").agg(F.count("*").alias("n")).withColumn("place", F.concat("host", "path"))
    tokens = places.select("host", "path", "place", "n", F.explode(F.array_distinct(F.split(F.lower("place"), _TOKEN))).alias("token"))
    schema = "rule string, pattern string, tokens array<string>, verdict string, class int, length int"
    listed = spark.createDataFrame(rules, schema).withColumn("id", F.monotonically_increasing_id())
    offered = listed.select("id", F.explode("tokens").alias("token"))
    common = tokens.join(offered.select("token").distinct(), "token").groupBy("token").agg(F.sum("n").alias("n"))
    keys = offered.join(common, "token", "left").groupBy("id").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).alias("key"))
    index = listed.join(keys, "id").select(F.col("key.token").alias("token"), "rule", "pattern", "verdict", "class", "length")

    fitting = tokens.join(index, "token").where("regexp(place, pattern)")
    strongest = F.max(F.struct("class", "length", "rule", "verdict")).alias("best")
    best = fitting.groupBy("host", "path").agg(strongest).select("host", "path", "best.rule", "best.verdict")
    return pages.join(best, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def filter_pages(spark, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    rules = [site_rule(*r) for r in SITE_RULES] + [folder_rule(f) for f in FOLDER_RULES]
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
