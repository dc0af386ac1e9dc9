"""URL filter: hand-written rules, and a path-template tree learned per host.

Urls that a rule decides serve as labels.  Each host's paths form a tree whose
variable segments become wildcards.  Branches are merged if the segments below
them are distributed like those below all their siblings.  A template is
rejected when its labelled urls are mostly blocked, after smoothing towards an
even rate, and make up at least half of its urls: labels of a few pages never
reject the many others that look like them.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.sources.sinks import materialize, new_run_dir

SUPPORT = 20  # branches with fewer urls are not split further
BRANCHES = 20  # under a parent with more branches, those below the support are variable
SIMILAR = 3.0  # standard deviations that chi-square of alike branches may lie above its mean
LABELLED = 0.5  # share of a template's urls that must have labels before it can be rejected
PRIOR, STRENGTH = 0.5, 10.0  # rate of a template without labels, and for how many urls it counts in others
REJECT_AT = 0.8
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the host in lower case and the path, both empty without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.substring("url", start + 3, F.length("url"))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule whose host (or a parent domain of the url's) and path fit."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        host, slash, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith("." + host))
                           & F.col("path").startswith(slash + path), rule))
    return F.coalesce(*fits)


def _branches(tree: DataFrame) -> DataFrame:
    """What each segment below the templates of ``tree`` adds to its template.

    The segments behind it are compared with those behind all its siblings by
    Pearson's chi-square; numbers and rare segments count as one kind.
    """
    parent = ["host", "template"]
    pairs = tree.groupBy(*parent, "segment", "behind").agg(F.sum("urls").alias("n"))
    common = pairs.where(~F.col("behind").contains("#")).groupBy(*parent, "behind").agg(F.sum("n").alias("n")).where(
        F.col("n") >= SUPPORT).select(*parent, "behind", F.col("behind").alias("kind"))
    kinds = pairs.join(common, [*parent, "behind"], "left").groupBy(
        *parent, "segment", F.coalesce("kind", F.lit("*")).alias("kind")).agg(F.sum("n").alias("n"))
    siblings = kinds.groupBy(*parent, "kind").agg(F.sum("n").alias("all"))
    fits = kinds.join(siblings, [*parent, "kind"]).groupBy(*parent, "segment").agg(
        F.sum("n").alias("own"), F.sum(F.col("n") * F.col("n") / F.col("all")).alias("fit"))
    totals = fits.groupBy(*parent).agg(F.sum("own").alias("size"), F.count("*").alias("children")).join(
        siblings.groupBy(*parent).agg((F.count("*") - 1).alias("freedom")), parent)
    chi_square = F.col("size") * F.col("fit") / F.col("own") - F.col("own")
    alike = chi_square <= F.col("freedom") + SIMILAR * F.sqrt(2 * F.col("freedom")) + 1e-6
    branch = (F.when(F.col("segment") == "", "")
              .when(F.col("size") < SUPPORT, "/**")
              .when(F.col("segment").contains("#") | (F.col("children") > BRANCHES) & (F.col("own") < SUPPORT), "/*")
              .when(alike & (F.col("children") > 1), "/~")
              .otherwise(F.concat(F.lit("/"), "segment")))
    return fits.join(totals, parent).select(*parent, "segment", branch.alias("branch"))


def template_tree(urls: DataFrame) -> DataFrame:
    """Templates of ``urls`` (host, shape, blocked: true, false or null for unlabelled).

    One row per host and shape, with ``template`` and the template's smoothed
    ``rate`` of blocked urls, which is even where too few urls have labels.  All
    steps work on counts per shape.  In a template ``*`` is a variable segment,
    ``~`` one of several alike branches and ``**`` the rest of rare paths.  The
    tree is written after each level and grows until no branch goes on.
    """
    path = new_run_dir(urls.sparkSession, "url_templates")
    labelled = F.col("blocked").isNotNull().cast("int")
    tree = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"), F.sum(labelled).alias("labelled"),
        F.sum(F.coalesce("blocked", F.lit(False)).cast("int")).alias("hits")).withColumns({
            "rest": F.filter(F.split("shape", "/"), lambda s: s != ""), "template": F.lit("")})
    levels = []
    while not levels or not tree.isEmpty():
        tree = tree.withColumns({"segment": F.coalesce(F.get("rest", F.lit(0)), F.lit("")),
                                 "behind": F.coalesce(F.get("rest", F.lit(1)), F.lit(""))})
        grown = tree.join(_branches(tree), ["host", "template", "segment"]).select(
            "host", "shape", "urls", "labelled", "hits", F.slice("rest", F.lit(2), F.size("rest")).alias("rest"),
            F.concat("template", "branch").alias("template"), F.col("branch").isin("", "/**").alias("ended"))
        grown = materialize(grown, f"{path}/{len(levels)}")
        levels.append(grown.where("ended"))
        tree = grown.where("NOT ended").drop("ended")
    tree = functools.reduce(DataFrame.unionAll, levels)
    rate = (F.col("bad") + STRENGTH * PRIOR) / (F.col("n") + STRENGTH)
    rates = tree.groupBy("host", "template").agg(
        F.sum("urls").alias("size"), F.sum("labelled").alias("n"), F.sum("hits").alias("bad")).select(
        "host", "template", F.when(F.col("n") >= LABELLED * F.col("size"), rate).otherwise(PRIOR).alias("rate"))
    return tree.select("host", "shape", "template").join(rates, ["host", "template"])


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Verdict on each url of ``pages`` (page_id, url).

    ``rules`` maps ``host/path`` prefixes to allow or block; a rule also fits
    subdomains and the longest fitting rule wins.  Other urls get the verdict of
    their path template.  Null urls have an empty host and path and are allowed
    unless their template says otherwise.
    """
    rule = matching_rule(rules)
    decided = F.create_map(*(F.lit(part) for item in rules.items() for part in item))
    urls = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", rule).withColumns({
        "decided": F.when(F.col("rule").isNotNull(), decided[F.col("rule")]),
        "shape": F.regexp_replace("path", "[0-9]+", "#")})  # numbers differ from page to page
    templates = template_tree(urls.select("host", "shape", (F.col("decided") == "block").alias("blocked")))
    learned = F.when(F.col("rate") >= REJECT_AT, "block").otherwise("allow")
    return urls.join(templates, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "template", "rate")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page under ``root``."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
