"""URL filtering by a tree of path templates per host.

Explicit rules decide first. For the rest, path segments that vary are generalised
into wildcards, branches of a host with the same form and similar shares of blocked
pages are merged, and templates whose smoothed share of blocked pages is high are
rejected. Everything is DataFrame operations over counts per host and path shape.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.shared import read_texts, small_side, stored

# (verdict, host and path): a rule holds for the host, its subdomains, and paths that begin so.
SITE_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Purity:
    """When a segment is fixed, when branches are similar, and when a template is rejected.

    A segment is fixed if it makes up ``least_share`` of its place in the host's paths.
    Branches merge within ``deviations`` standard errors. Smoothing adds ``strength``
    pages with a share of ``prior`` blocked.
    """

    least_share: float = 0.02
    deviations: float = 2.0
    prior: float = 0.1
    strength: float = 4.0
    reject_at: float = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without ``://`` or for null."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.expr("substring(__url, locate('://', __url) + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules) -> Column:
    """(verdict, rule) of the longest rule that fits, or null."""
    fit = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        fit = F.when(fits, value) if fit is None else fit.when(fits, value)
    return fit if fit is not None else F.lit(None).cast("struct<verdict: string, rule: string>")


def path_shape(path: Column) -> Column:
    """The path with segments that hold a digit as ``*``."""
    return F.regexp_replace(path, r"(?<=/)[^/0-9]*+[0-9][^/]*", "*")


def judge_templates(shapes: DataFrame, how: Purity = Purity()) -> DataFrame:
    """Adds ``template``, ``purity`` and ``rejected`` to counts per host and shape.

    ``shapes`` has host, shape, n, labelled and blocked (pages, those with a label, and
    those labelled as blocked).
    """
    places = shapes.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
    usual = places.groupBy("host", "depth", "segment").agg(F.sum("n").alias("own"))
    totals = usual.groupBy("host", "depth").agg(F.sum("own").alias("all"))
    fixed = (usual.join(totals, ["host", "depth"])
             .select("host", "depth", "segment", (F.col("own") >= how.least_share * F.col("all")).alias("fixed")))
    named = F.when(F.col("fixed"), F.col("segment")).otherwise("*")
    template = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("depth", named.alias("name")))),
                                        lambda s: s["name"]), "/")
    templates = places.join(fixed, ["host", "depth", "segment"]).groupBy("host", "shape").agg(template.alias("template"))
    shapes = shapes.join(templates, ["host", "shape"])

    # Branches have the same form when they differ only in what their fixed segments say.
    form = F.regexp_replace("template", r"[^/]+", "*")
    branches = (shapes.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
                .withColumn("form", form))
    pool = branches.groupBy("host", "form").agg((F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1))).alias("share"))
    branches = branches.join(pool, ["host", "form"])
    error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - F.col("share"))
                                       <= how.deviations * error)
    branches = branches.withColumn("branch", F.when(alike, F.lit("*")).otherwise(F.col("template")))
    merged = (branches.groupBy("host", "form", "branch").agg(
        ((F.sum("blocked") + how.prior * how.strength) / (F.sum("labelled") + how.strength)).alias("purity")))
    judged = branches.join(merged, ["host", "form", "branch"]).select(
        "host", "template", "purity", (F.col("purity") >= how.reject_at).alias("rejected"))
    return shapes.join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules=tuple(SITE_RULES), label: Column | None = None, how: Purity = Purity(),
               url: str = "url") -> DataFrame:
    """All rows of ``pages`` with host, path, rule and verdict (allow or block).

    ``label`` says of a page whether it should be blocked, null when unknown; without
    it the pages that a rule decides teach the templates. A null url, or one without
    ``://``, has an empty host and path. Existing columns of these names are replaced.
    """
    host, path = host_and_path(F.col("__url"))
    rows = (pages.drop(*[c for c in ("host", "path", "rule", "verdict") if c != url])
            .withColumn("__url", F.col(url)).withColumn("__host", host).withColumn("__path", path)
            .withColumn("__rule", first_rule(F.col("__host"), F.col("__path"), rules))
            .withColumn("__shape", path_shape(F.col("__path"))))
    blocked = label if label is not None else F.col("__rule.verdict") == "block"
    shapes = stored(rows.groupBy(F.col("__host").alias("host"), F.col("__shape").alias("shape"))
                    .agg(F.count("*").alias("n"), F.count(blocked).alias("labelled"),
                         F.count(F.when(blocked, 1)).alias("blocked")), "url-shapes")
    judged = small_side(stored(judge_templates(shapes, how).select(
        F.col("host").alias("__h"), F.col("shape").alias("__s"), "rejected"), "url-templates"))
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.join(judged, (F.col("__host") == F.col("__h")) & (F.col("__shape") == F.col("__s")), "left").select(
        *kept, F.col("__host").alias("host"), F.col("__path").alias("path"), F.col("__rule.rule").alias("rule"),
        F.coalesce("__rule.verdict", learned).alias("verdict"))


def run_url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judge_urls(read_texts(spark, location, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
