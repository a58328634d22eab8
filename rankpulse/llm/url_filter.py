"""URL filters: verdicts for web addresses from rules and from the shapes of their paths.

Addresses that a rule fits are decided by it, and serve as labelled examples for the others. Each
host has a tree of path templates. Numbers in paths become a wildcard, and so does every name with
only a small part of the pages that begin alike. Branches side by side are merged if what follows
them does not differ by more than chance. A template with examples is judged by their smoothed
purity. One without takes that of the templates merged with it, each of which counts once, however many
pages it has: a single bad section does not condemn its neighbours, but many with no good one among
them do. Where nothing similar has examples, an address is allowed.

All of this is DataFrame code over counts per host and path shape, so a host with a large part
of all pages adds no more rows than it has shapes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
WILD = "*"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict. A rule such as ``example.org/docs/`` fits its
    host and all subdomains, where the path begins with the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        on_host = (host == domain) | host.endswith("." + domain)
        fits.append((on_host & path.startswith(slash + start), rule))
    name = F.coalesce(*(F.when(fit, F.lit(rule)) for fit, rule in fits), F.lit(None).cast("string"))
    verdict = reduce(lambda out, rule: out.when(name == rule, rules[rule]), rules, F.when(F.lit(False), ""))
    return name, verdict


def shape_of(path: Column) -> Column:
    """The path's segments, numbers as wildcards."""
    return F.split(F.regexp_replace(path, "[0-9]+", WILD), "/")


def templates_of(shapes: DataFrame, least_share: float = 0.02) -> DataFrame:
    """``shapes`` with a ``template`` each: names followed by less than ``least_share`` of the pages
    that begin alike are wildcards."""
    at = F.posexplode("shape").alias("place", "name")
    before = F.array_join(F.slice("shape", F.lit(1), F.col("place")), "/")
    names = shapes.select("host", "shape", "pages", at).withColumn("before", before)
    place = ["host", "before", "place"]
    each = names.groupBy(*place, "name").agg(F.sum("pages").alias("own"))
    total = each.groupBy(*place).agg(F.sum("own").alias("all"))
    rare = each.join(total, place).where(F.col("own") < least_share * F.col("all")).select(*place, "name", F.lit(True).alias("rare"))
    segments = (names.join(rare, [*place, "name"], "left")
                .select("host", "shape", "place", F.when(F.col("rare"), WILD).otherwise(F.col("name")).alias("name")))
    return shapes.join(segments.groupBy("host", "shape").agg(_in_order("name").alias("template")), ["host", "shape"])


def _in_order(name: str) -> Column:
    return F.transform(F.array_sort(F.collect_list(F.struct("place", name))), lambda s: s[name])


def merged_branches(templates: DataFrame, z: float = 1.96) -> DataFrame:
    """host, template and merged: the template with a wildcard for each branch that is like its
    siblings. By a chi-squared test, the shares of the segments that follow it do not differ from
    those that follow all branches there. templates: host, template and pages, one row each."""
    steps = F.posexplode("template").alias("place", "name")
    t = templates.select("host", "template", "pages", steps)
    t = t.withColumn("before", F.array_join(F.slice("template", F.lit(1), F.col("place")), "/"))
    t = t.withColumn("next", F.coalesce(F.concat(F.lit("/"), F.get("template", F.col("place") + 1)), F.lit("")))
    place = ["host", "before", "place"]
    seen = t.groupBy(*place, "name", "next").agg(F.sum("pages").alias("n"))
    all_next = seen.groupBy(*place, "next").agg(F.sum("n").alias("all_n"))
    size = all_next.groupBy(*place).agg(F.sum("all_n").alias("size"), (F.count("*") - 1).alias("freedom"))
    own = seen.groupBy(*place, "name").agg(F.sum("n").alias("own"))
    observed = F.sum(F.col("n") * F.col("n") * F.col("size") / (F.col("own") * F.col("all_n"))) - F.first("own")
    # The limit of chi-squared for z by the Wilson-Hilferty approximation.
    part = 2 / (9 * F.greatest(F.first("freedom"), F.lit(1)))
    limit = F.first("freedom") * F.pow(1 - part + z * F.sqrt(part), 3)
    alike = (seen.join(own, [*place, "name"]).join(all_next, [*place, "next"]).join(size, place)
             .groupBy(*place, "name").agg((observed <= limit + 1e-9).alias("alike")))
    named = t.join(alike, [*place, "name"]).withColumn("label", F.when(F.col("alike"), WILD).otherwise(F.col("name")))
    return named.groupBy("host", "template").agg(_in_order("label").alias("merged"))


def template_verdicts(shapes: DataFrame, weight: float = 10.0, min_good: float = 0.5, min_similar_good: float = 0.25) -> DataFrame:
    """A template and a verdict for each host and shape, and what the verdict rests on: ``own``
    examples, those of ``similar`` templates, or ``none``. shapes: host, shape (segments), pages
    (their number), labelled and blocked (numbers of examples), one row each."""
    templated = templates_of(shapes)
    counts = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    templates = templated.groupBy("host", "template").agg(*counts)
    hosts = templates.groupBy("host").agg(F.sum("labelled").alias("host_labelled"), F.sum("blocked").alias("host_blocked"))
    total = hosts.agg(F.sum("host_labelled"), F.sum("host_blocked")).first()
    everywhere = (total[1] or 0) / (total[0] or 1)
    hosts = hosts.select("host", ((F.col("host_blocked") + weight * everywhere) / (F.col("host_labelled") + weight)).alias("host_share"))

    templates = templates.join(merged_branches(templates), ["host", "template"])
    share = F.col("blocked") / F.nullif(F.col("labelled"), F.lit(0))
    similar = templates.groupBy("host", "merged").agg(F.count(share).alias("examples"), F.sum(share).alias("shares"))
    judged = templates.join(hosts, "host").join(similar, ["host", "merged"])
    own_good = 1 - (F.col("blocked") + weight * F.col("host_share")) / (F.col("labelled") + weight)
    similar_good = 1 - (F.coalesce("shares", F.lit(0)) + everywhere) / (F.col("examples") + 1)
    own_bad = F.col("blocked") > (1 - min_good) * F.col("labelled")
    evidence = F.when(F.col("labelled") > 0, "own").when(F.col("examples") > 0, "similar").otherwise("none")
    bad = F.when(F.col("labelled") > 0, (own_good < min_good) & own_bad).otherwise((F.col("examples") > 0) & (similar_good < min_similar_good))
    judged = judged.select("host", "template", F.when(F.col("labelled") > 0, own_good).otherwise(similar_good).alias("good_share"),
                           F.when(bad, BLOCK).otherwise(ALLOW).alias("template_verdict"), evidence.alias("evidence"))
    return (templated.join(judged, ["host", "template"])
            .select("host", "shape", F.array_join("template", "/").alias("template"), "good_share", "template_verdict", "evidence"))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits (or null), the verdict, the
    path's template with its smoothed share of good examples, and the evidence: ``rule``, or that of
    the template.

    The verdict is the rule's, else the template's. A url that is null or lacks ``://`` has an
    empty host and path, and is judged like any other. Repeated rows give equal rows and count as
    examples each; other columns are ignored."""
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, ruled = rule_for(F.col("host"), F.col("path"), rules)
    urls = urls.select("*", rule.alias("rule"), ruled.alias("ruled"), shape_of(F.col("path")).alias("shape"))
    shapes = urls.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("ruled").alias("labelled"),
                                               F.count_if(F.col("ruled") == BLOCK).alias("blocked"))
    return urls.join(template_verdicts(shapes), ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "template_verdict").alias("verdict"), "template", "good_share",
        F.when(F.col("ruled").isNotNull(), "rule").otherwise(F.col("evidence")).alias("evidence"))
