"""URL allow and block rules, propagated to aliases found through redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddspend.llm.columns import ascii_lower
from oddspend.llm.links import normalize_url, extract_alias_targets
from oddspend.operators.components import connected_components
from oddspend.operators.joins import lookup_join
from oddspend.runtime import materialize, scratch_scope

RULE_SCHEMA = "verdict string, host string, path string"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``allows`` flag. Allow rules win ties."""
    urls = urls.withColumns({"host": ascii_lower(_part(1)), "path": _part(2)})
    rule_struct = "struct(length(host || path) AS size, verdict = 'allow' AS allows, host || path AS name, path)"
    rules_by_domain = rules.groupBy(F.col("host").alias("domain")).agg(
        F.expr(f"collect_set({rule_struct}) AS rules")
    )
    max_labels = rules.agg(F.expr("max(size(split(host, '[.]')))")).first()[0] or 1
    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    domains = (
        urls.select("host")
        .distinct()
        .selectExpr("host", f"explode({suffixes}) AS domain")
    )
    rules_by_host = lookup_join(
        domains, rules_by_domain, ["domain"], ["host"], "inner"
    ).groupBy("host")
    candidates = lookup_join(
        urls,
        rules_by_host.agg(F.expr("flatten(collect_list(rules)) AS rules")),
        ["host"],
        ["url"],
    )
    best_match = F.expr("array_max(filter(rules, rule -> startswith(path, rule.path)))")
    return candidates.withColumns(
        {"rule": best_match["name"], "allows": best_match["allows"]}
    ).drop("rules")


def _cluster_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Cluster the endpoints of ``links`` into aliases and return ``(address, alias_of, blocked_by)``.

    ``alias_of`` is the smallest address in the cluster and ``blocked_by`` is its smallest blocked URL.
    """
    endpoints = links.selectExpr("explode(array(url, target)) AS url").distinct()
    min_blocked_url = F.min(F.when(~F.col("allows"), F.col("url"))).alias("blocked")
    nodes = (
        _with_matching_rule(materialize(endpoints), rules)
        .groupBy(normalize_url(F.col("url")).alias("address"))
        .agg(min_blocked_url)
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    node_ids = nodes.select("address", "node")
    edges = links.select(
        normalize_url(F.col("url")).alias("url"),
        normalize_url(F.col("target")).alias("target"),
    )
    edges = lookup_join(edges, node_ids.toDF("url", "a"), ["url"], ["target"])
    edges = lookup_join(edges, node_ids.toDF("target", "b"), ["target"], ["url"])
    members = nodes.join(connected_components(edges.select("a", "b")), "node", "left")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = members.groupBy("component").agg(
        F.min("address").alias("alias_of"), F.min("blocked").alias("blocked_by")
    )
    return lookup_join(members, clusters, ["component"], ["node"]).select(
        "address", "alias_of", "blocked_by"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign a ``verdict`` of allow or block to each row of ``pages (page_id, url, html)``.

    A rule in ``rules (verdict, host, path)`` matches URLs on its host or any subdomain whose path starts with
    the rule's path, and the longest match wins. Canonical links, refresh tags and the crawler's
    ``redirects (url, target)`` group URLs into alias clusters transitively, including through URLs that were
    never fetched. A URL with no matching rule is blocked if a rule blocks one of its aliases, which is reported
    in ``blocked_by``. An explicitly allowed URL stays allowed regardless of its aliases.

    Returns ``page_id, host, path, rule, verdict, url, alias_of, blocked_by``. A null URL or one without
    ``://`` has an empty host and path and no aliases. Null HTML has no links, rules containing a null are
    ignored, duplicate rows are preserved, and other columns are dropped.
    """
    rules = rules.select(
        "verdict", ascii_lower(F.col("host")).alias("host"), "path"
    ).dropna()
    if not rules.filter("verdict NOT IN ('allow', 'block')").isEmpty():
        raise ValueError("A rule's verdict must be allow or block")
    parsed_pages = materialize(
        pages.select(
            "page_id",
            "url",
            extract_alias_targets(F.col("url"), F.col("html")).alias("targets"),
        )
    )
    links = parsed_pages.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    with scratch_scope(pages.sparkSession) as keep:
        aliases = keep(
            _cluster_aliases(
                links.filter("contains(url, '://') AND contains(target, '://')"), rules
            )
        )

    pages_with_rule = _with_matching_rule(
        parsed_pages.drop("targets"), rules
    ).withColumn("address", normalize_url(F.col("url")))
    return lookup_join(pages_with_rule, aliases, ["address"], ["page_id"]).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "if(coalesce(allows, blocked_by IS NULL), 'allow', 'block') AS verdict",
        "url",
        "alias_of",
        "if(rule IS NULL, blocked_by, NULL) AS blocked_by",
    )
