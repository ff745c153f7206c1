"""Filter URLs by host and path rules, and propagate blocks to their aliases.

Redirects and canonical links indicate that two URLs serve the same content. Alias groups are the
connected components of those links. A URL with no matching rule is blocked if a rule blocks any
member of its group. A matching rule always takes precedence, so a link cannot block an explicitly
allowed URL. This module uses only built-in Spark functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.components import connected_components
from tickwright.llm.corpus import broadcast_row_estimate, checkpoint_and_cleanup
from tickwright.operators.joins import broadcast_if_small, look_up

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL_TAG = r"""(?i)<link\s(?=[^<>]*?\brel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\s(?=[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_INERT_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
# Tracking query parameters and mirror subdomains, both removed during canonicalization.
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"
_MIRROR_SUBDOMAIN = r"^(?:www|m)\.(?=[^/]*\.)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _part(url, 2)


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url, target`` for the canonical link and meta refresh redirect in each page's HTML.

    Relative targets are resolved. Tags inside comments and scripts are ignored, as are pages with
    no URL or no HTML.
    """
    cleaned_html = F.regexp_replace("html", _INERT_MARKUP, "")
    candidate_pages = pages.where(
        F.col("html").rlike(f"{_CANONICAL_TAG}|{_REFRESH_TAG}")
    )

    def extract_target(tag_pattern: str, attribute: str) -> Column:
        value_pattern = rf"""(?i)[\s;,"']{attribute}\s*=\s*["']?\s*([^\s"'>]*)"""
        raw_target = F.regexp_extract(
            F.regexp_extract(cleaned_html, tag_pattern, 0), value_pattern, 1
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    targets = F.array(
        extract_target(_CANONICAL_TAG, "href"), extract_target(_REFRESH_TAG, "url")
    )
    links = candidate_pages.select("url", F.explode(targets).alias("target"))
    links = links.where((F.col("target") != "") & (extract_host(F.col("url")) != ""))
    return links.select(
        "url", _resolve_url(F.col("url"), F.col("target")).alias("target")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict, alias_group, blocked_by`` for every row.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. Other rules are
    ignored, and a null path is treated as empty. A rule matches URLs on its host or any subdomain
    by path prefix. The longest match takes precedence, and ties resolve to ``allow``. ``links`` has
    ``url`` and ``target``, from ``extract_alias_links`` or a crawl's redirect log; its endpoints
    need not be in ``pages``. Each URL is also linked to its canonical form, which has no tracking
    parameters or leading ``www.`` or ``m.``.

    ``alias_group`` is the group's smallest normalized URL. ``blocked_by`` is the rule that caused a
    propagated block. A null URL, or one without ``://``, has an empty host and path and no group,
    and is allowed. Duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    links = checkpoint_and_cleanup(links.select("url", "target").distinct())
    endpoints = links.select(F.explode(F.array("url", "target")).alias("url"))
    urls = (
        pages.select("url")
        .union(endpoints)
        .where(extract_host(F.col("url")) != "")
        .distinct()
    )
    rule_matches = checkpoint_and_cleanup(
        _match_rules(urls, rules).withColumn("node", _normalize_url(F.col("url")))
    )

    link_edges = links.select(
        _normalize_url(F.col("url")).alias("a"),
        _normalize_url(F.col("target")).alias("b"),
    )
    mirror_edges = rule_matches.select("node", _canonicalize_address(F.col("node")))
    components = connected_components(link_edges.union(mirror_edges))
    grouped_urls = look_up(rule_matches, components, ["node"], "left")
    grouped_urls = grouped_urls.select(
        "url", "rule", "ruling", F.coalesce("root", "node").alias("alias_group")
    )
    blocked_groups = grouped_urls.where("ruling = 'block'").groupBy("alias_group")
    blocked_groups = blocked_groups.agg(F.min("rule").alias("blocked_by"))
    annotated_urls = look_up(grouped_urls, blocked_groups, ["alias_group"], "left")
    return look_up(
        pages.select("page_id", "url"), annotated_urls, ["url"], "left"
    ).select(
        "page_id",
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        "rule",
        F.expr("coalesce(ruling, if(blocked_by IS NULL, 'allow', 'block'))").alias(
            "verdict"
        ),
        "alias_group",
        F.expr("if(rule IS NULL, blocked_by, NULL)").alias("blocked_by"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url, rule, ruling`` for each URL's best match, via an equi-join on host suffixes."""
    rules = rules.where("host != '' AND verdict IN ('allow', 'block')").select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        F.col("verdict").alias("ruling"),
    )
    n_labels = F.size(F.split("domain", r"\."))
    row_estimate, max_labels = rules.agg(
        broadcast_row_estimate("domain", "prefix"), F.max(n_labels)
    ).first()
    suffixes = [
        F.substring_index("host", ".", -n) for n in range(1, (max_labels or 1) + 1)
    ]
    parsed = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    url_suffixes = parsed.select(
        "url", "path", F.explode(F.array(*suffixes)).alias("suffix")
    )
    join_condition = (F.col("suffix") == F.col("domain")) & F.startswith(
        "path", "prefix"
    )
    rule = F.concat("domain", "prefix")
    precedence = F.when(
        rule.isNotNull(), F.struct(-F.length(rule), "ruling", rule.alias("rule"))
    )
    matches = url_suffixes.join(
        broadcast_if_small(rules, row_estimate), join_condition, "left"
    )
    best_matches = matches.groupBy("url").agg(F.min(precedence).alias("best"))
    return best_matches.select("url", "best.rule", "best.ruling")


def _normalize_url(url: Column) -> Column:
    """Strip the scheme, userinfo, default port and fragment. Return null if there is no host."""
    host = F.regexp_replace(extract_host(url), r"(?s)^.*@|\.?(?::80|:443)?\z", "")
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(extract_host(url) != "", F.concat(host, path, _part(url, 3)))


def _canonicalize_address(address: Column) -> Column:
    stripped = F.regexp_replace(
        address, f"{_MIRROR_SUBDOMAIN}|{_TRACKING_PARAMETER}", ""
    )
    return F.regexp_replace(stripped, r"[?&]\z", "")


def _resolve_url(base: Column, target: Column) -> Column:
    scheme = F.substring_index(base, "://", 1)
    origin = F.concat(scheme, F.lit("://"), _part(base, 1))
    target_path, query_and_fragment = (
        F.regexp_extract(target, r"(?s)([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    path = F.when(target_path.startswith("/"), target_path).otherwise(
        F.concat_ws("/", base_dir, target_path)
    )
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat_ws(":", scheme, target))
        .when(target.startswith("#"), base)
        .when(target.startswith("?"), F.concat(origin, extract_path(base), target))
        .otherwise(F.concat(origin, _remove_dot_segments(path), query_and_fragment))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        child = F.concat_ws("/", acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    terminated_path = F.regexp_replace(path, r"/(\.\.?)\z", "/$1/")
    return F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
