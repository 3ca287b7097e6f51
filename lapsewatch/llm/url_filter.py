"""Rule-based URL filtering that propagates blocks to aliases, using only DataFrame operations.

URLs connected by redirects or canonical links refer to the same content. Each connected component
of those edges forms an equivalence class. A block on any member propagates to the members with no
matching rule, unless the class contains an explicitly allowed URL.
"""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.components import connected_components
from lapsewatch.llm.frames import (
    carried,
    index_array,
    prepare_join_side,
    evaluate_once,
    restore_columns,
    checkpoint_frame,
)
from lapsewatch.llm.urls import normalize_url, resolve_url, url_host, url_path
from lapsewatch.sources.tables import create_local_dataframe

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts so that any tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_REFRESH_TARGET_PATTERN = r"""(?is)\A[\s\d.]*+[;,]\s*+(?:url\s*+=\s*+)?["']?([^"']*)"""


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths by prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def extract_declared_aliases(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract (``url``, ``alias``) edges from canonical links and meta refresh redirects.

    Relative targets are resolved. Pages with no URL or no HTML produce no edges.
    """
    tags = F.array_remove(F.regexp_extract_all(html_column, F.lit(_TAG_PATTERN), 1), "")
    page_tags = pages.select(
        F.col(url_column).alias("url"), F.explode(tags).alias("tag")
    )
    is_canonical = _extract_attribute("rel").rlike(r"(?i)(?<!\S)canonical(?!\S)")
    is_refresh = F.lower(_extract_attribute("http-equiv")) == "refresh"
    target = F.when(is_canonical, _extract_attribute("href")).when(
        is_refresh,
        F.regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
    )
    unescaped = F.trim(F.replace(target, F.lit("&amp;"), F.lit("&")))
    targets = page_tags.withColumn("target", evaluate_once(unescaped)).where(
        F.col("target") != ""
    )
    alias = resolve_url(F.col("url"), F.col("target"))
    return targets.where(F.isnotnull("url")).select(
        "url", evaluate_once(alias).alias("alias")
    )


def infer_aliases(urls: DataFrame, url_column: str = "url") -> DataFrame:
    """Link each ``url`` to its normalized form, to cover redirects that crawls rarely record."""
    url = F.col(url_column)
    return urls.select(
        url.alias("url"), evaluate_once(normalize_url(url)).alias("alias")
    )


def build_alias_edges(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Union the declared alias edges with those inferred for the pages and their targets."""
    declared = checkpoint_frame(
        extract_declared_aliases(pages, url_column, html_column)
    )
    all_urls = pages.select(F.col(url_column).alias("url")).union(
        declared.select("alias")
    )
    return declared.union(infer_aliases(all_urls))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame | Iterable[Rule],
    aliases: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Assign an allow or block verdict to each page's URL.

    ``rules`` may be a DataFrame with the fields of :class:`Rule`. When several rules match a URL,
    the longest combined host and path takes precedence, and ties resolve to allow. ``aliases`` has
    two URL columns, whose values need not appear in ``pages``.

    A URL that matches a rule gets that rule's verdict. An unmatched URL is blocked if its
    equivalence class contains a blocked URL and no explicitly allowed one; otherwise it is allowed.

    Adds or overwrites these columns: ``host``, ``path``, ``rule`` (the matched rule's host and
    path, or null), ``verdict``, and ``blocked_alias`` (for propagated blocks, the class's first
    blocked URL in sort order). A null URL has an empty host and path and is allowed. Duplicate rows
    get the same verdict. Rules with no host or an unknown verdict are ignored.
    """
    if not isinstance(rules, DataFrame):
        rules = create_local_dataframe(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    classes = connected_components(aliases).toDF("url", "class")
    keyed = pages.select(carried(pages), F.col(url_column).alias("url"))
    matches = checkpoint_frame(
        _match_best_rules(keyed.select("url").union(classes.select("url")), rules)
    )

    is_allowed = F.col("verdict") == ALLOW
    class_verdicts = (
        matches.join(classes, "url")
        .groupBy("class")
        .agg(
            F.bool_or(is_allowed).alias("allowed"), F.min("url").alias("blocked_alias")
        )
    )
    blocked = classes.join(
        checkpoint_frame(class_verdicts.where(~F.col("allowed"))), "class"
    )
    joined = keyed.join(
        checkpoint_frame(matches.join(blocked, "url", "full")), "url", "left"
    )
    propagated_from = F.when(F.isnull("rule"), F.col("blocked_alias"))
    return restore_columns(
        joined,
        host=url_host(F.col("url")),
        path=url_path(F.col("url")),
        rule=F.col("rule"),
        verdict=F.coalesce(
            "verdict", F.when(propagated_from.isNull(), ALLOW).otherwise(BLOCK)
        ),
        blocked_alias=propagated_from,
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` per distinct matched ``url``."""
    valid_rules = prepare_join_side(
        rules.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")).select(
            "verdict",
            url_host(F.concat(F.lit("://"), "host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("start"),
        )
    )
    max_depth = valid_rules.agg(F.max(_label_count("domain"))).first()[0] or 0
    url = F.col("url")
    parsed = urls.select(
        url, evaluate_once(url_host(url)).alias("host"), url_path(url).alias("path")
    )
    depths = index_array(F.least(_label_count("host"), F.lit(max_depth)))
    domain = F.call_function(
        "substring_index", F.col("host"), F.lit("."), -F.col("depth") - 1
    )
    domains = parsed.withColumn("depth", F.explode(depths)).withColumn("domain", domain)
    matches = domains.join(valid_rules, "domain").where(
        F.col("path").startswith(F.col("start"))
    )
    rule = F.concat("domain", "start")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("url").agg(F.max(priority).alias("best"))
    return best_matches.select("url", "best.rule", "best.verdict")


def _label_count(host_column: str) -> Column:
    return F.regexp_count(host_column, F.lit(r"\.")) + 1


def _extract_attribute(name: str) -> Column:
    """Extract a quoted or unquoted attribute value from ``tag``, or an empty string if absent."""
    value = F.regexp_extract(
        "tag", rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", 1
    )
    return F.regexp_replace(value, r"""\A["']|["']\z""", "")
