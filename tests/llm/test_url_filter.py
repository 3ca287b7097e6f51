import random
from urllib.parse import urljoin

from pyspark.sql import functions as F

from lapsewatch.llm import queries, statements, urls
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.url_filter import (
    Rule,
    build_alias_edges,
    extract_declared_aliases,
    filter_urls,
)
from lapsewatch.sources.tables import create_local_dataframe
from tests.llm.support import ordered, run_sql, uses_python_workers
from tests.support import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_SCHEMA = "url string, alias string"


def make_canonical_link_html(target):
    return f'<html><head><link href="{target}" rel="canonical"></head>'


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = list(range(300))
    spokes = list(range(1000, 3000))
    edges = [*zip(chain, chain[1:]), *[(spoke, 2000) for spoke in spokes]]
    edges += [(-1, -2), (-2, -1), (-3, -3), (-4, None), (None, None)]
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        create_local_dataframe(spark, edges, "x long, y long")
    )
    groups = (
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(members for _, members in groups) == [[-2, -1], chain, spokes]
    assert all(component in members for component, members in groups)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.ORG/es/x?q": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/?u=http://a.org/": ("com", "/de/", "com/de/", "block"),
        "http://Ä.com:81/de/": ("Ä.com:81", "/de/", None, "allow"),
        f"http://{'a.' * 50_000}com/fr/": (
            f"{'a.' * 50_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_local_dataframe(
        spark, [(0, url, None) for url in cases] * 2, PAGE_SCHEMA
    )
    pages_df = pages_df.withColumn("rule", F.lit(1))
    verdicts_df = filter_urls(pages_df, queries.URL_RULES, build_alias_edges(pages_df))
    assert not uses_python_workers(verdicts_df)
    actual = verdicts_df.select("url", "host", "path", "rule", "verdict").collect()
    assert ordered(actual) == ordered(
        [(url, *expected) for url, expected in cases.items()] * 2
    )


def test_block_propagates_to_aliases_unless_component_is_explicitly_allowed(spark):
    rules = [
        Rule("block", "bad.test"),
        Rule("allow", "good.test"),
        Rule("block", "good.test"),
    ]
    pages = [
        (1, "https://bad.test/a", None),
        (
            2,
            "https://mirror.test/a",
            make_canonical_link_html("http://www.bad.test/a/"),
        ),
        (
            3,
            "https://hop.test/a",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=//mirror.test/a'>",
        ),
        (4, "http://hop.test/a?utm_source=x#end", ""),
        (5, "https://short.test/5", None),
        (
            6,
            "https://copy.test/b",
            make_canonical_link_html("https://bad.test/never-crawled"),
        ),
        (7, "https://good.test/c", make_canonical_link_html("https://bad.test/c")),
        (8, "https://bad.test/c", None),
        (9, "https://other.test/c", make_canonical_link_html("https://bad.test/c")),
        (10, "https://other.test/d", '<a href="https://bad.test/a">a mere link</a>'),
    ]
    pages_df = create_local_dataframe(spark, pages, PAGE_SCHEMA)
    hops = ["https://short.test/5", "https://tracker.test/5", "https://hop.test/a"]
    redirects_df = create_local_dataframe(
        spark, zip(hops, hops[1:] + hops[:1]), EDGE_SCHEMA
    )
    results = filter_urls(
        pages_df, rules, build_alias_edges(pages_df).union(redirects_df)
    ).collect()
    assert {row.page_id for row in results if row.verdict == "allow"} == {7, 9, 10}
    assert {row.page_id for row in results if row.blocked_alias} == {2, 3, 4, 5, 6}


def test_alias_extraction_ignores_tags_in_comments_and_scripts(spark):
    html = (
        f"<!-- {make_canonical_link_html('/old')} --><script>'{make_canonical_link_html('/code')}'</script>"
        f'<link rel="stylesheet" href="/css"><meta http-equiv="refresh" content="30">'
        f"{make_canonical_link_html('../b?x=1&amp;y=2')}{'<!--<link ' * 50_000}"
    )
    pages_df = create_local_dataframe(
        spark, [(1, "http://a.test/p/q/r", html), (2, None, html)], PAGE_SCHEMA
    )
    expected = [("http://a.test/p/q/r", "http://a.test/p/b?x=1&y=2")]
    assert ordered(extract_declared_aliases(pages_df).collect()) == expected


def test_resolve_url_matches_urljoin(spark):
    base_url = "http://a/b/c/d;p?q"
    links = "g ./g g/ /g //g ?y g?y #s g?y/../x . .. ../g ../.. ../../../g /./g g.. x:y".split()
    links_df = create_local_dataframe(spark, [(link,) for link in links], "link string")
    resolved = links_df.select(
        "link", urls.resolve_url(F.lit(base_url), F.col("link"))
    ).collect()
    assert dict(resolved) == {link: urljoin(base_url, link) for link in links}


def test_url_filter_handles_empty_pages_and_rules(spark):
    pages_df = create_local_dataframe(spark, [], PAGE_SCHEMA)
    assert filter_urls(pages_df, [], build_alias_edges(pages_df)).count() == 0


def test_sample_page_rules_match_reference_sql(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    verdicts_df = queries.url_verdicts(spark, sample_dir).withColumn(
        "verdict", rule_verdict
    )
    expected = run_sql(statements.URL_RULE_MATCHES_SQL, pages=pages_df)
    assert_same_rows(verdicts_df.drop("blocked_alias"), expected)
