"""Tests for URL rules, alias link extraction and block propagation. All URLs are synthetic."""

from urllib.parse import urljoin

import duckdb

from tests.llm.support import collect_by_id, executed_plan, load_sql, create_df
from tickwright.llm.queries import url_verdicts
from tickwright.llm.url_filter import extract_alias_links, filter_urls

PAGES_SCHEMA = "page_id long, url string, html string"
RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/ok/"),
    ("allow", "Good.test", None),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", None, "/"),
    (None, "a.test", "/"),
]


def run_url_filter(spark, urls, links=(), rules=RULES):
    pages = create_df(
        spark, PAGES_SCHEMA, [(i, url, None) for i, url in enumerate(urls)]
    )
    return filter_urls(
        pages.selectExpr(
            "*", "'extra' AS host", "'extra' AS verdict", "'extra' AS node"
        ),
        create_df(spark, "verdict string, host string, path string", rules),
        create_df(spark, "url string, target string", links),
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.B.BAD.test/x?y=/ok/": ("a.b.bad.test", "/x", "bad.test/", "block"),
        "x://bad.test/ok/#://z": ("bad.test", "/ok/", "bad.test/ok/", "allow"),
        "http://notbad.test/É\n": ("notbad.test", "/É\n", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "http://good.test?q": ("good.test", "", "good.test", "allow"),
        "http://a.test/"
        + "x" * 100_000: ("a.test", "/" + "x" * 100_000, None, "allow"),
        "bad.test/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = [*cases, *cases]
    rows_by_id = collect_by_id(run_url_filter(spark, urls), "page_id")
    assert [rows_by_id[i][2:6] for i in range(len(urls))] == [
        cases[url] for url in urls
    ]


def test_blocks_propagate_to_aliases_without_overriding_rules(spark):
    hops = [f"http://hop{i}.test/" for i in range(12)]
    links = [
        *zip(hops, hops[1:]),
        (hops[-1], "https://bad.test/unfetched"),
        (hops[5], hops[0]),
    ]
    links += [("http://good.test/a", hops[3]), ("http://x.test/", "http://y.test/")]
    links += [
        (None, hops[0]),
        ("http://x.test/", None),
        ("http://x.test/", "mailto:nobody"),
    ]
    url_variant = "HTTPS://www.hop2.test:443/?utm_source=feed#top"
    urls = [
        hops[0],
        url_variant,
        "http://good.test/a",
        "http://x.test/",
        "http://hop2.test/?page=2",
    ]
    result = run_url_filter(spark, urls, links)
    rows_by_id = collect_by_id(result, "page_id")
    assert [rows_by_id[i].verdict for i in range(5)] == [
        "block",
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert [rows_by_id[i].blocked_by for i in range(3)] == [
        "bad.test/",
        "bad.test/",
        None,
    ]
    assert {rows_by_id[i].alias_group for i in range(3)} == {"bad.test/unfetched"}
    assert not any(
        name in executed_plan(result) for name in ("Python", "Arrow", "Cartesian")
    )


def test_alias_links_resolve_against_page_url(spark):
    base_url = "https://a.test/x/y/z.html?q=1"
    targets = [
        "//b.test/p",
        "/p?a=1&b=2",
        "p",
        "../p",
        "./../../../p/",
        "..",
        "?r",
        "http://c.test",
    ]
    tags = [
        f"<LINK href='{target.replace('&', '&amp;')}' rel=canonical>"
        for target in targets
    ]
    tags.append('<meta http-equiv="Refresh" content="0; URL=\'/moved\'">')
    tags += [
        None,
        '<!-- <link rel="canonical" href="/no"> --><link rel="icon" href="/no">',
    ]
    links = extract_alias_links(
        create_df(spark, PAGES_SCHEMA, [(0, base_url, tag) for tag in tags])
    ).collect()
    assert sorted(links) == sorted(
        (base_url, urljoin(base_url, target)) for target in [*targets, "/moved"]
    )


def test_empty_tables(spark):
    assert run_url_filter(spark, []).collect() == []
    assert (
        run_url_filter(spark, ["http://bad.test/"], rules=[]).first().verdict == "allow"
    )


def test_sample_verdicts_match_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/pages.parquet").create_view("pages")
    expected = connection.sql(load_sql("url_rule_verdicts")).fetchall()
    assert sorted(row[:5] for row in url_verdicts(spark, sample).collect()) == sorted(
        expected
    )
