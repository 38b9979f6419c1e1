"""Test that token-indexed URL filtering matches a brute-force evaluation of every rule."""

import re
from itertools import product

from lockstep.llm import queries
from lockstep.llm.url_filters import (
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from lockstep.operators.frames import create_small_dataframe
from tests.llm.corpus import lower_ascii, read_table_rows
from tests.support import plan

PAGE_SCHEMA = "page_id long, url string, host string, target string, row string"


def make_rules_df(spark, sites=(), patterns=()):
    sites = [dict(zip(("host", "path", "verdict"), rule)) for rule in sites]
    patterns = [dict(zip(("pattern", "verdict"), rule)) for rule in patterns]
    return compile_site_rules(
        create_small_dataframe(spark, sites, "host string, path string, verdict string")
    ).union(
        compile_pattern_rules(
            create_small_dataframe(spark, patterns, "pattern string, verdict string")
        )
    )


def make_pages_df(spark, urls):
    rows = [
        {"page_id": page_id, "url": url, "host": "mine", "target": "mine"}
        for page_id, url in enumerate(urls)
    ]
    return create_small_dataframe(spark, rows, PAGE_SCHEMA)


def by_site_rules(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (site + prefix, verdict)
        for site, prefix, verdict in queries.SITE_RULES
        if f".{host}".endswith(f".{site}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_site_rules_handle_edge_case_urls(spark, scratch, monkeypatch):
    monkeypatch.setattr("lockstep.llm.rows.MAX_BROADCAST_BYTES", 0)
    hosts = [
        "net",
        "planet",
        "A.Example.NET",
        "myexample.net",
        "example.net:80",
        "É.org",
        "",
        "a\n.net",
    ]
    paths = [
        "",
        "/",
        "/en/x",
        "/EN/",
        "/en",
        "/fr/?a=/de/",
        "?/en/",
        "#/en/",
        "/x.net/en/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.net/en/",
        urls[1],
        f"a://example.com/de/{'x/' * 50_000}://b",
    ]
    rules_df = make_rules_df(
        spark, [*queries.SITE_RULES, (None, "/", "block"), ("", "", "block")]
    )
    rows = sorted(
        classify_urls(make_pages_df(spark, urls), rules_df, scratch).collect()
    )
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == list(
        map(by_site_rules, urls)
    )
    assert all(row.target == "mine" for row in rows)


def test_pattern_rules_handle_wildcards_and_ties(spark, scratch):
    block_patterns = ["^bets^", "||ads.", "track", "/a*z.gif", "/(1)/", "/tie/", None]
    patterns = [
        *((pattern, "block") for pattern in block_patterns),
        ("^tie^", "allow"),
        ("/bets/help", "allow"),
    ]
    expected = {
        "free-BETS.com": "^bets^",
        "alphabets.com/": None,
        "x.com/bets/help": "/bets/help",
        "www.ads.com/": "||ads.",
        "x.com/ads.html": None,
        "x.com/soundtracks": "track",
        "x.com/abcz.gif": "/a*z.gif",
        "x.com/(1)/": "/(1)/",
        "x.com/1/": None,
        "x.com/tie/": "/tie/",
        "good.org/bets": None,
    }
    rules_df = make_rules_df(spark, [("good.org", "", "allow")], patterns)
    rows = sorted(
        classify_urls(
            make_pages_df(spark, [f"http://{url}" for url in expected]),
            rules_df,
            scratch,
        ).collect()
    )
    assert [row.pattern for row in rows] == list(expected.values())
    assert all(
        (row.verdict == "block") == (row.pattern in block_patterns[:-1]) for row in rows
    )


def test_indexes_rule_by_rarest_complete_token(spark, scratch):
    token_rows = [{"token": token} for token in ["example"] * 3 + ["com"] * 2 + ["de"]]
    rules_df = make_rules_df(
        spark, [("example.com", "/de/unfinished", "block")], [("ad*vert", "block")]
    )
    index_df = index_rules(
        rules_df, create_small_dataframe(spark, token_rows, "token string"), scratch
    )
    assert sorted(row.token for row in index_df.collect()) == ["", "de"]


def test_handles_empty_pages_or_rules(spark, scratch):
    assert not classify_urls(
        make_pages_df(spark, []), make_rules_df(spark, queries.SITE_RULES), scratch
    ).collect()
    unmatched_df = classify_urls(
        make_pages_df(spark, ["http://a.net/"]),
        make_rules_df(spark),
        scratch,
        default="block",
    )
    assert unmatched_df.first().verdict == "block"


def test_query_matches_reference_without_python_udfs(spark, sample_dir, scratch):
    verdicts_df = queries.url_verdicts(spark, sample_dir, scratch)
    assert not re.search("Python|Pandas|Arrow", plan(verdicts_df))
    expected = [
        (page["page_id"], *by_site_rules(page["url"])[:3])
        for page in read_table_rows(sample_dir, "pages")
    ]
    assert sorted(row[:4] for row in verdicts_df.collect()) == sorted(expected)
