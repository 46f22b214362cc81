"""Check URL rules against a brute-force search and trust propagation against a linear solver, using synthetic sites."""

import numpy as np
import pytest

from tallyhouse.llm import link_graph, page_verdicts
from tallyhouse.llm.jobs import URL_RULES
from tallyhouse.llm.link_graph import (
    extract_linked_hosts,
    propagate_trust,
    stored_graph,
)
from tallyhouse.llm.sql import PAGES_WITH_RULES
from tallyhouse.llm.url_filter import classify_urls
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, plan_of, to_sorted_tuples


def run_url_filter(spark, pages, rules):
    pages_df = spark.createDataFrame(
        enumerate(pages), "n int, page struct<url string, html string>"
    )
    pages_df = with_conflicting_columns(pages_df)
    rules = spark.createDataFrame(
        rules, "host string, path string, verdict string"
    ).coalesce(1)
    rows = (
        classify_urls(pages_df.select("*", "page.*").coalesce(2), rules)
        .orderBy("n")
        .collect()
    )
    assert_conflicting_columns_preserved(rows)
    return rows


def build_links_html(*hosts):
    return "".join(f'<a href="https://{host}/page">more</a>' for host in hosts)


def test_scores_satisfy_pagerank_equations(spark, monkeypatch):
    monkeypatch.setattr(link_graph, "HOSTS_PER_LIST", 4)
    rng = np.random.default_rng(0)
    num_hosts = 40
    damping = 0.3
    links = rng.random((num_hosts, num_hosts)) < 0.06
    links[:, 0], links[1] = True, False
    edges = [
        (str(source), str(target)) for source, target in np.argwhere(links)
    ] * 2 + [(None, "1"), ("2", None)]
    seeds = np.zeros((num_hosts, 2))
    seeds[[2, 3, 0, 5], [0, 0, 1, 1]] = 1, 0.5, 1, 0.25
    scores_df = propagate_trust(
        spark.createDataFrame(edges, "source string, target string").coalesce(2),
        spark.createDataFrame(
            zip(map(str, range(num_hosts)), *seeds.T.tolist()),
            ["host", "trust", "distrust"],
        ),
        damping,
    )
    scores = np.zeros_like(seeds)
    for host, *host_scores in scores_df.collect():
        scores[int(host)] = host_scores
    np.fill_diagonal(links, False)
    for score_index, adjacency in enumerate((links, links.T)):
        transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True).clip(1)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, seeds[:, score_index]
        )
        assert scores[:, score_index] == pytest.approx(expected, abs=1e-4)


def test_propagation_uses_bucketed_scan_and_hub_is_split_across_buckets(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(link_graph, "HOSTS_PER_LIST", 100)
    edges = spark.range(10_000).selectExpr("string(id) AS source", "'hub' AS target")
    with stored_graph(edges) as graph:
        propagated_df = graph.pass_on(
            materialize(spark.sql("SELECT 'hub' host, 'distrust' kind, 2D mass")), 0.5
        )
        # Spark only uses a bucketed scan when it avoids a shuffle.
        assert "Bucketed: true" in plan_of(propagated_df)
        assert to_sorted_tuples(propagated_df.groupBy("mass").count()) == [
            (1 / 10_000, 10_000)
        ]
        hub_lists = graph.lists.filter("host = 'hub'").selectExpr(
            "size(receivers) size", "_metadata.file_name file"
        )
        max_list_size, file_count = hub_lists.selectExpr(
            "max(size)", "count(DISTINCT file)"
        ).first()
        assert (max_list_size < 150, file_count) == (True, 8)
    assert spark.catalog.listTables(pattern="scratch_*") == []


def test_hosts_without_matching_rule_are_classified_by_link_graph(spark, as_if_large):
    sites = {
        "library.good": (build_links_html("blog.test", "reporter.test"), "allow"),
        "blog.test": ("", "allow"),
        "reporter.test": (build_links_html("casino.bad"), "allow"),
        "farm.test": (build_links_html("casino.bad", "library.good") * 20_000, "block"),
        "feeder.test": (build_links_html("FARM.test"), "block"),
        "shop.farm.test": (None, "block"),
        "forum.test": ('<a rel="ugc" href="//casino.bad">win</a>', "allow"),
        "victim.test": ("", "allow"),
        "spam.bad": (build_links_html("victim.test"), "block"),
    }
    pages = [(f"http://{host}/", html) for host, (html, _) in sites.items()]
    rows = run_url_filter(
        spark,
        [*pages, *[pages[4]] * 50],
        [("good", "/", "allow"), ("bad", "/", "block")],
    )
    assert [row.verdict for row in rows] == [
        verdict for _, verdict in sites.values()
    ] + ["block"] * 50
    # farm.test links to casino.bad directly, and transitively through library.good and reporter.test.
    assert (rows[2].trust, rows[2].distrust, rows[3].distrust) == pytest.approx(
        (0.425, 0.425, 0.425 * (1 + 0.85**2))
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("ORG", "/", "allow"),
        ("a.org", "/x", "block"),
        ("org", "/xyz", "allow"),
        ("org", "/xyz/", "allow"),
    ]
    rules += [
        ("both.org", "", "allow"),
        ("both.org", "", "block"),
        ("org", "/", "allow"),
    ]
    cases = {
        "HTTPS://WWW.A.Org/x?next=http://b.org/#top": (
            "www.a.org",
            "/x",
            "a.org/x",
            "block",
        ),
        "http://a.org/X": ("a.org", "/X", "org/", "allow"),
        "http://a.org/xyz": ("a.org", "/xyz", "a.org/x", "block"),
        "http://a.org/xyz/1": ("a.org", "/xyz/1", "org/xyz/", "allow"),
        "http://sofa.org/x": ("sofa.org", "/x", "org/", "allow"),
        "http://both.org#/": ("both.org", "", "both.org", "block"),
        "http://É.org?/": ("É.org", "", None, "allow"),
        "http://cyborg/": ("cyborg", "/", None, "allow"),
        "file:///x": ("", "/x", None, "allow"),
        "a.org/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(url, None) for url in cases], rules)
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


def test_empty_rules_allow_all_urls_and_invalid_rules_raise(spark):
    assert [
        row.verdict
        for row in run_url_filter(
            spark, [("http://a.test/", build_links_html("b.test"))], []
        )
    ] == ["allow"]
    with pytest.raises(ValueError, match="2 rules lack"):
        run_url_filter(spark, [], [("test", None, "allow"), ("test", "/", "maybe")])


def test_extracts_only_visible_absolute_links(spark):
    html = """<A class=x HREF=//one.test>1</A> <a href='HTTP://Two.test:81?q'> <a href="/local//path">
        <a data-href="//no"> <a href="mailto:x"> <article href="//no">
        <!-- <a href="//no"> --> <script>"<a href='//no'>"</script> <!-- <a href=//no>"""
    page_df = spark.createDataFrame([(html,)], "html string")
    assert page_df.select(extract_linked_hosts()).first()[0] == [
        "one.test",
        "two.test:81",
    ]


def test_page_verdicts_match_url_rules(spark, rough_dir):
    verdicts = page_verdicts(spark, rough_dir)
    assert_matches_sql(
        verdicts.select(verdicts.columns[:4]), PAGES_WITH_RULES, rough_dir
    )
    assert set(
        to_sorted_tuples(verdicts.filter("rule IS NOT NULL"), "rule", "verdict")
    ) <= set(URL_RULES.items())
    assert set(to_sorted_tuples(verdicts, "verdict")) == {("allow",), ("block",)}
