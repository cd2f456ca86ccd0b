import itertools
import re

import pytest

from hashmark.llm import url_filter
from hashmark.llm.queries import URL_RULES
from hashmark.llm.url_filter import classify_urls, create_rule_table
from hashmark.toolkit.joins import BROADCAST_SETTING
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, to_sorted_rows

PAGES_SCHEMA = "page_id long, url string"


def test_classifies_example_urls(spark):
    long_host = "a." * 50_000 + "org"
    long_path = "/fr/" + "b/" * 50_000
    cases = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.example.com/de/a\nb://net/": (
            "É.example.com",
            "/de/a\nb://net/",
            "example.com/de/",
            "block",
        ),
        f"://{long_host}{long_path}": (long_host, long_path, "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, enumerate(cases))
    ).selectExpr("*", "1 AS host", "2 AS verdict")
    assert [
        row[1:]
        for row in to_sorted_rows(
            classify_urls(pages, create_rule_table(spark, URL_RULES))
        )
    ] == list(cases.values())


@pytest.mark.parametrize(
    "max_broadcast", ["1000000", "0"], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_with_hash_prefix_collisions(
    spark, monkeypatch, set_conf, max_broadcast
):
    monkeypatch.setattr(url_filter, "HASH_PREFIX_BYTES", 1)
    set_conf(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: max_broadcast}
    )
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in itertools.product(["a", "ba"], repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(parts)
            for size in range(4)
            for parts in itertools.product("x/é", repeat=size)
        ),
    ]
    urls = list(itertools.product(hosts, paths))
    rules = [(("allow", "block")[n % 2], *url) for n, url in enumerate(urls[5::7])] + [
        ("block", *urls[5])
    ]

    def classify_brute_force(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return host, path, rule, verdict

    pages = make_df(
        spark, PAGES_SCHEMA, enumerate(f"http://{host}{path}" for host, path in urls)
    )
    result = to_sorted_rows(
        classify_urls(pages, create_rule_table(spark, rules), default="block")
    )
    assert [row[1:] for row in result] == [classify_brute_force(*url) for url in urls]


def test_handles_duplicate_rows_null_ids_and_incomplete_rules(spark):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(None, "x://a.b"), (1, "x://b/c"), (1, "x://b/c"), (1, "x://c/"), (2, None)],
    )
    rules = [
        ("block", "B", None),
        ("block", None, "/"),
        (None, "c", "/"),
        ("block", "", ""),
    ]
    classified = classify_urls(
        pages, make_df(spark, "verdict string, host string, path string", rules)
    )
    assert to_sorted_rows(classified, "page_id", "rule") == [
        (None, "b"),
        (1, None),
        (1, "b"),
        (1, "b"),
        (2, None),
    ]
    assert (
        to_sorted_rows(classify_urls(pages, create_rule_table(spark, [])), "verdict")
        == [("allow",)] * 5
    )


def test_plan_uses_equi_join_without_python_udfs_and_prunes_html_column(
    spark, small_dir, capsys
):
    classify_urls(
        spark.read.parquet(f"{small_dir}/pages.parquet"),
        create_rule_table(spark, URL_RULES),
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(
        "Python|Arrow|Cartesian|NestedLoop|ExistingRDD|html", plan
    )
