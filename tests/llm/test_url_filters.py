import random
import re

import duckdb
import pyarrow as pa

from tests.llm.corpora import ascii_lower, create_df
from tests.support.compare import sort_rows, collect_sorted
from topicmill.llm.queries import URL_RULES, URL_VERDICTS_SQL, url_verdicts
from topicmill.llm.url_filters import apply_url_rules, create_rule_table


def create_pages_df(spark, rows):
    df = create_df(spark, rows, {"page_id": pa.int64(), "url": pa.string()})
    return df.selectExpr("*", "1 AS host", "2 AS key", "3 AS row_id", "4 AS verdict")


def expected_verdict(url: str | None, rules) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_applies_longest_rule_matching_whole_domain_labels(spark):
    long_path = "/en/" + "x" * 200_000
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://É.internet/": ("É.internet", "/", None, "allow"),
        "x://example.com/de/://org": (
            "example.com",
            "/de/://org",
            "example.com/de/",
            "block",
        ),
        f"://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in expected for page_id in (None, 1, 1)]
    rules = create_rule_table(
        spark, [*URL_RULES, (None, "/", "block"), ("com", "/", None)]
    )
    verdicts = apply_url_rules(create_pages_df(spark, pages), rules)
    assert collect_sorted(verdicts) == sort_rows(
        (page_id, *expected[url]) for page_id, url in pages
    )


def test_deeply_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "😀"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(["/", *rng.choices("/ab\uffff😀", k=4)][: rng.randint(0, 5)])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [f"http://{random_host()}{random_path()}" for _ in range(1000)] + [
        "http://a.b/a"
    ] * 500
    verdicts = apply_url_rules(
        create_pages_df(spark, list(enumerate(urls))), create_rule_table(spark, rules)
    )
    assert collect_sorted(verdicts) == [
        (page_id, *expected_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]


def test_handles_empty_rules_or_pages(spark):
    verdicts = apply_url_rules(
        create_pages_df(spark, [(1, "http://a/")]),
        create_rule_table(spark, []),
        default="block",
    )
    assert collect_sorted(verdicts) == [(1, "a", "/", None, "block")]
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )


def test_url_verdicts_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        expected = sort_rows(conn.sql(URL_VERDICTS_SQL).fetchall())
    assert collect_sorted(url_verdicts(spark, data_dir)) == expected
