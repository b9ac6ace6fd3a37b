import random

from shrinkfit.llm.url_filter import apply_url_rules
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import corpora


def classify_test_urls(spark, urls, rules, **settings):
    pages_df = corpora.with_clashing_columns(
        create_small_df(spark, enumerate(urls), "page_id int, url string"), "host"
    )
    return apply_url_rules(
        pages_df,
        create_small_df(spark, rules, "host string, path string, verdict string"),
        **settings,
    )


def test_parses_and_classifies_example_urls(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("example.org", None, "allow"),
        ("example.org", "", "block"),
        (None, "/", "block"),
        ("com", "/", None),
    ]
    cases = [
        (
            "https://WWW.Example.net/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=http://a.net/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://É.example.org#/", "É.example.org", "", "example.org", "block"),
        (
            "http://a.com/\n" + "x" * 100_000,
            "a.com",
            "/\n" + "x" * 100_000,
            None,
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = classify_test_urls(spark, [url for url, *_ in cases], rules)
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result.select("page_id", "url", "host", "path", "rule", "verdict")
        )
    ] == cases
    corpora.assert_columns_preserved(result, "host")


def test_nested_rules_over_many_partitions_match_brute_force(spark):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def generate_host_and_path():
        labels = rng.choices(["a", "ab", "b", "a-"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(
            rng.choices("ab/\U0010ffff", k=rng.randint(0, 4))
        )

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(150)
    }
    urls = [generate_host_and_path() for _ in range(600)] + [
        ("a.b", f"/a/{i}") for i in range(300)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                page_id,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )

    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    result = classify_test_urls(
        session,
        [f"http://{host}{path}" for host, path in urls],
        rule_rows,
        default="block",
    )
    assert (
        collect_sorted_tuples(result.select("page_id", "rule", "verdict")) == expected
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert collect_sorted_tuples(
        classify_test_urls(spark, ["http://a.net/"], []).select("rule", "verdict")
    ) == [(None, "allow")]
    assert classify_test_urls(spark, [], [("net", "/", "block")]).collect() == []
