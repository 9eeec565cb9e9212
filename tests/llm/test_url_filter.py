from random import Random

from pyspark.sql import functions as F

from namewatch.llm import queries, queries_sql, url_filter
from namewatch.llm.url_filter import apply_url_rules
from tests.llm.corpus import run_corpus_sql, with_clashing_columns
from tests.support.builders import executed_plan, make_df, rows
from tests.support.comparison import assert_same_table

PAGES = "page_id bigint, url string"
RULES = "verdict string, host string, path string"


def test_url_verdicts_match_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    assert_same_table(
        result_df.toArrow(), run_corpus_sql(queries_sql.URL_VERDICTS, sample_dir)
    )
    assert "Python" not in executed_plan(result_df)


def test_handles_edge_case_urls(spark):
    deep_host = "a." * 50_000 + "example.com"
    deep_path = "/de" * 50_000
    # All URLs are synthetic.
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/x", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?u=http://a.net/", "example.net", "", None, "allow"),
        (
            "http://É.example.com.test/de/\nx",
            "É.example.com.test",
            "/de/\nx",
            None,
            "allow",
        ),
        (
            f"x://{deep_host}{deep_path}",
            deep_host,
            deep_path,
            "example.com/de/",
            "block",
        ),
    ]
    cases_with_ids = [
        (None, *cases[2]),
        (None, *cases[2]),
        *((page_id, *case) for page_id, case in enumerate(cases)),
    ]
    pages_df = with_clashing_columns(make_df(spark, PAGES, cases_with_ids)).withColumn(
        "Host", F.lit("replaced")
    )
    result_df = apply_url_rules(
        pages_df,
        make_df(
            spark,
            RULES,
            [*queries.URL_RULES, ("block", None, "/"), (None, "test", "/")],
        ),
    )
    assert (
        rows(result_df, "page_id", "url", "host", "path", "rule", "verdict")
        == cases_with_ids
    )
    assert result_df.columns[:-4] == pages_df.columns[:-1]


def test_many_rules_with_prefix_collisions_match_brute_force(
    spark, either_size, monkeypatch
):
    monkeypatch.setattr(url_filter, "_PREFIX_HEX_DIGITS", 1)
    rng = Random(1)

    def random_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("pq/", k=4))
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, 4))),
            path[: rng.randrange(6)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(120)
    ]
    rules += [("allow", "c.c.c.c", ""), ("block", "c.c.c.c", "")]
    url_parts = [random_host_and_path() for _ in range(400)] + [("c.c.c.c", "")]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (len(h + p), len(h), v)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((page_id, max(matches)[2] if matches else "block"))
    pages_df = make_df(
        spark,
        PAGES,
        (
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ),
    )
    assert (
        rows(
            apply_url_rules(pages_df, make_df(spark, RULES, rules), default="block"),
            "page_id",
            "verdict",
        )
        == expected
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_df(spark, PAGES, []), make_df(spark, RULES, queries.URL_RULES)
        ).count()
        == 0
    )
    unmatched_df = apply_url_rules(
        make_df(spark, PAGES, [(1, "http://a.net/")]), make_df(spark, RULES, [])
    )
    assert rows(unmatched_df, "rule", "verdict") == [(None, "allow")]
