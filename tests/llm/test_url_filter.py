import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starloom.llm.cascade import Cascade, key_digest
from starloom.llm.crosscheck import URL_VERDICTS
from starloom.llm.queries import read_table, url_verdicts
from starloom.llm.url_filter import apply_url_rules
from tests.llm.support import query_duckdb_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com",
    "http://com/",
    "http://example.com?q=/en/",
    "http://example.com/en",
    "HTTP://Blog.EXAMPLE.com/en/x#/y",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://a.www.example.com/en/?u=http://b.net/es/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://É..net/es/é\nx",
    "x?y=://.net/fr/",
    "http://" + "a." * 20_000 + "net/fr/" + "p" * 100_000,
]
EDGE_CASE_PAGES = [*enumerate(EDGE_CASE_URLS), (None, "a://com/"), (5, "http://com/")]


def make_rules_df(spark, rows):
    return make_df(spark, "verdict string, host string, path string", rows)


def make_pages_df(spark, rows):
    return make_df(spark, "page_id bigint, url string", rows)


def test_cascade_membership_is_exact_for_all_keys_in_universe(spark):
    universe_df = spark.range(60_000).select(
        col("id").cast("string").alias("key"), (col("id") % 9 == 0).alias("in")
    )
    members_df = (
        universe_df.filter("`in`")
        .select("key")
        .union(make_df(spark, "key string", [("never asked",), ("0",)]))
    )
    cascade = Cascade.build(members_df, universe_df, 60_000, 1 << 20)
    table = universe_df.select("in", *key_digest(col("key"))).toArrow()
    digests = np.stack([table[1].to_numpy(), table[2].to_numpy()], axis=1).view(
        np.uint64
    )
    assert np.array_equal(cascade.lists(digests), table["in"].to_numpy())
    assert (
        len(cascade.levels) >= 3
        and sum(level.words.nbytes for level in cascade.levels) < 2 * 60_000 / 9
    )


def test_sample_matches_reference_sql_without_join_or_shuffle(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    assert collect_sorted_rows(result_df) == query_duckdb_rows(
        URL_VERDICTS, pages=read_table(spark, sample_dir, "pages")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input_match_reference_sql(spark, tmp_path, rows):
    with_conflicting_columns(make_pages_df(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_rows(url_verdicts(spark, str(tmp_path))) == query_duckdb_rows(
        URL_VERDICTS, pages=make_pages_df(spark, rows)
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 1024], ids=["whole", "in parts"])
def test_large_rule_set_matches_brute_force(spark, as_if_large, max_bytes):
    rng = random.Random(1)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices("abcdef", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(max_length)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(600)
    ]
    urls = [generate_host_and_path(5) for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(h + p), len(h), v, h + p)
            for v, h, p in rules
            if host.endswith(h) and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, rule, verdict))
    pages_df = make_pages_df(
        spark, enumerate(f"http://{host}{path}" for host, path in urls)
    )
    result_df = apply_url_rules(
        pages_df, make_rules_df(spark, rules), "block", max_bytes
    )
    assert collect_sorted_rows(result_df, "page_id", "rule", "verdict") == expected


@pytest.mark.parametrize(
    "listed, expected",
    [
        ([], (None, "allow")),
        ([(None, "b", "/"), ("block", None, "/"), ("block", "", "")], (None, "allow")),
        (
            [("allow", "B", None), ("block", "b", ""), ("allow", "b", "")],
            ("b", "block"),
        ),
    ],
)
def test_handles_empty_null_and_conflicting_rules(spark, listed, expected):
    assert collect_sorted_rows(
        apply_url_rules(
            make_pages_df(spark, [(1, "x://a.b")]), make_rules_df(spark, listed)
        ),
        "rule",
        "verdict",
    ) == [expected]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="not a valid URL rule"):
        apply_url_rules(
            make_pages_df(spark, []), make_rules_df(spark, [("deny", "b", "/")])
        )
