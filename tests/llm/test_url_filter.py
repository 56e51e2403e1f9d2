"""Tests that URL verdicts from the digest array match a brute-force scan of the rules."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cardsentry.errors import SchemaError
from cardsentry.llm.digest_array import MISSING, DigestArray, probe_shard
from cardsentry.llm.queries import URL_RULES
from cardsentry.llm.url_filter import MAX_ARRAY_BYTES, RULE_SCHEMA, UrlFilter
from cardsentry.llm.workers import prepare_workers
from cardsentry.sources.files import Folder
from cardsentry.sources.small import create_local_df
from tests.builders import create_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns


def pages(spark, urls):
    return with_clashing_columns(create_df(spark, "url string", zip(urls)).coalesce(2))


@pytest.mark.parametrize("max_bytes", [MAX_ARRAY_BYTES, 0], ids=["array", "join"])
def test_example_urls_get_expected_verdicts(spark, max_bytes):
    long_host = "a." * 100_000 + "net"
    cases = [
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, "allow"),
        (
            "://example.com/de/\n://x",
            "example.com",
            "/de/\n://x",
            "example.com/de/",
            "block",
        ),
        ("http://É.net?to=/", "É.net", "", None, "allow"),
        (f"ftp://{long_host}/", long_host, "/", "net/", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/")),
    ]
    url_filter = UrlFilter.build(
        create_local_df(spark, URL_RULES, RULE_SCHEMA), max_bytes=max_bytes
    )
    verdicts_df = url_filter.judge(pages(spark, [url for url, *_ in cases]))
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert url_filter.judge(pages(spark, [])).isEmpty()


def build_and_verify_random_filter(spark, **limits) -> UrlFilter:
    """Build a filter from overlapping random rules, verify it against a brute-force scan and return it."""
    rng = random.Random(0)

    def sample_host_path(depth: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "c", "d"], k=rng.randint(2, depth))
        )
        return host, "".join(rng.choices(["/", "/x", "/🛒y"], k=rng.randrange(depth)))

    def match_brute_force(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return host, path, *max(matches, default=(0, 0, "review", None))[2:]

    rules = [(*sample_host_path(3), rng.choice(["allow", "block"])) for _ in range(200)]
    urls = [sample_host_path(5) for _ in range(1_000)]
    ignored_rules = [(None, "/", "block"), ("a", None, None), ("", "", "block")]
    url_filter = UrlFilter.build(
        create_local_df(spark, rules + ignored_rules, RULE_SCHEMA), **limits
    )
    verdicts_df = url_filter.judge(
        pages(spark, [f"https://{host}{path}" for host, path in urls]), default="review"
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "verdict", "rule"),
        [match_brute_force(*url) for url in urls],
    )
    return url_filter


def test_sharded_index_matches_brute_force(spark):
    assert len(build_and_verify_random_filter(spark, shard_bytes=2_000).index.files) > 2


def test_shards_are_written_on_executors(spark, monkeypatch):
    entries_df = spark.range(1_000).selectExpr("concat('é', id) AS key", "id AS value")
    prepare_workers(spark)
    for cls, method in (
        (type(entries_df), "toLocalIterator"),
        (type(entries_df), "collect"),
        (Folder, "write_bytes"),
    ):
        monkeypatch.setattr(
            cls, method, lambda *_: pytest.fail("a shard's content left its task")
        )
    index = DigestArray.build(entries_df, 7)
    assert sorted(index.files) == list(range(7))
    assert index.get([f"é{n}" for n in range(1_001)]).tolist() == [
        *range(1_000),
        MISSING,
    ]


def test_oversized_rule_list_falls_back_to_join(spark, nothing_fits_a_broadcast):
    assert not isinstance(
        build_and_verify_random_filter(spark, max_bytes=2_000).index, DigestArray
    )


def test_empty_rules_allow_all_and_malformed_rules_raise(spark):
    assert (
        UrlFilter.build(create_local_df(spark, [], RULE_SCHEMA))
        .judge(pages(spark, ["://a./"]))
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(SchemaError, match="2 URL rules"):
        UrlFilter.build(
            create_local_df(
                spark, [("a", "x", "allow"), ("a", "/", "maybe")], RULE_SCHEMA
            )
        )


def test_digest_collisions_are_resolved_by_key():
    shard = pa.record_batch(
        {"digest": [-3, 5, 5, 5], "key": ["low", "a", "b", "c"], "value": [0, 1, 2, 3]}
    )
    actual = probe_shard(
        shard,
        np.array([5, 5, 5, -3, 9, -9]),
        pa.array(["c", "a", "impostor", "a", "c", "low"]),
    )
    assert actual.tolist() == [3, 1, MISSING, MISSING, MISSING, MISSING]
