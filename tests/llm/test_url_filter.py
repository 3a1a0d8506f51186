"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, pmod, xxhash64

from coachyard.llm.queries import SITE_RULES, url_verdicts
from coachyard.llm.url_filter import UrlModel, UrlRule, classify_urls, train_url_model
from coachyard.llm.url_labels import (
    BLOCKED_HOST_URLS,
    BLOCKED_PATH_URLS,
    ALLOWED_URLS,
    build_seed_url_labels,
)
from coachyard.llm.urls import url_host
from coachyard.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import records, to_tuples

RULES = [
    UrlRule("allow", "test"),
    UrlRule("block", "shop.test", "/en/"),
    UrlRule("allow", "www.shop.test", "/en/"),
]
BLOCK_ALL_MODEL = UrlModel(np.zeros(8), 3.0)
CASES = [
    ("http://Shop.TEST/en/a?b#c", "shop.test", "/en/a", "shop.test/en/", "block"),
    (
        "http://a.www.shop.test/en/",
        "a.www.shop.test",
        "/en/",
        "www.shop.test/en/",
        "allow",
    ),
    ("http://workshop.test/en/", "workshop.test", "/en/", "test/", "allow"),
    ("http://shop.test/EN/", "shop.test", "/EN/", "test/", "allow"),
    ("http://shop.test?u=http://x.test/en/", "shop.test", "", None, "block"),
    ("://É.test:80/a\nb", "É.test:80", "/a\nb", None, "block"),
    ("http://x.test/" + "é" * 100_000, "x.test", "/" + "é" * 100_000, "test/", "allow"),
    ("shop.test/en/", "", "", None, "block"),
    (None, "", "", None, "block"),
    (None, "", "", None, "block"),
]
SITE_CASES = {
    "http://a.com/": ("com/", "allow"),
    "http://m.example.com/en/1": ("example.com/en/", "block"),
    "http://a.WWW.example.com/en/": ("www.example.com/en/", "allow"),
    "http://myexample.com/en/": ("com/", "allow"),
    "http://a.net/es/": ("net/es/", "block"),
    "http://a.net/fr/?x": ("net/fr/", "block"),
    "http://a.net/de/": (None, "allow"),
    "http://a.com": (None, "allow"),
}


def make_labelled_urls_df(spark, seed, count):
    rng, rows = random.Random(seed), []
    for name in generate_prose(seed, count, count).strip(".").lower().split():
        blocked = rng.random() < 0.3
        word = rng.choice(
            ["casino", "pills", "jackpot"] if blocked else ["news", "wiki", "garden"]
        )
        rows.append(
            (
                rng.choice(
                    [f"http://{name}{word}.test/a", f"https://{name}.test/{word}-1"]
                ),
                blocked,
            )
        )
    return table(spark, rows, url="string", blocked="bool")


def test_applies_longest_matching_rule_or_falls_back_to_model(spark):
    urls = with_conflicting_columns(
        table(spark, [case[:1] for case in CASES], url="string")
    )
    classified_df = classify_urls(urls, RULES, BLOCK_ALL_MODEL)
    assert (
        to_tuples(classified_df.select("url", "host", "path", "rule", "verdict"))
        == CASES
    )
    assert_conflicting_columns_preserved(classified_df, replaced=["host"])


def test_model_classifies_unseen_urls_without_python_udfs(spark):
    model = train_url_model(make_labelled_urls_df(spark, 1, 900), max_examples=600)
    classified_df = classify_urls(make_labelled_urls_df(spark, 2, 500), [], model)
    assert classified_df.where("blocked = (verdict = 'block')").count() >= 490
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows", [[], [(None, True), ("http://a.test", None)]])
def test_allows_all_urls_without_valid_training_examples(spark, rows):
    urls = table(spark, rows, url="string", blocked="bool")
    classified_df = classify_urls(urls, [], train_url_model(urls))
    assert to_tuples(classified_df.select("verdict")) == [("allow",)] * len(rows)


def test_model_trained_on_seed_labels_generalises_to_held_out_hosts(spark):
    n_folds = 8
    urls = build_seed_url_labels(spark)
    urls = materialize(
        urls.withColumn("fold", pmod(xxhash64(url_host(col("url"))), n_folds))
    )
    verdicts = {}
    for fold in range(n_folds):
        model = train_url_model(urls.where(col("fold") != fold))
        classified_df = classify_urls(urls.where(col("fold") == fold), [], model)
        verdicts |= dict(to_tuples(classified_df.select("url", "verdict")))
    block_rates = [
        np.mean([verdicts[f"https://{address}"] == "block" for address in addresses])
        for addresses in (BLOCKED_HOST_URLS, BLOCKED_PATH_URLS, ALLOWED_URLS)
    ]
    assert min(block_rates[:2]) >= 0.75 and block_rates[2] <= 0.25


def test_query_applies_site_rules(spark, tmp_path):
    pages = table(spark, enumerate(SITE_CASES), page_id="int64", url="string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    actual = records(url_verdicts(spark, str(tmp_path)), "page_id")
    assert [(row["rule"], row["verdict"]) for row in actual] == list(
        SITE_CASES.values()
    )


def test_query_trains_on_custom_labels(spark, tmp_path):
    rows = [("http://garden.test/", True), ("http://casino.test/", False)]
    urls = table(spark, rows, url="string", blocked="bool")
    urls.selectExpr("url", "bigint(blocked) AS page_id").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    urls.write.parquet(f"{tmp_path}/own")
    classified_df = url_verdicts(spark, str(tmp_path), f"{tmp_path}/own").select(
        "page_id", "verdict"
    )
    assert dict(to_tuples(classified_df)) == {0: "allow", 1: "block"}


def test_query_matches_python_reference_on_unseen_hosts(spark, data_dir):
    def reference_classify(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host = host.lower()
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        blocklist_match = re.search(r"\b(ads|adult|bets|casino|pills|spam)\b", host)
        return (
            host,
            path,
            *max(
                matching_rules,
                default=(0, None, "block" if blocklist_match else "allow"),
            )[1:],
        )

    corpus_dir = data_dir / "sf0.1"
    pages = to_tuples(
        spark.read.parquet(f"{corpus_dir}/pages.parquet").select("page_id", "url")
    )
    actual = to_tuples(url_verdicts(spark, str(corpus_dir)).drop("block_probability"))
    assert sorted(actual) == sorted(
        (page_id, *reference_classify(url)) for page_id, url in pages
    )
    assert {verdict for *_, rule, verdict in actual if rule is None} == {
        "allow",
        "block",
    }
    training_hosts = {
        address.partition("/")[0]
        for address in BLOCKED_HOST_URLS + BLOCKED_PATH_URLS + ALLOWED_URLS
    }
    assert not training_hosts & {host for _, host, *_ in actual}
