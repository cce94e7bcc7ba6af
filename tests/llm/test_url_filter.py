"""Tests for URL filtering. The URLs and labels are synthetic test data."""

import math

import numpy as np
import pytest

from scanhouse.llm import queries
from scanhouse.llm.addresses import domain_levels
from scanhouse.llm.url_filter import Rule, beta_quantile, host_reputation, classify_urls
from tests.llm.corpus import read_rows, table, disable_broadcasts
from tests.support import values


def pages(spark, urls):
    return table(
        spark,
        "pages",
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
    )


def make_url_labels_df(spark, counts_by_host):
    rows = [
        (f"http://{host}/", i < num_bad)
        for host, (num_bad, total) in counts_by_host.items()
        for i in range(total)
    ]
    return spark.createDataFrame([*rows, (None, None)], "url string, bad boolean")


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/a\nb://c": ("É.com", "/de/a\nb://c", "com/de/", "block"),
        "example.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }

    result_df = classify_urls(
        pages(spark, cases), make_url_labels_df(spark, {}), queries.URL_RULES
    )

    assert [row[1:5] for row in values(result_df)] == list(cases.values())


def test_extracts_suffix_and_registered_domain_from_host(spark):
    cases = {
        "a.b.example.com": ("com", "example.com"),
        "me@shop.example.co.uk.:8080": ("co.uk", "example.co.uk"),
        "192.0.2.1:80": ("", "192.0.2.1"),
        "localhost": ("", "localhost"),
        "": ("", ""),
    }

    result_df = spark.createDataFrame(list(zip(cases)), "host string").withColumns(
        domain_levels("host")
    )

    assert {
        host: (suffix, domain) for host, suffix, domain in result_df.collect()
    } == cases


def test_reputation_blocks_only_with_enough_evidence_and_never_overrides_rules(spark):
    label_counts = {
        f"{subdomain}.site{i}.com": (i % 3, 20)
        for i in range(30)
        for subdomain in ("a", "b")
    }
    label_counts |= {
        "a.spam.com": (2900, 3000),
        "b.spam.com": (19, 20),
        "unlucky.site1.com": (2, 2),
        "new.com": (1, 1),
    }
    cases = {
        "http://a.spam.com/x": "block",
        "http://unseen.spam.com/": "block",
        "http://a.spam.com/appeal": "allow",
        "http://a.site1.com/tie": "block",
        "http://a.site1.com/": "allow",
        "http://unlucky.site1.com/": "allow",
        "http://new.com/": "allow",
        "http://unseen.net/": "allow",
    }
    rules = [
        Rule("allow", "spam.com", "/appeal"),
        Rule("allow", "com", "/tie"),
        Rule("block", "com", "/tie"),
    ]
    duplicated_df = pages(spark, cases).union(pages(spark, cases))

    with disable_broadcasts(spark):
        actual = values(
            classify_urls(
                duplicated_df, make_url_labels_df(spark, label_counts), rules
            ),
            "page_id",
            "verdict",
        )

    assert actual == sorted([*enumerate(cases.values())] * 2)


def test_shrinkage_reduces_rate_error_and_lower_bounds_are_calibrated(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(2, 6, 1500)):
        true_rates |= {
            f"h{host}.d{domain}.com": rate
            for host, rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 6))
        }
    label_counts = {
        host: (int(rng.binomial(8, rate)), 8) for host, rate in true_rates.items()
    }

    results = (
        host_reputation(make_url_labels_df(spark, label_counts))
        .filter("host != ''")
        .collect()
    )

    squared_error = sum((row.bad_rate - true_rates[row.host]) ** 2 for row in results)
    assert squared_error < 0.45 * sum(
        (row.bad / row.labelled - true_rates[row.host]) ** 2 for row in results
    )
    assert np.mean(
        [row.bad_rate_bound < true_rates[row.host] for row in results]
    ) == pytest.approx(0.95, abs=0.015)


@pytest.mark.parametrize(("alpha", "beta"), [(1, 1), (2, 30), (40, 3), (300, 500)])
def test_beta_quantile_matches_binomial_tail(alpha, beta):
    (rate,), trials = (
        beta_quantile(np.array([alpha], float), np.array([beta], float), 0.05),
        alpha + beta - 1,
    )

    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(alpha, trials + 1)
    )
    assert tail == pytest.approx(0.05, abs=5e-4)


def test_beta_quantile_handles_extreme_shape_parameters():
    actual = beta_quantile(
        np.array([0.5, 1e-6, 1e9, 1]), np.array([1, 5, 3e9, 0.01]), 0.05
    )

    assert actual == pytest.approx([0.05**2, 0, 0.25, 1 - 0.95**100], abs=1e-3)


def test_classifies_every_sample_page(spark, sample_dir):
    results = queries.url_verdicts(spark, sample_dir).collect()

    urls = {row["page_id"]: row["url"] for row in read_rows(sample_dir, "pages")}
    verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    assert sorted(row.page_id for row in results) == sorted(urls)
    for row in results:
        assert (
            f"://{row.host}{row.path}" in urls[row.page_id]
            and 0 < row.bad_rate_bound < row.bad_rate < 1
        )
        assert row.rule == max(
            (rule for rule in verdicts if f".{rule}" in urls[row.page_id]),
            key=len,
            default=None,
        )
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.bad_rate_bound > 0.5 else "allow"
        )
