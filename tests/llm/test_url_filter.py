from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import read_table_rows
from tests.support import to_multiset
from tieout.llm import jobs
from tieout.llm.url_filter import (
    _fit_prior_weight,
    beta_quantile,
    filter_urls,
    compute_host_reputation,
)

# All URLs and labels in this module are synthetic.
URL_RULE_CASES = {
    "https://WWW.Example.com/en/A?x=/es/": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/1#top": (
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "://net/fr/x://y": ("net", "/fr/x://y", "net/fr/", "block"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://x.net/es/"
    + "a\n" * 200_000: ("x.net", "/es/" + "a\n" * 200_000, "net/es/", "block"),
}


def pages(spark, urls):
    return spark.createDataFrame(
        [(None, url, 1, 1) for url in urls],
        "page_id long, url string, host int, bad int",
    )


def outcomes(spark, counts):
    rows = [
        (f"http://{host}/", n < n_bad)
        for host, (n_labelled, n_bad) in counts.items()
        for n in range(n_labelled)
    ]
    return spark.createDataFrame(
        [*rows, ("http://good0.example/", None)], "url string, bad boolean"
    )


def test_rules_handle_edge_case_urls_without_labels(spark):
    verdicts_df = filter_urls(
        pages(spark, [*URL_RULE_CASES, *URL_RULE_CASES]),
        outcomes(spark, {}),
        jobs.URL_RULES,
    )
    assert to_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == Counter([*URL_RULE_CASES.values()] * 2)


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    counts = {
        f"{subdomain}.good{n}.example": (30, 1 + (n + len(subdomain)) % 2)
        for n in range(6)
        for subdomain in ("a", "bb")
    }
    counts |= {f"h{n}.spam.example": (30, 27 + n % 3) for n in range(6)}
    counts |= {"unlucky.good0.example": (1, 1), "rotten.good1.example": (12, 11)}
    expected = {
        "new.spam.example": "block",
        "h0.spam.example": "block",
        "rotten.good1.example": "block",
        "unlucky.good0.example": "allow",
        "a.good1.example": "allow",
        "new.good2.example": "allow",
        "unseen.test": "allow",
    }
    verdicts_df = filter_urls(
        pages(spark, [f"http://{host}/" for host in expected]), outcomes(spark, counts)
    )
    assert dict(verdicts_df.select("host", "verdict").collect()) == expected


def test_extracts_registered_domains(spark):
    domains = {
        "a.b.co.uk": "b.co.uk",
        "me@a.b.com.:80": "b.com",
        "10.0.0.1": "10.0.0.1",
        "localhost": "localhost",
    }
    reputation_df = compute_host_reputation(
        outcomes(spark, dict.fromkeys(domains, (1, 0)))
    )
    assert dict(reputation_df.select("host", "domain").collect()) == domains | {
        "good0.example": "good0.example"
    }


def test_fit_recovers_prior_weight(spark):
    rng = np.random.default_rng(0)
    n_labelled = rng.integers(1, 80, 3000)
    label_counts = zip(
        n_labelled.tolist(), rng.binomial(n_labelled, rng.beta(3, 12, 3000)).tolist()
    )
    prior_weight = _fit_prior_weight(
        spark.createDataFrame(label_counts, "labelled long, bad long"), []
    )
    assert prior_weight == pytest.approx(3 + 12, rel=0.1)


def test_beta_quantile_matches_monte_carlo_estimate():
    shapes = np.array(
        [
            (1, 1),
            (1, 20),
            (20, 1),
            (3, 4),
            (500, 1500),
            (1e9, 1e9),
            (0.01, 2),
            (2, 0.01),
            (1.8, 0.2),
        ]
    )
    sample_quantiles = [
        np.quantile(np.random.default_rng(0).beta(*shape, 500_000), 0.05)
        for shape in shapes
    ]
    assert beta_quantile(*shapes.T, 0.05) == pytest.approx(sample_quantiles, abs=0.003)


def test_every_input_page_gets_a_verdict(spark, data):
    rows = jobs.url_verdicts(spark, data["medium"]).collect()
    assert sorted((row.page_id,) for row in rows) == sorted(
        read_table_rows(data["medium"], "pages", "page_id")
    )
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_empty_input_returns_no_rows(spark):
    assert not filter_urls(pages(spark, []), outcomes(spark, {}).limit(0)).collect()
