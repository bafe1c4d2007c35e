"""Tests for URL rules and host reputation. All hosts are synthetic."""

import random

from tableferry.llm.host_reputation import host_reputation, classify_urls
from tableferry.llm.queries import URL_RULES
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, create_df

PAGES_SCHEMA = "page_id bigint, url string, good int"


def make_host_pages(host, num_good, num_bad, num_unlabelled=0):
    labels = [1] * num_good + [0] * num_bad + [None] * num_unlabelled
    return [(None, f"http://{host}/", label) for label in labels]


def test_parses_urls_and_applies_longest_matching_rule():
    cases = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
        "a?b://com/de/://c\n": ("com", "/de/://c\n", "com/de/", "block"),
        "ftp://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        f"://h/{'p' * 100_000}": ("h", f"/{'p' * 100_000}", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = add_conflicting_columns(
        create_df(PAGES_SCHEMA, *((7, url, None) for url in cases))
    )
    classified = classify_urls(pages, "good", URL_RULES).drop("upper_bound")
    assert_rows(classified, *((7, *expected, 0.5) for expected in cases.values()))


def test_hosts_with_few_labels_shrink_toward_domain_prior():
    rows = [
        page
        for n in range(60)
        for page in make_host_pages(f"h{n}.fine{n // 4}.co.uk", 35, n % 7)
    ]
    rows += [
        page
        for n in range(4)
        for page in make_host_pages(f"h{n}.spam.co.uk", 1 + n, 39 - n)
    ]
    rows += make_host_pages("new.spam.co.uk", 0, 0, 1) + make_host_pages(
        "me@lucky.spam.co.uk:81", 1, 0
    )
    rows += make_host_pages("unlucky.fine0.co.uk", 0, 1) + make_host_pages(
        "rogue.fine1.co.uk", 2, 58
    )
    rows += make_host_pages("unknown.co.uk", 0, 0, 1) + make_host_pages(
        "10.0.0.1", 0, 0, 1
    )
    classified = classify_urls(
        create_df(PAGES_SCHEMA, *rows), "good", {"h0.spam.co.uk/": "allow"}
    ).collect()

    blocked = {
        page.host.removesuffix(".co.uk")
        for page in classified
        if page.verdict == "block"
    }
    assert blocked == {"h1.spam", "h2.spam", "h3.spam", "new.spam", "rogue.fine1"}
    reputation = {page.host: page.reputation for page in classified}
    assert (
        reputation["me@lucky.spam.co.uk:81"] < 0.35
        and reputation["unlucky.fine0.co.uk"] > 0.65
    )
    assert len(classified) == len(rows)
    assert all(0 < page.reputation < page.upper_bound <= 1 for page in classified)


def test_shrinkage_estimates_have_lower_error_than_raw_or_pooled_rates():
    rng, true_rates, rows = random.Random(3), {}, []
    for domain_index in range(60):
        domain_mean = rng.betavariate(2, 2)
        for host_index in range(8):
            host = f"h{host_index}.d{domain_index}.s{domain_index % 3}"
            true_rates[host] = rng.betavariate(15 * domain_mean, 15 * (1 - domain_mean))
            num_good = rng.binomialvariate(6, true_rates[host])
            rows += make_host_pages(host, num_good, 6 - num_good)
    hosts = host_reputation(create_df(PAGES_SCHEMA, *rows), "good").collect()

    def sum_squared_errors(estimator):
        return sum((estimator(host) - true_rates[host.host]) ** 2 for host in hosts)

    assert all(
        host.host.endswith(f".{host.domain}") and "." not in host.suffix
        for host in hosts
    )
    baseline_errors = sum_squared_errors(
        lambda host: host.n_good / host.n_labelled
    ), sum_squared_errors(lambda _: 0.5)
    assert sum_squared_errors(lambda host: host.reputation) < 0.55 * min(
        baseline_errors
    )


def test_empty_input_returns_no_rows():
    assert_rows(classify_urls(create_df(PAGES_SCHEMA), "good"))
