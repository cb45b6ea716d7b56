from random import Random

from pyspark.sql.functions import col

from tallyhouse.llm.page_labels import is_low_quality_page
from tallyhouse.llm.queries import URL_RULES, url_verdicts
from tallyhouse.llm.url_filter import TemplateTreeConfig, classify_urls
from tests.llm.corpus import (
    assert_no_python_udfs,
    read_generated_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df

SCHEMA = "url string, label boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    cases = [
        ("https://Shop.COM/x?y=/en/", "shop.com", "/x", "com/", "allow"),
        (
            "http://m.example.com/en/1#top",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://ÄB.net:80/fr/\n://y", "Äb.net:80", "/fr/\n://y", None, "allow"),
        (f"http://deep.org{deep_path}", "deep.org", deep_path, None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMA, [(case[0], None) for case in cases]), "host", "shape"
    )
    classified_df = classify_urls(
        pages_df, col("label"), URL_RULES, TemplateTreeConfig(levels=3)
    )
    assert_no_python_udfs(classified_df)
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_templates_classify_held_out_urls_despite_noisy_labels(spark):
    rng = Random(2)
    ground_truth = {}
    for page_id in range(3000):
        host = rng.choice(["a.test", "b.test"])
        language = rng.choice(["de", "en", "fr", "promo"])
        section = rng.choice(["docs", "news", "tag"])
        slug = "".join(rng.choices("ghijklmnop", k=9))
        should_block = host == "a.test" and (section == "tag" or language == "promo")
        ground_truth[f"https://{host}/{language}/{section}/{slug}/{page_id}.html"] = (
            should_block
        )
    rows = [
        (url, should_block != (rng.random() < 0.1) if rng.random() < 0.5 else None)
        for url, should_block in ground_truth.items()
    ]
    held_out_rows = (
        classify_urls(create_df(spark, SCHEMA, rows), col("label"))
        .filter("label IS NULL")
        .collect()
    )
    assert all(
        (row.verdict == "block") == ground_truth[row.url] for row in held_out_rows
    )
    assert {row.template for row in held_out_rows if row.verdict == "block"} == {
        "/*/tag/*/{n}.html",
        "/promo/*/*/{n}.html",
    }


def test_single_low_quality_label_does_not_block_a_template(spark):
    rows = [("http://once.test/1", True)] + [
        (f"http://often.test/{n}", True) for n in range(9)
    ]
    rows += [(f"http://fine.test/{n}", False) for n in range(90)]
    verdicts_df = (
        classify_urls(create_df(spark, SCHEMA, rows), col("label"))
        .select("host", "verdict")
        .distinct()
    )
    assert_rows_equal(
        verdicts_df,
        [("once.test", "allow"), ("often.test", "block"), ("fine.test", "allow")],
    )


def test_weak_labels_use_only_visible_text(spark):
    cases = [
        ("<p>plain &amp; simple</p><script>casino('</p>')</script><!-- ads -->", False),
        ("<p>best Casino here</p>", True),
        ("<p>one | two | three</p>", True),
        ("<br>", None),
        (None, None),
    ]
    assert_rows_equal(
        create_df(spark, "html string, label boolean", cases).select(
            "html", is_low_quality_page()
        ),
        cases,
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_df(spark, SCHEMA, []), col("label")).collect() == []


def test_verdicts_follow_rules_and_purity_on_generated_pages(spark):
    classified_rows = url_verdicts(spark, data_dir("sf0.01")).collect()
    urls = {page["page_id"]: page["url"] for page in read_generated_table("pages")}
    assert sorted(row.page_id for row in classified_rows) == sorted(urls)
    assert all(
        f"://{row.host}{row.path}" in urls[row.page_id] for row in classified_rows
    )
    verdicts_by_rule = {rule.name(): rule.verdict for rule in URL_RULES}
    assert all(
        row.verdict
        == verdicts_by_rule.get(row.rule, "block" if row.purity >= 0.7 else "allow")
        for row in classified_rows
    )
