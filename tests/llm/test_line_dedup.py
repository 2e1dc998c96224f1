import random
from collections import Counter

from pyspark.sql.functions import col, lit

from hooplake.llm import queries
from hooplake.llm.line_dedup import drop_boilerplate_lines, html_to_lines, url_host
from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, table, with_conflicting_columns
from tests.support import assert_rows

PAGES_SCHEMA = "host STRING, text STRING"


def reference_line_dedup(pages, ratio, min_pages):
    def split_lines(text):
        return [] if text is None else text.split("\n")

    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter()
    for host, text in pages:
        pages_per_line.update(
            {(host, line.strip(" \t\r")) for line in split_lines(text)} - {(host, "")}
        )
    for host, text in pages:
        counts = [
            (line, pages_per_line[host, line.strip(" \t\r")])
            for line in split_lines(text)
        ]
        content_lines = [
            line
            for line, count in counts
            if host is None
            or count < min_pages
            or count / pages_per_host[host] <= ratio
        ]
        yield host, None if text is None else "\n".join(content_lines), len(
            counts
        ), len(counts) - len(content_lines)


def test_applies_line_frequency_threshold_per_host(spark):
    pages = [
        ("small", "Menu\nFirst\n\nFirst"),
        ("small", " Menu\r\nSecond"),
        ("small", "Menu"),
    ]
    pages += [
        ("large", "Menu\nHalf"),
        ("large", "Menu\nHalf"),
        ("large", None),
        ("large", ""),
    ]
    pages += [("single", "Only page"), (None, "Menu"), (None, "Menu")]
    result = drop_boilerplate_lines(
        table(spark, pages, PAGES_SCHEMA), ratio=0.5, least_pages=2
    )
    cleaned_pages = [("small", "First\n\nFirst"), ("small", "Second"), ("small", "")]
    assert_rows(result.select("host", "text"), cleaned_pages + pages[3:])


def test_matches_reference_with_skewed_host_and_edge_case_pages(spark):
    rng = random.Random(3)

    def generate_page():
        lines = (
            f"line {int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 12))
        )
        return rng.choice(["hot", "hot", "a", "b", "", None]), "\n".join(lines)

    long_page = "\n".join(f"row {n}" for n in range(20_000))
    pages = [generate_page() for _ in range(400)] + [
        ("a", text) for text in EDGE_CASE_TEXTS
    ] * 2
    pages += [("long", f"{long_page}\nown {n}") for n in range(3)]
    df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "boilerplate", "n_lines"
    )
    result = drop_boilerplate_lines(df, ratio=0.1, least_pages=3)
    assert set(result.columns) == {*df.columns, "n_dropped"}
    assert_rows(
        result.select("host", "text", "n_lines", "n_dropped"),
        reference_line_dedup(pages, 0.1, 3),
    )


def test_duplicated_article_is_not_boilerplate_when_duplicates_count_once(spark):
    duplicate_pages = [
        ("site", "Menu\nTitle\nStory"),
        ("site", "Story\nTitle\nMenu\nMenu"),
    ] * 20
    distinct_pages = [("site", f"Menu\nPage {n}") for n in range(4)]
    unchanged_pages = [("other", "Menu")] * 9 + [("site", None)]
    pages = table(
        spark, duplicate_pages + distinct_pages + unchanged_pages, PAGES_SCHEMA
    )
    result = drop_boilerplate_lines(pages, with_counts=False, count_copies=False)
    articles = [("site", "Title\nStory"), ("site", "Story\nTitle")] * 20
    assert_rows(
        result, articles + [("site", f"Page {n}") for n in range(4)] + unchanged_pages
    )


def test_empty_input_returns_no_pages(spark):
    assert drop_boilerplate_lines(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_extracts_host_from_url_and_lines_from_html(spark):
    expected_hosts = {
        "https://WWW.Example.com:8080/a?b#c": "www.example.com",
        "http://someone@example.org?x=a@b": "example.org",
        "//[::1]/": "[::1]",
        "no url": None,
        None: None,
    }
    urls = table(spark, [(url,) for url in expected_hosts], "url STRING")
    assert dict(urls.select("url", url_host(col("url"))).collect()) == expected_hosts
    html = '<html><script>x="</p>"</script><p>A <b>b</b> 1 < 2</p>\n<!-- c --><li>d<br>e<style>f'
    assert (
        spark.range(1).select(html_to_lines(lit(html))).first()[0] == "A b 1 < 2\nd\ne"
    )


def test_query_removes_boilerplate_from_every_page(spark, data_dir):
    raw_pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    pages = raw_pages.select(url_host(col("url")), html_to_lines(col("html"))).collect()
    result = (
        queries.pages_without_boilerplate(spark, data_dir).drop("page_id").collect()
    )
    assert_rows(result, reference_line_dedup(pages, 0.05, 3))
    assert len(result) == len(read_rows(data_dir, "pages"))
    assert (
        0
        < sum(row.n_dropped for row in result)
        < sum(row.n_lines for row in result) / 2
    )
