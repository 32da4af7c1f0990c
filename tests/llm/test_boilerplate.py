"""Tests for main text extraction and boilerplate removal on synthetic sites."""

import os
import re
from collections import Counter
from functools import reduce
from random import Random
from statistics import median_low

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, regexp_replace

from payrel.llm import queries
from payrel.llm.article import PageStats
from payrel.llm.boilerplate import extract_main_text
from payrel.llm.html_blocks import ARTICLE, FURNITURE, PLAIN, split_blocks
from payrel.llm.repeats import suffix_array
from payrel.workspace import literal_rows, stage_to_parquet
from tests.llm.corpus import CLASHING_COLUMNS
from tests.support import rows

MENU = "".join(
    f"<div>{item}</div>" for item in ("Home", "News", "Sport", "About us", "Contact")
)
NOTICE = "All rights are reserved by the owners of this made up site"


def make_story(story_id: int) -> str:
    return " ".join(f"s{story_id}w{i}" for i in range(20))


def pages(spark, records):
    df = literal_rows(spark, records, "page_id long, url string, html string").coalesce(
        2
    )
    return stage_to_parquet(
        df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))
    )


def texts(spark, records, **options):
    return dict(
        rows(
            extract_main_text(pages(spark, records), **options).select(
                "page_id", "text"
            )
        )
    )


@pytest.mark.parametrize("depth", [1, 2, 5, 8])
@pytest.mark.parametrize("length", [0, 3, 400])
def test_suffix_array_matches_python_sort(depth, length):
    symbols = np.random.default_rng(0).integers(2, size=length)
    order, is_new = suffix_array(symbols, depth)
    prefixes = [tuple(symbols[i : i + depth]) for i in order]
    assert sorted(order) == list(range(length)) and prefixes == sorted(prefixes)
    assert is_new.tolist() == [
        i == 0 or prefixes[i] != prefixes[i - 1] for i in range(length)
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        pytest.param(f"&#{'9' * 5000};", [("\ufffd", PLAIN)], id="endless reference"),
        ("a &amp; <b>b</b>c\n &#233;&nbsp;1 < 2", [("a & bc é 1 < 2", PLAIN)]),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>no --><P title="a>b">y',
            [("y", PLAIN)],
        ),
        (
            "<article><p><b>a<br><p>b</article>c",
            [("a", ARTICLE), ("b", ARTICLE), ("c", PLAIN)],
        ),
        (
            "<p class='ad'>a<p>b <button>x</button>c</i>",
            [("a", FURNITURE), ("b c", PLAIN)],
        ),
        (
            "<form>a<main>b<div id=comments>c",
            [("a", FURNITURE), ("b", ARTICLE), ("c", FURNITURE)],
        ),
        (
            '<div class="has-sidebar">&lt;p&gt;</div><p>c <a b="x',
            [("<p>", PLAIN), ("c", PLAIN)],
        ),
    ],
)
def test_splits_html_into_classified_blocks(html, blocks):
    actual, elements = split_blocks(html)
    kind_lists = (
        [elem.kind for elem in elements if i in elem.blocks] for i in range(len(actual))
    )
    assert [
        (text, next(filter(None, kinds), PLAIN))
        for text, kinds in zip(actual, kind_lists)
    ] == blocks


def reference_anchors(words: list[str]) -> dict[int, tuple]:
    """Select a block's anchor n-grams (first, last and winnowed), keyed by word offset."""

    def hash_ngram(ngram: tuple) -> int:
        hashes = map(xxhash.xxh3_64_intdigest, ngram)
        digest = reduce(
            lambda acc, word_hash: acc * 0x2545F4914F6CDD1D + word_hash, hashes
        )
        return (digest + 2**63) % 2**64 >> 32

    ngrams = [tuple(words[i : i + 8]) for i in range(max(len(words) - 7, 1))]
    windows = (range(i, i + 8) for i in range(len(ngrams) - 7))
    min_hash_offsets = (
        min(window, key=lambda i: hash_ngram(ngrams[i])) for window in windows
    )
    return {i: ngrams[i] for i in (0, len(ngrams) - 1, *min_hash_offsets)}


def reference_extraction(site: list[str]) -> list[tuple]:
    """Compute expected text and block counts for one host's pages, counting n-grams in memory."""
    parsed = list(map(split_blocks, site))
    anchors = {
        block: reference_anchors(block.split())
        for blocks, _ in parsed
        for block in blocks
    }
    page_ngrams = (
        {ngram for block in blocks for ngram in anchors[block].values()}
        for blocks, _ in parsed
    )
    counts = Counter(ngram for ngrams in page_ngrams for ngram in ngrams)

    def estimate_page_count(block: str) -> int:
        return median_low(
            max(
                counts[ngram]
                for start, ngram in anchors[block].items()
                if start <= i < start + 8
            )
            for i in range(len(block.split()))
        )

    results = []
    for blocks, elements in parsed:
        page_counts = list(map(estimate_page_count, blocks))
        selected = PageStats(
            [len(block.split()) for block in blocks], page_counts, elements, len(site)
        ).article()
        dropped = Counter(
            count > 1 for i, count in enumerate(page_counts) if i not in selected
        )
        results.append(
            ("\n".join(blocks[i] for i in selected), dropped[True], dropped[False])
        )
    return results


@pytest.mark.parametrize("shard_bytes", [6000, 10**7], ids=["many shards", "one shard"])
def test_text_and_counts_match_reference_at_any_shard_size(spark, shard_bytes):
    rng = Random(4)

    def make_block() -> str:
        shared = (
            make_story(rng.randrange(30)) + " " + make_story(rng.randrange(2))
        ).split()
        words = [
            *rng.choices("abcdefgh", k=rng.randrange(1, 12)),
            *shared[rng.randrange(60) :],
        ]
        template = rng.choice(["<p>{}", "<div>{}</div>", "<div>{}", "<nav>{}</nav>"])
        return template.format(" ".join(words))

    site = [
        MENU + "".join(make_block() for _ in range(rng.randrange(8)))
        for _ in range(120)
    ]
    pages_df = pages(
        spark, [(i, "http://one.example/", html) for i, html in enumerate(site)]
    )
    actual = [row[2:] for row in sorted(rows(extract_main_text(pages_df, shard_bytes)))]
    assert actual == reference_extraction(site)


def test_extracts_article_despite_misleading_attributes_and_tags(spark):
    layouts = {
        '<article class="post category-social"><p>{0}</article>': "{0}",
        '<div class="content-sidebar-wrap"><article>{0}</article><aside>{1}</aside></div>': "{0}",
        '<div class="sidebar"><article><p>{0}<div class="comment-list">{1}</div></article>': "{0}",
        '<article>{0} The <span class="share-price">41.20</span> close': "{0} The 41.20 close",
        '<article><h2 id="related-work">On {2}</h2>{0}</article>': "On {2}\n{0}",
        "<div><p>{0}<p>{1}</div><article>Read our latest story</article>": "{0}\n{1}",
        "<main><div>{3}</div><article>{0}</article></main>": "{0}",
        "<form><nav>Page {2}</nav><div>{0}</div></form>": "{0}",
        '<article>{0}</article><section id="comments"><article>{1} {1}</article></section>': "{0}",
        '<div class="ad">{0}</div><article></article>': "",
    }
    records, expected = [], {}
    for host, (html, text) in enumerate(layouts.items()):
        for i in range(6):
            parts = make_story(i), make_story(50 + i), i, NOTICE * (i % 2)
            expected[len(records)] = text.format(*parts)
            records.append(
                (len(records), f"http://host{host}.example/", html.format(*parts))
            )
    assert texts(spark, records) == expected


def test_near_duplicate_untagged_articles_keep_shared_text(spark):
    versions = [
        [make_story(1), make_story(2), make_story(last_id)] for last_id in (3, 4)
    ]
    records = [
        (i, "http://a.example/", "<p>".join(blocks))
        for i, blocks in enumerate(versions)
    ]
    assert texts(spark, records) == dict(enumerate(map("\n".join, versions)))


def test_extracts_sample_articles_with_and_without_semantic_markup(spark):
    # Use sf0.1 because the smaller samples have very few hosts with multiple pages.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    sample_df = queries.read(spark, folder, "pages")
    articles = {
        page_id: "\n".join(
            split_blocks(re.search("(?s)<article>.*</article>", html)[0])[0]
        )
        for page_id, html in rows(sample_df.select("page_id", "html"))
    }
    actual = rows(
        queries.main_texts(spark, folder).select("page_id", "text", "n_chars")
    )
    assert sorted(actual) == sorted(
        (page_id, text, len(text)) for page_id, text in articles.items()
    )

    untagged_html = regexp_replace(
        "html", '<(/?)(article|nav|footer|div class="ad")>', "<$1div>"
    )
    untagged_pages = extract_main_text(
        sample_df.withColumn("html", untagged_html)
    ).collect()
    n_incomplete, extra_lines = 0, Counter()
    for page in untagged_pages:
        lines, expected_lines = set(page.text.split("\n")), set(
            articles[page.page_id].split("\n")
        )
        n_incomplete += bool(expected_lines - lines)
        extra_lines.update(
            (page.url.split("/")[2], line) for line in lines - expected_lines
        )
    # An ad or footer that appears on only one page of a host is indistinguishable from content.
    assert n_incomplete + sum(
        count for count in extra_lines.values() if count > 1
    ) < 0.01 * len(articles)


def test_detects_untagged_boilerplate_by_frequency_and_keeps_duplicate_pages(spark):
    def make_page(story_id: int) -> str:
        return f"{MENU}<h1>Story {story_id}</h1><p>{make_story(story_id)}</p><div>{story_id} {NOTICE}</div>"

    story_ids = [*range(10), 3, 3]
    records = [
        (i, f"https://One.example:8{i}/{i}", make_page(n))
        for i, n in enumerate(story_ids)
    ]
    other_host_page = (
        99,
        "https://other.example/",
        f"<p>{NOTICE}</p><p>{make_story(0)}</p>",
    )
    assert texts(spark, [*records, other_host_page]) == {
        **{
            i: f"Story {story_id}\n{make_story(story_id)}"
            for i, story_id in enumerate(story_ids)
        },
        99: f"{NOTICE}\n{make_story(0)}",
    }


def test_keeps_quotations_and_removes_boilerplate_inside_article(spark):
    def make_page(i: int) -> str:
        quote = f"<p>{make_story(100)}</p>" * (i < 5)
        return f"<article><p>{make_story(i)}</p>{quote}<p>{NOTICE}</p></article><p>outside {i}</p>"

    actual = texts(spark, [(i, "http://one.example/", make_page(i)) for i in range(10)])
    assert actual == {
        i: make_story(i) + f"\n{make_story(100)}" * (i < 5) for i in range(10)
    }


def test_sharded_host_gets_exact_counts_from_single_shuffle(spark):
    def make_page(i: int) -> str:
        boilerplate = f"<p>{make_story(500)}</p>" * (i < 60)
        quote = f"<p>{make_story(501)}</p>" * (i > 140)
        return f"<p>{make_story(i)}</p>{boilerplate}{quote}<p>End {i}"

    records = [(i, f"http://big.example/{i}", make_page(i)) for i in range(200)]
    result_df = extract_main_text(pages(spark, records), shard_bytes=4000)
    actual = {row.page_id: row.text for row in result_df.collect()}
    # A block on 60 pages just meets the boilerplate threshold; one on 59 is kept as a quotation.
    expected_bodies = {
        i: make_story(i) + f"\n{make_story(501)}" * (i > 140) for i in range(200)
    }
    assert actual == {i: f"{text}\nEnd {i}" for i, text in expected_bodies.items()}
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("MapInArrow") == 1


@pytest.mark.parametrize(
    ("size", "shard_pages"), [(20, 600), (400, 600), (400, 15), (1500, 600)]
)
def test_removes_rotating_ads_at_any_host_size(spark, size, shard_pages):
    # Each ad appears on two pages, and the last two pages are duplicates.
    html = [
        f"<p>{make_story(i)}</p><div>{make_story(9000 + i // 2)}</div>"
        for i in range(size)
    ]
    html += [f"<p>{make_story(size)}</p>"] * 2
    records = [(i, f"http://one.example/{i}", page) for i, page in enumerate(html)]
    actual = texts(spark, records, shard_bytes=300 * shard_pages)
    assert actual == {i: make_story(min(i, size)) for i in range(size + 2)}


@pytest.mark.parametrize("unmarked", [0, 1])
def test_tagged_pages_are_counted_across_shards_and_keep_quotations(spark, unmarked):
    def make_page(i: int) -> str:
        body = (
            f"<p>{make_story(i)}</p><p>{NOTICE}</p>"
            + f"<p>{make_story(900)}</p>" * (i > 390)
        )
        ad = f"<div>{make_story(9000 + i // 2)}</div>"
        return (body if i < unmarked else f"<article>{body}</article>") + ad

    records = [(i, f"http://big.example/{i}", make_page(i)) for i in range(400)]
    actual = texts(spark, records, shard_bytes=60_000)
    assert actual == {
        i: make_story(i) + f"\n{make_story(900)}" * (i > 390) for i in range(400)
    }


def test_returns_text_for_every_edge_case_row(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    duplicate_row = (5, "http://a.example/", f"<p>{make_story(5)}")
    expected = {
        (None, None, None): "",
        (
            1,
            "not a url",
            f"<p>{NOTICE}<p>{make_story(1)}",
        ): f"{NOTICE}\n{make_story(1)}",
        (2, None, f"<p>{NOTICE}<p>{make_story(2)}<nav>x"): f"{NOTICE}\n{make_story(2)}",
        (3, "http://blank.example/", ""): "",
        (4, "http://a.example/", "<div>" * 5000 + long_text): long_text,
        duplicate_row: make_story(5),
    }
    records = [*expected, duplicate_row]
    actual = rows(
        extract_main_text(pages(spark, records)).select("page_id", "url", "text")
    )
    assert Counter(actual) == Counter((*row[:2], expected[row]) for row in records)
    assert texts(spark, []) == {}
