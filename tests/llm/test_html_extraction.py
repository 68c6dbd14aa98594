"""All pages in these tests are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from curbflow.llm import queries
from curbflow.llm.corpus import read_corpus
from curbflow.llm.html_blocks import text_blocks
from curbflow.llm.html_extraction import Settings, extract_main_text
from curbflow.llm.suffix_array import (
    anchor_length,
    is_anchor_start,
    max_page_frequency,
    sort_suffixes,
)
from tests.llm.texts import TextGenerator, with_clashing_columns
from tests.shuffles import measure_shuffle_bytes

PAGES_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "elements": (
        "<header><h1>{site}</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
        "<aside>{advert}</aside><article><p>{comment}</article></article><form>{notice}</form></main>"
        "<footer>{site}</footer>"
    ),
    "names": (
        "<form><div class='page has-sidebar'><div id=topNav>{menu}</div><div class=story><h1>{title}</h1>{body}"
        "<div class=ad-box>{advert}</div></div></div></form><div class=comments><p>{comment}</div>"
        "<div class=cookie>{notice}</div>"
    ),
    "opaque": (
        "<div class=a1>{menu}</div><div class=a2>{notice}</div><h1>{title}</h1><div class=a3>{body}</div>"
        "<div class=a4><p>{advert}</div><div class=a5><div><p>{comment}</div></div><div class=a6>{site}</div>"
    ),
    "flat": (
        "<div>{menu}</div><div><p>{notice}</div><h1>{title}</h1>{body}<div>"
        + "<div><b>A reader</b><p>{comment}</div>" * 12
        + "</div><div><p>{advert}</div>"
    ),
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{notice}</table>",
}


def make_site(
    layout: str, n_pages: int, host: str = "example.org"
) -> tuple[list[tuple], list[str]]:
    """Return pages and their main texts. Pages have a fixed notice and rotating ads; some articles share a paragraph."""
    text_gen = TextGenerator(seed=n_pages)
    site_fields = {
        "site": text_gen.text(4),
        "notice": text_gen.text(20),
        "menu": "<a href=/>Home</a> | <a href=/a>About us</a>",
    }
    adverts = [text_gen.text(12) for _ in range(3)]
    quotation = text_gen.text(30)
    pages = []
    texts = []
    for i in range(n_pages):
        title = text_gen.text(5)
        paragraphs = [
            text_gen.text(40),
            quotation if i % 3 == 0 else text_gen.text(9),
            text_gen.text(50),
        ]
        page_fields = {
            "title": title,
            "advert": adverts[i % 3],
            "comment": text_gen.text(25),
        }
        page = layout.format(
            body="".join(f"<p>{text}" for text in paragraphs),
            **site_fields,
            **page_fields,
        )
        pages.append(
            (
                f"https://{host}/{i}",
                f"<html><head><title>{title}</title></head><body>{page}",
            )
        )
        texts.append("\n".join([title, *paragraphs]))
    return pages, texts


def run_extraction(spark, pages: list[tuple], **settings) -> list[str]:
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in sorted(
            extract_main_text(
                with_clashing_columns(pages_df), Settings(**settings)
            ).collect()
        )
    ]


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5), st.integers(1, 7)
)
def test_page_frequency_and_suffix_order_match_brute_force(pages, min_run):
    tokens = [
        token for page_id, page in enumerate(pages) for token in (*page, 3 + page_id)
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    ngrams = [tokens[i : i + min_run] for i in range(len(tokens))]
    counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(counts[max(i - min_run + 1, 0) : i + 1]) for i in range(len(tokens))
    ]
    assert (
        max_page_frequency(
            np.array(tokens, int), np.array(page_ids, int), min_run
        ).tolist()
        == expected
    )
    assert [
        ngrams[i] for i in sort_suffixes(np.array(tokens, int), min_run)[0]
    ] == sorted(ngrams)


@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 12))
def test_every_ngram_contains_a_context_independent_anchor(tokens, min_run):
    tokens = np.array(tokens, np.uint64)
    length = anchor_length(min_run)
    stream_mask = is_anchor_start(tokens, length).tolist()
    n_positions = min_run - length + 1
    for i in range(len(tokens) - min_run + 1):
        ngram_mask = is_anchor_start(tokens[i : i + min_run], length)[
            :n_positions
        ].tolist()
        assert any(ngram_mask) and ngram_mask == stream_mask[i : i + n_positions]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a\n <b>b</b>c&nbsp;&amp;lt; &#233;<p>d<br>e", ["a bc &lt; é", "d", "e"]),
        ("<script>x='</p><p>no'</SCRIPT ><style>p{}</style><!-- <p>no -->yes", ["yes"]),
        (
            "<p title='a>b' id=\">\">1 < 2 <3</p></div></b>end<a href='",
            ["1 < 2 <3", "end"],
        ),
        (
            "<p hidden>no</p><p>a<span style='display: none'>n<span>o</span>o</span>b<button>no</button><svg/>c",
            ["abc"],
        ),
        ("<div>" * 50_000 + "deep" + "<a b='" * 50_000, ["deep"]),
    ],
    ids=["references", "raw text", "broken", "hidden", "hostile"],
)
def test_blocks_contain_only_visible_text(page, texts):
    assert [block.text for block in text_blocks(page)] == texts


def test_extracts_articles_for_all_layouts_and_host_sizes(spark):
    sites = [
        make_site(layout, n_pages, f"{name}{n_pages}.example")
        for name, layout in LAYOUTS.items()
        for n_pages in (1, 3, 20)
    ]
    pages, texts = ([item for site in sites for item in site[i]] for i in (0, 1))
    assert run_extraction(spark, pages) == texts


@pytest.mark.parametrize("shard_pages", [1000, 40])
def test_detects_inline_boilerplate_by_repetition_without_markup_hints(
    spark, shard_pages
):
    pages, texts = make_site(
        "<div><p>{menu} {site}<h1>{title}</h1><p>{notice}<h5>{advert}</h5>{body}<p>{notice}</div>",
        120,
    )
    assert (
        run_extraction(spark, pages, trust_markup=False, shard_pages=shard_pages)
        == texts
    )


def test_detects_adverts_shared_by_only_two_pages_across_host_shards(spark):
    text_gen, pages, texts = TextGenerator(), [], []
    adverts = [text_gen.text(12) for _ in range(60)]
    for host, host_adverts, is_repeated in [
        ("twice.example", adverts * 2, True),
        ("once.example", adverts, False),
    ]:
        for i, advert in enumerate(host_adverts):
            first = text_gen.text(40)
            second = text_gen.text(50)
            pages.append(
                (
                    f"https://{host}/{i}",
                    f"<div><p>{first}<h5>{advert}</h5><p>{second}</div>",
                )
            )
            texts.append(
                "\n".join([first, second] if is_repeated else [first, advert, second])
            )
    assert run_extraction(spark, pages, shard_pages=20) == texts


def test_detects_shared_ngrams_in_distinct_blocks_across_host_shards(spark):
    text_gen, pages, texts = TextGenerator(), [], []
    for i, advert in enumerate([text_gen.text(12) for _ in range(129)] * 2):
        first = text_gen.text(40)
        second = text_gen.text(50)
        pages.append(
            (
                f"https://example.org/{i}",
                f"<div><p>{first}<h5>{advert} {i}</h5><p>{second}</div>",
            )
        )
        texts.append(f"{first}\n{second}")
    assert run_extraction(spark, pages) == texts


def test_detects_every_minimum_length_repeat_across_host_shards(spark):
    """Eight of ten words is exactly the boilerplate threshold, so missing one repeat would keep all adverts."""
    text_gen, pages, texts = TextGenerator(), [], []
    for length in (7, 8):
        for i in range(120):
            ngram = " ".join(f"offer{i % 60}-{pos}" for pos in range(length))
            first = text_gen.text(40)
            advert = f"from{i} {ngram} to{i}"
            second = text_gen.text(50)
            pages.append(
                (
                    f"https://{length}.example/{i}",
                    f"<div><p>{first}<h5>{advert}</h5><p>{second}</div>",
                )
            )
            texts.append(
                "\n".join([first, second] if length == 8 else [first, advert, second])
            )
    assert run_extraction(spark, pages, shard_bytes=1500) == texts


def test_host_sharding_adds_little_shuffle_overhead(spark):
    text_gen = TextGenerator()
    rows = [
        (page_id, f"https://example.org/{page_id}", f"<p>{text_gen.text(2000)}")
        for page_id in range(100)
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    unsharded_bytes = measure_shuffle_bytes(spark, lambda: extract_main_text(pages))
    sharded_bytes = measure_shuffle_bytes(
        spark, lambda: extract_main_text(pages, Settings(shard_pages=10))
    )
    assert sharded_bytes < 1.5 * unsharded_bytes


def test_heavily_duplicated_page_does_not_mask_site_boilerplate(spark):
    pages, texts = make_site(
        "<div><h1>{title}</h1><p>{notice}<h5>{advert}</h5>{body}</div>", 12
    )
    assert (
        run_extraction(spark, pages + pages[:1] * 400, shard_pages=10)
        == texts + texts[:1] * 400
    )


def test_results_are_independent_of_shard_size(spark):
    pages = [
        page
        for n_pages, layout in enumerate(LAYOUTS.values(), 4)
        for page in make_site(layout, n_pages)[0]
    ]
    url, first_html = pages[0]
    pages += [(url, f"{first_html}<footer>{'seen ' * i}</footer>") for i in range(12)]
    pages += [(url, markup) for markup in (None, "", "", "a", "<nav>x</nav>")]
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    unsharded, sharded = (
        sorted(extract_main_text(pages_df, Settings(shard_pages=size)).collect())
        for size in (1000, 2)
    )
    assert sharded == unsharded and any(row.repeated_chars for row in unsharded)


def test_duplicate_and_near_duplicate_pages_keep_article_text(spark):
    (page,), (text,) = make_site(LAYOUTS["opaque"], 1)
    assert run_extraction(spark, [page] * 30) == [text] * 30
    pages, texts = make_site(LAYOUTS["opaque"], 20)
    assert run_extraction(spark, pages * 4, shard_pages=20) == texts * 4
    body = TextGenerator().text()
    versions = [
        (None, f"<article><p>{body}<p>version {i}</article>") for i in range(10)
    ]
    assert run_extraction(spark, versions) == [
        f"{body}\nversion {i}" for i in range(10)
    ]


def test_handles_null_empty_duplicate_and_large_pages_and_empty_input(spark):
    long_text = TextGenerator().text(400_000)
    rows = [
        (None, None, None),
        (1, "a", ""),
        (2, "b", "<nav>x</nav>"),
        (3, "::", "é"),
        (3, "::", "é"),
        (4, "c", long_text),
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA)
    actual = (
        extract_main_text(pages)
        .select("page_id", "text", "n_chars")
        .orderBy("page_id")
        .collect()
    )
    assert actual == [
        (None, "", 0),
        (1, "", 0),
        (2, "", 0),
        (3, "é", 1),
        (3, "é", 1),
        (4, long_text, len(long_text)),
    ]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_returns_article_for_each_sample_page(spark, medium_data):
    def extract_article(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_corpus(spark, medium_data, "pages").collect()
    expected = {page.page_id: (page.url, extract_article(page.html)) for page in pages}
    assert {
        row.page_id: (row.url, row.text)
        for row in queries.page_texts(spark, medium_data).collect()
    } == expected
