"""Test parsing of messy catalogue HTML. All pages are synthetic, and some are deliberately malformed."""

import html
import random
import time

import pytest
from pyspark.sql import functions as F

from corate.functions.pages import page_fields, has_title_block
from corate.operators import catalog
from corate.queries import catalog as queries
from corate.queries import streams
from corate.sources.tables import read_table, create_small_df
from tests import odd_tables
from tests.odd_tables import page
from tests.support import rows

TITLE_BLOCK = '<div class="h1-title"></div>'
HEADING_TAG = '<h1 class="title-name h1_bold_none">'
CHARACTER_REFERENCES = "&eacute;&copy2024 &notit; &#x1F600;&#150;&#0;&#xD800;&#99999999999;&#65 &unknown; & &#; &amp;amp;"

UNRESOLVED_PAGES = [
    None,
    "",
    '<div class="h1-title-bar">x</div>',
    '<span class="h1-title">x</span>',
    '<div id="h1-title">x</div>',
    """<div data-class="h1-title" title=' class="h1-title"'>x</div>""",
    f"<!-- {TITLE_BLOCK} -->",
    f"<script>write('{TITLE_BLOCK}')</script>",
]
TITLE_CASES = {
    "text": (page(" A <b>b<br>c</b>\n&amp;amp; &#233;&nbsp;"), " A bc\n&amp; é\xa0"),
    "references": (page(CHARACTER_REFERENCES), html.unescape(CHARACTER_REFERENCES)),
    "hidden": (page("1 < 2<!-- <b> --><style>p{}</style><![spoiler]>!"), "1 < 2!"),
    "outside": (f"{HEADING_TAG}Outside</h1>{TITLE_BLOCK}{HEADING_TAG}After</h1>", ""),
    "nested": (
        f"<DIV CLASS=h1-title><div></div>{HEADING_TAG}First</h1>{HEADING_TAG}Second</h1></DIV>",
        "First",
    ),
    "unclosed": (
        f"<div hidden class='a\th1-title' title='>'></span>{HEADING_TAG}Never <i>closed",
        "Never closed",
    ),
    "classes": (
        '<div class="h1-title"><h1 class="title-name">Other classes</h1></div>',
        "",
    ),
    "exact": (
        f'<div class="h1-title"><h1 class=" title-name  h1_bold_none">No</h1>{HEADING_TAG}Yes</h1></div>',
        "Yes",
    ),
    "long": ("<p>filler</p>" * 20_000 + page("At the very end"), "At the very end"),
}
SCORE_CASES = {
    " 7 ": 7,
    "<b>6</b>.5": 6.5,
    "N/A": 0,
    "": 0,
    "nan": 0,
    "7,5": 0,
    "1_0": 0,
}
GENRE_CASES = {
    "<p><span>Genre:</span><a>One</a></p><p><span>Genres:</span><a>Many</a></p>": [
        "Many"
    ],
    "<div><a>Before</a><br><span>Genres:</span><div><a>Inner</a></div></div><a>Beyond</a>": [
        "Before",
        "Inner",
    ],
    "<p><span>Genres:</span></p><p><span>Genre:</span><a>One</a></p>": [],
    "<p><span>Genres: </span><a>Spaced label</a></p>": [],
    "😀<li><span><span><b>Gen</b>res&#58;</span></span><a>Open<a></a></li><a>Beyond</a>": [
        "Open",
        "",
    ],
    "<div><p><span>Genres:</span><a>Inside</a></div><a>Beyond</a>": ["Inside"],
    "<a>Before</a><div></i><b><u>x</b><span>Genres:</span><a>Inside</a></div>": [
        "Inside"
    ],
}
MALFORMED_HTML = [
    "<p>Wow <![spoiler]> ok</p>",
    "<![ x",
    f"&#{'9' * 5000};",
    '<a href="',
    "<!--",
    "<script>",
    "</",
]


def read(spark, pages: list[str | None]) -> list[dict | None]:
    pages_df = create_small_df(
        spark, list(enumerate(pages)), "number int, html string"
    ).repartition(2)
    parsed_rows = sorted(
        pages_df.select(
            "number", has_title_block(F.col("html")), page_fields(F.col("html"))
        ).collect()
    )
    assert all(
        is_resolved == (fields is not None) for _, is_resolved, fields in parsed_rows
    )
    return [fields and fields.asDict() for _, _, fields in parsed_rows]


def test_parses_complete_and_empty_pages(spark):
    assert read(
        spark, [page("Tides", "8.10", ("Sea", "Drama", "Sea")), TITLE_BLOCK]
    ) == [
        {
            "title": "Tides",
            "title_english": "The Tides",
            "avg_score": 8.1,
            "genres": ["Sea", "Drama", "Sea"],
        },
        {"title": "", "title_english": "", "avg_score": 0.0, "genres": []},
    ]


def test_pages_without_title_block_parse_to_null(spark):
    assert read(spark, UNRESOLVED_PAGES) == [None] * len(UNRESOLVED_PAGES)


def test_parses_titles(spark):
    parsed_pages = read(spark, [markup for markup, _ in TITLE_CASES.values()])
    assert [fields["title"] for fields in parsed_pages] == [
        title for _, title in TITLE_CASES.values()
    ]


def test_parses_scores(spark):
    parsed_pages = read(spark, [page("Title", text) for text in SCORE_CASES])
    assert {
        text: fields["avg_score"] for text, fields in zip(SCORE_CASES, parsed_pages)
    } == SCORE_CASES


def test_parses_genres(spark):
    parsed_pages = read(spark, [TITLE_BLOCK + markup for markup in GENRE_CASES])
    assert {
        markup: fields["genres"] for markup, fields in zip(GENRE_CASES, parsed_pages)
    } == GENRE_CASES


def test_fuzzed_html_does_not_raise(spark):
    rng = random.Random(0)
    valid_page = page("A &amp; B")
    tokens = [
        *MALFORMED_HTML,
        *"<>&#;='\"/ \x00😀",
        TITLE_BLOCK,
        HEADING_TAG,
        *"<span> Genres: </span> <a> </div> &#x class=".split(),
    ]
    fragments = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(1500)]
    parsed_pages = read(
        spark,
        [
            valid_page[: rng.randrange(400)]
            + fragment
            + valid_page[rng.randrange(400) :]
            for fragment in fragments
        ],
    )
    assert 0 < sum(map(bool, parsed_pages)) < len(parsed_pages)


def test_unclosed_tags_do_not_degrade_parse_time(spark):
    def measure_parse_seconds(filler: str) -> float:
        start = time.perf_counter()
        assert read(
            spark, [f"{TITLE_BLOCK}{filler * (1_000_000 // len(filler))}{page('x')}"]
        )[0]
        return time.perf_counter() - start

    baseline_seconds = measure_parse_seconds("<p>x</p>")
    assert all(
        measure_parse_seconds(filler) < 5 * baseline_seconds
        for filler in ("<span>G", "<span>", "<a b=c ", "<div><a>")
    )


def test_batch_and_streaming_queries_tolerate_malformed_html(spark, tmp_path):
    fetches = [
        (n, n, "/item", odd_tables.at(0), 200, page("Tides") + suffix)
        for n, suffix in enumerate(MALFORMED_HTML)
    ]
    odd_tables.write(tmp_path / "item_pages.parquet", "item_pages", fetches)
    expected = [
        (n, "Tides", "The Tides", 7.5, ["Drama"]) for n in range(len(MALFORMED_HTML))
    ]
    for query in (queries.page_metadata, streams.stream_item_catalog):
        assert (
            rows(query(spark, str(tmp_path)), "item_id", *catalog.METADATA_COLUMNS)
            == expected
        )


def test_superseded_fetches_are_not_parsed(spark, odd_dir, monkeypatch):
    def parse_or_raise_if_stale(markup):
        return page_fields(
            F.when(markup.contains("Stale"), F.raise_error("superseded")).otherwise(
                markup
            )
        )

    monkeypatch.setattr(catalog, "page_fields", parse_or_raise_if_stale)
    pages_df = read_table(spark, odd_dir, "item_pages")
    assert rows(catalog.extract_page_metadata(pages_df), "item_id", "title")[0] == (
        1,
        "Newer",
    )
    with pytest.raises(Exception, match="superseded"):
        catalog.streaming_item_catalog(pages_df).collect()
