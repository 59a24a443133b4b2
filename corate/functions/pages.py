"""Column expressions that extract fields from catalogue page HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.functions import markup
from corate.functions.arrays import bind_once, make_struct
from corate.functions.numbers import DECIMAL_PATTERN

# CSS classes and labels that identify the fields on a catalogue page.
TITLE_BLOCK_CLASS = "h1-title"
TITLE_CLASSES = "title-name h1_bold_none"
ENGLISH_TITLE_CLASSES = "title-english title-inherit"
SCORE_CLASS = "score-label"
GENRE_LABELS = ("Genres:", "Genre:")


def has_title_block(html: Column) -> Column:
    """Check whether a page has a title block, which error pages lack. Much cheaper than extracting its fields."""
    has_block = F.exists(
        markup.split_markup(html),
        lambda raw: markup.has_class(raw, "div", TITLE_BLOCK_CLASS),
    )
    return F.when(html.contains(TITLE_BLOCK_CLASS), has_block).otherwise(False)


def page_fields(html: Column) -> Column:
    """Return a struct of ``title``, ``title_english``, ``avg_score`` and ``genres``; null without a title block."""

    def extract_fields(nodes: Column) -> Column:
        def build_struct(title_block: Column) -> Column:
            fields = make_struct(
                title=markup.extract_text(
                    markup.find_first_element(
                        title_block, "h1", TITLE_CLASSES, exactly=True
                    )
                ),
                title_english=markup.extract_text(
                    markup.find_first_element(
                        title_block, "p", ENGLISH_TITLE_CLASSES, exactly=True
                    )
                ),
                avg_score=_score(nodes),
                genres=_extract_genres(nodes),
            )
            return F.when(F.isnotnull(title_block), fields)

        return bind_once(
            markup.find_first_element(nodes, "div", TITLE_BLOCK_CLASS), build_struct
        )

    return bind_once(markup.parse_nodes(html), extract_fields)


def _score(nodes: Column) -> Column:
    text = markup.extract_text(markup.find_first_element(nodes, "div", SCORE_CLASS))
    return F.coalesce(
        F.regexp_extract(text, rf"(?U)^\s*+({DECIMAL_PATTERN})\s*+\z", 1).try_cast(
            "double"
        ),
        F.lit(0.0),
    )


def _extract_genres(nodes: Column) -> Column:
    def extract_sibling_links(label_index: Column) -> Column:
        links = bind_once(
            markup.get_parent_content(nodes, label_index), markup.link_texts
        )
        return F.when(F.isnotnull(label_index), links).otherwise(F.array())

    return bind_once(markup.find_span(nodes, *GENRE_LABELS), extract_sibling_links)
