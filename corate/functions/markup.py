"""Lenient HTML parsing with built-in Spark functions.

A page is tokenised into an array of *nodes*: tags and the text between them. Each node has its ``raw`` markup, its
lower-case ``tag`` such as "div" or "/div", and its decoded ``text``. Comments, declarations, scripts and styles are
single nodes without text. Any string can be parsed: unclosed markup extends to the end of the input, and unmatched
end tags are ignored. Every function here runs in linear time in the number of nodes.
"""

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.functions.arrays import bind_once, index_range, make_struct

_QUOTED_VALUE_PATTERN = r""""[^"]*+"?|'[^']*+'?"""
_NODE_PATTERN = (
    r"(?is)[^<]++|<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1[^>]*+>?|\z)"
    rf"|</?[a-z](?:[^>=]++|=\s*+(?>{_QUOTED_VALUE_PATTERN}|))*+>?|<[!?/][^>]*+>?|<"
)
_NON_CLASS_ATTRIBUTE_PATTERN = (
    rf"(?!class\s*=)[^\s/>=]*+(?>\s*+=\s*+(?>{_QUOTED_VALUE_PATTERN}|[^\s>]*+)|)"
)
_CLASS_ATTRIBUTE_PATTERN = rf"""(?i)^<[^\s/>]++(?:[\s/]++|{_NON_CLASS_ATTRIBUTE_PATTERN})*+class\s*+=\s*+["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
_CHAR_REF_OR_TEXT_PATTERN = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[A-Za-z0-9]*+;?|[^&]++"
# Entity names that are recognised without a trailing semicolon, longest first.
_LEGACY_ENTITY_PATTERN = "|".join(
    sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)
)
# Browsers decode numeric character references from 128 to 159 as Windows-1252.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)
# Elements that have no child nodes.
_LEAF_TAGS = "area base br col embed hr img input link meta script source style track wbr".split()
# Maximum depth of directly nested spans that label matching can distinguish.
_MAX_SPAN_DEPTH = 4


def split_markup(html: Column) -> Column:
    """Tokenise HTML into an array holding each node's raw markup."""
    return F.regexp_extract_all(html, F.lit(_NODE_PATTERN), 0)


def parse_nodes(html: Column) -> Column:
    def parse_node(raw: Column) -> Column:
        is_text = ~raw.startswith("<") | (raw == "<")
        tag = F.when(is_text, "").otherwise(
            F.lower(F.regexp_extract(raw, r"^<(/?[A-Za-z][^\s/<>]*+)", 1))
        )
        return make_struct(
            raw=raw,
            tag=tag,
            text=F.when(is_text, decode_char_references(raw)).otherwise(""),
        )

    return F.transform(split_markup(html), parse_node)


def has_class(raw: Column, tag: str, class_name: str, exactly: bool = False) -> Column:
    """Check whether ``raw`` opens a ``tag`` with ``class_name``; ``exactly`` compares the whole class attribute."""
    class_attr = F.regexp_extract(raw, _CLASS_ATTRIBUTE_PATTERN, 1)
    class_matches = (
        class_attr == class_name
        if exactly
        else F.array_contains(F.split(class_attr, r"\s+"), class_name)
    )
    return raw.contains(class_name) & raw.rlike(rf"(?i)^<{tag}[\s/]") & class_matches


def find_first_element(
    nodes: Column, tag: str, class_name: str, exactly: bool = False
) -> Column:
    """Return the nodes inside the first element matching ``has_class``, or null if there is none."""
    match_position = F.array_position(
        F.transform(
            nodes, lambda node: has_class(node["raw"], tag, class_name, exactly)
        ),
        True,
    )
    return bind_once(
        match_position.cast("int"),
        lambda pos: F.when(pos > 0, _get_element_content(nodes, pos - 1)),
    )


def extract_text(nodes: Column) -> Column:
    """Concatenate the text of ``nodes``, returning an empty string for null."""
    return F.coalesce(F.array_join(nodes["text"], ""), F.lit(""))


def find_span(nodes: Column, *labels: str) -> Column:
    """Return the index of the first span whose full text is a label, or null. Labels are plain text, tried in order."""
    # Each node contributes exactly one "<" to the serialised string, so counting them gives the node index.
    tokens = F.transform(
        nodes,
        lambda n: F.concat(
            F.lit("<"), n["tag"], F.lit(">"), F.translate(n["text"], "<", " ")
        ),
    )
    non_span_tags = "(?:<(?!/?span>)[^>]*+>)*+"

    def find_label_index(serialized: Column, label: str) -> Column:
        label_pattern = non_span_tags.join(label)
        open_pattern = f"(?:<span>{non_span_tags})"
        close_pattern = f"(?:{non_span_tags}</span>)"
        span_patterns = [
            f"{open_pattern}{{{n}}}{label_pattern}{close_pattern}{{{n}}}"
            for n in range(1, _MAX_SPAN_DEPTH + 1)
        ]
        split_parts = F.split(serialized, f"(?=<span>)(?:{'|'.join(span_patterns)})", 2)
        return bind_once(
            split_parts,
            lambda parts: F.when(
                F.size(parts) > 1, F.regexp_count(parts[0], F.lit("<"))
            ),
        )

    return bind_once(
        F.array_join(tokens, ""),
        lambda serialized: F.coalesce(
            *[find_label_index(serialized, label) for label in labels]
        ),
    )


def get_parent_content(nodes: Column, index: Column) -> Column:
    """Return the nodes inside the parent element of the node at ``index``, or all nodes if it has no parent."""

    def scan_backward(state: Column, i: Column) -> Column:
        tag = nodes[i]["tag"]
        skipped_tag = state["skipped"]
        depth = state["depth"]
        is_start_tag = (
            tag.rlike("^[a-z]")
            & ~tag.isin(_LEAF_TAGS)
            & ~nodes[i]["raw"].endswith("/>")
        )
        div_depth = state["n_divs"] - _depth_delta(tag, F.lit("div"))
        # An enclosing div ends the search even while skipping a preceding sibling, as after an unmatched end tag.
        parent = F.when((is_start_tag & (depth == 0)) | (div_depth < 0), i)
        next_depth = F.when(
            depth > 0, depth - _depth_delta(tag, skipped_tag)
        ).otherwise(tag.startswith("/").cast("int"))
        next_skipped_tag = F.when(depth > 0, skipped_tag).otherwise(
            F.substr(tag, F.lit(2))
        )
        next_state = make_struct(
            parent=parent, skipped=next_skipped_tag, depth=next_depth, n_divs=div_depth
        )
        return F.when(F.isnotnull(state["parent"]), state).otherwise(next_state)

    initial_state = make_struct(
        parent=F.lit(None).cast("int"),
        skipped=F.lit(""),
        depth=F.lit(0),
        n_divs=F.lit(0),
    )
    parent_index = F.aggregate(
        F.reverse(index_range(index)), initial_state, scan_backward
    )["parent"]
    return bind_once(
        parent_index,
        lambda parent: F.when(F.isnull(parent), nodes).otherwise(
            _get_element_content(nodes, parent)
        ),
    )


def link_texts(nodes: Column) -> Column:
    """Return the text of every link. Links cannot nest, so an unclosed link ends where the next one starts."""

    def extract_links(anchor_indices: Column) -> Column:
        def extract_link_text(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(anchor_indices, i + 1), F.size(nodes))
            return F.when(
                nodes[start]["tag"] == "a",
                extract_text(F.slice(nodes, start + 1, end - start)),
            )

        return F.array_compact(F.transform(anchor_indices, extract_link_text))

    return bind_once(
        F.filter(index_range(F.size(nodes)), lambda i: nodes[i]["tag"].isin("a", "/a")),
        extract_links,
    )


def decode_char_references(text: Column) -> Column:
    """Decode named and numeric character references. Invalid code points become U+FFFD."""
    entity_map = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")

    def decode_named(token: Column) -> Column:
        def replace_entity(name: Column) -> Column:
            return F.concat(entity_map[name], F.substr(token, F.length(name) + 2))

        candidate_names = F.array(
            F.substr(token, F.lit(2)),
            F.regexp_extract(token, f"^&({_LEGACY_ENTITY_PATTERN})", 1),
        )
        return F.coalesce(
            _first_non_null_result(candidate_names, replace_entity), token
        )

    def decode_numeric(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        unicode_char = F.when(
            is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        ).otherwise("\ufffd")
        cp1252_char = F.substr(F.lit(_CP1252_CHARACTERS), code_point - 127, F.lit(1))
        return F.when(code_point.between(128, 159), cp1252_char).otherwise(unicode_char)

    def decode_token(token: Column) -> Column:
        hex_as_decimal = F.conv(
            F.regexp_extract(token, "^&#[xX]0*+([0-9a-fA-F]{1,6});?$", 1), 16, 10
        )
        digits = F.when(token.rlike("^&#[xX]"), hex_as_decimal).otherwise(
            F.regexp_extract(token, "[0-9]+", 0)
        )
        decoded_char = bind_once(digits.try_cast("int"), decode_numeric)
        return (
            F.when(token.startswith("&#"), decoded_char)
            .when(token.startswith("&"), decode_named(token))
            .otherwise(token)
        )

    tokens = F.regexp_extract_all(text, F.lit(_CHAR_REF_OR_TEXT_PATTERN), 0)
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def _get_element_content(nodes: Column, index: Column) -> Column:
    """Return the nodes after the start tag at ``index``, up to its end tag or that of the enclosing div."""

    def scan_forward(state: Column, node: Column) -> Column:
        depth = state["depth"] + _depth_delta(node["tag"], nodes[index]["tag"])
        div_depth = state["n_divs"] + _depth_delta(node["tag"], F.lit("div"))
        next_state = make_struct(
            depth=depth, n_divs=div_depth, length=state["length"] + 1
        )
        return F.when(is_closed(state), state).otherwise(next_state)

    def is_closed(state: Column) -> Column:
        return F.least(state["depth"], state["n_divs"]) < 0

    initial_state = make_struct(depth=F.lit(0), n_divs=F.lit(0), length=F.lit(0))
    remaining_nodes = F.slice(nodes, index + 2, F.size(nodes))
    length = F.aggregate(
        remaining_nodes,
        initial_state,
        scan_forward,
        lambda state: state["length"] - is_closed(state).cast("int"),
    )
    return F.slice(nodes, index + 2, length)


def _depth_delta(tag: Column, element_name: Column) -> Column:
    return (
        F.when(tag == element_name, 1)
        .when(tag == F.concat(F.lit("/"), element_name), -1)
        .otherwise(0)
    )


def _first_non_null_result(
    values: Column, function: Callable[[Column], Column]
) -> Column:
    return F.get(F.array_compact(F.transform(values, function)), 0)
