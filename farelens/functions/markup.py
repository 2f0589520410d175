"""Extract element text from rendered HTML by `tag.class.class` selector, using only built-in Spark functions.

Pages must be browser-serialized HTML: lower-case tags, double-quoted attributes and closed elements.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelens.functions.columns import evaluate_once, column, aliased_columns
from farelens.functions.text import replace_each, strip

# HTML entities in serialized text. The ampersand comes last to avoid double decoding.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&nbsp;", "\xa0"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&amp;", "&"),
]
# HTML elements without an end tag, and those whose content is plain text even if it looks like markup.
VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"
RAW_TEXT_TAGS = "iframe|noembed|noframes|script|style|xmp"

_TAG_NAME_END = r"(?=[\s/>])"
_TAG_REST = r'(?>[^>"]*(?:"[^"]*"[^>"]*)*+)>'
_ANY_TAG = rf"<[/!?]?[A-Za-z]{_TAG_REST}"
_COMMENT = r"<!--.*?(?:-->|\z)"
_RAW_TEXT = (
    rf"<(?<raw>{RAW_TEXT_TAGS}){_TAG_NAME_END}{_TAG_REST}(?<text>.*?)(?:</\k<raw>>|\z)"
)
_MARKUP = f"{_COMMENT}|{_RAW_TEXT}|{_ANY_TAG}"
_CLASS_ATTR_PREFIX = r'(?:\s++(?!class=)[^\s=>]++(?:="[^"]*+")?+)*+\s++class="'

# Nested matches are rare, so look this many matches ahead for an end tag before scanning the rest of the page.
_MAX_LOOKAHEAD_MATCHES = 4
_MAX_SAME_TAG_DEPTH = 8


def selector_pattern(selector: Column) -> Column:
    """Build the regex that `select_texts` uses to split a page for this selector."""
    classes = F.regexp_extract(selector, r"\..*", 0)
    class_lookaheads = F.regexp_replace(
        classes, r"\.([^.]+)", r'(?=(?:[^"]*?\\s)?\\Q$1\\E[\\s"])'
    )
    tag = F.substring_index(selector, ".", 1)
    return _segment_pattern(
        F.format_string(rf"<\Q%s\E{_CLASS_ATTR_PREFIX}%s", tag, class_lookaheads)
    )


def select_texts(
    html: Column, selector: Column, patterns: Mapping[str, str] | None = None
) -> Column:
    """Return the trimmed text of every matching element, in document order. Null HTML has no elements.

    The page is split before each matching start tag. An element ends at the next end tag with the same name,
    unless it contains elements of that name, in which case start and end tags are balanced to any depth.

    Spark recompiles a regex whenever it differs from the previous row's. `patterns` maps selectors to their
    precomputed `selector_pattern`; these are compiled only once per task.
    """
    tag = F.substring_index(selector, ".", 1)
    leaf_pattern = rf"(?s)\A(?:<(?:{VOID_TAGS})\s{_TAG_REST}|{_leaf_element_pattern()})"

    def extract_texts(segments: Column) -> Column:
        def extract_text(segment: Column, index: Column) -> Column:
            lookahead, rest = (
                F.array_join(F.slice(segments, index + 1, n), "")
                for n in (_MAX_LOOKAHEAD_MATCHES, F.size(segments))
            )
            leaf = F.regexp_extract(segment, leaf_pattern, 0)
            nested = F.coalesce(
                _balanced_element(lookahead, tag), _balanced_element(rest, tag), rest
            )
            return _plain_text(
                evaluate_once(
                    leaf, lambda match: F.when(match != "", match).otherwise(nested)
                )
            )

        return F.transform(segments, extract_text)

    def extract_segments(padded: Column) -> Column:
        whole_match = F.lit(0)
        cases = F.when(selector.isNull(), None)
        for known_selector, pattern in (patterns or {}).items():
            cases = cases.when(
                selector == known_selector,
                F.regexp_extract_all(padded, F.lit(pattern), whole_match),
            )
        return cases.otherwise(
            F.regexp_extract_all(padded, selector_pattern(selector), whole_match)
        )

    return evaluate_once(_split_segments(html, extract_segments), extract_texts)


def extract_elements_with_classes(html: Column | str) -> Column:
    """Return the `tag`, sorted `classes` and `text` of each element that has classes.

    Elements whose own tag is nested more than `_MAX_SAME_TAG_DEPTH` deep inside them are skipped as page layout.
    """

    def parse_element(element: Column) -> Column:
        classes = F.split(
            F.regexp_extract(element, rf'\A<[^\s/>]++{_CLASS_ATTR_PREFIX}([^"]*+)', 1),
            r"\s+",
        )
        fields = aliased_columns(
            tag=F.regexp_extract(element, r"\A<([^\s/>]+)", 1),
            classes=F.sort_array(F.array_except(classes, F.lit([""]))),
            text=_plain_text(element),
        )
        return F.struct(*fields)

    content = other_content = (
        rf"(?:[^<]++|(?!</?\k<name>{_TAG_NAME_END})(?:{_ANY_TAG}|<))*+"
    )
    for _ in range(_MAX_SAME_TAG_DEPTH):
        content = rf"{other_content}(?:<\k<name>{_TAG_REST}{content}</\k<name>>{other_content})*+"
    element_pattern = rf"<(?<name>[a-z][^\s/>]*+){_TAG_REST}{content}</\k<name>>"
    visible_html = F.regexp_replace(column(html), f"(?s){_COMMENT}|{_RAW_TEXT}", "")
    pattern = rf"(?s)(?!<(?:{VOID_TAGS})\s)(?=<[^\s/>]++{_CLASS_ATTR_PREFIX})(?=({element_pattern})){_ANY_TAG}"
    return F.transform(
        F.regexp_extract_all(visible_html, F.lit(pattern)), parse_element
    )


def _content_before_pattern(boundary: str) -> str:
    """Build a regex for text and complete markup tokens up to the first tag matching `boundary`."""
    return rf"(?>[^<]*(?:(?!{boundary})(?:</|{_MARKUP}|<)[^<]*)*+)"


def _leaf_element_pattern() -> str:
    """Build a regex for an element that has no descendant with the same tag name."""
    return (
        rf"<(?<name>[a-z][^\s/>]*+){_TAG_REST}"
        + _content_before_pattern(rf"</?\k<name>{_TAG_NAME_END}")
        + r"</\k<name>>"
    )


def _segment_pattern(boundary: Column) -> Column:
    return F.format_string(
        rf"(?s)\G(?:{_ANY_TAG})?+{_content_before_pattern('%s')}", boundary
    )


def _split_segments(markup: Column, split_fn: Callable[[Column], Column]) -> Column:
    segments = split_fn(F.concat_ws("", F.lit(" "), markup))
    # The leading space guarantees that the first segment precedes any boundary, so it can be dropped.
    return F.filter(segments, lambda segment, index: (index > 0) & (segment != ""))


def _split_before_tag(markup: Column, boundary: Column) -> Column:
    """Split markup into segments that each start with a tag matching the `boundary` regex."""
    return _split_segments(
        markup,
        lambda padded: F.regexp_extract_all(
            padded, _segment_pattern(boundary), F.lit(0)
        ),
    )


def _balanced_element(markup: Column, tag: Column) -> Column:
    """Return the element at the start of `markup`, or null if its matching end tag is not found."""

    def track_depth(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.startswith("</"), -1).otherwise(1)
        return F.when(acc["depth"] == 0, acc).otherwise(
            F.struct(*aliased_columns(depth=depth, length=acc["length"] + 1))
        )

    def scan_to_end_tag(segments: Column) -> Column:
        def finish(acc: Column) -> Column:
            return F.when(
                acc["depth"] == 0, F.array_join(F.slice(segments, 1, acc["length"]), "")
            )

        return F.aggregate(
            F.slice(segments, 2, F.size(segments)),
            F.expr("struct(1 AS depth, 0 AS length)"),
            track_depth,
            finish,
        )

    return evaluate_once(
        _split_before_tag(markup, F.format_string(rf"</?\Q%s\E{_TAG_NAME_END}", tag)),
        scan_to_end_tag,
    )


def _plain_text(content: Column) -> Column:
    return strip(
        replace_each(F.regexp_replace(content, f"(?s){_MARKUP}", "${text}"), ENTITIES)
    )
