"""Extract the main text of web pages using the line-block distribution algorithm (Chen Xin, 2010).

With the markup stripped, a page is a sequence of text lines and blank lines. Line lengths are summed over a sliding
window; the article starts where that sum rises sharply and ends where it drops to zero.

The algorithm was designed for hand-indented pages, where stripping the markup leaves blank lines. Minified pages have
none, so lines are derived from the tags instead: each block becomes a line, and blank lines are inserted for
container boundaries, menus and other boilerplate.
"""

import html
import re
from collections import Counter
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.tasks import apply_text_udf

WINDOW_LINES = 3
MIN_WINDOW_CHARS = 80
# A secondary text run is included in the article if it scores at least this fraction of the primary run's score.
MIN_SECONDARY_RUN_RATIO = 0.6
HEADLINE_BONUS = 3
MAX_LINK_DENSITY = 0.7
MIN_MARKED_TEXT_RATIO = 0.3

# Matches comments and non-text elements. An unclosed one extends to the end of the page, as in a browser.
NON_TEXT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\z)"
TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"<]*+"|=\s*+'[^'<]*+'|[^>])*+)|[!?/][^>]*+)>?"""
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})(?<=[0-9]{8})[0-9]*+")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header label menu nav select svg template".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PARAGRAPH_TAGS
    | frozenset("aside br dl figure footer form header hr nav ol table tr ul".split())
)
# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu breadcrumb pagination pager toolbar topbar header masthead banner footer contentinfo
    copyright legal sidebar aside complementary widget related recommended trending teaser notice alert cookie consent
    gdpr disclaimer popup modal dialog ad advert advertisement advertising sponsor sponsored promo newsletter subscribe
    form signup login search share sharing social byline meta tags comment reply replies discussion
    """.split())
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)[\d ]*+(?:comments?|replies|kommentare|commentaires|comentarios)[\d ():]*+"
)
ARTICLE_NAMES = frozenset("article content entry post story".split())
# Names containing these words (e.g. "has-sidebar") describe a layout or topic rather than the element itself.
CLASS_MODIFIERS = frozenset("has with without no tag category".split())


class ElementContext(NamedTuple):
    """Parsing context that an open element applies to the text inside it.

    ``home`` is the id of its container and ``outer`` the id of the parent container. ``standing`` is the content
    level: 2 inside an element marked as an article, 1 inside the main element, and 0 otherwise. ``is_story`` is set
    if the element's tag or names suggest article or main content. ``is_furniture`` flags boilerplate.
    """

    tag: str = ""
    home: int = 0
    outer: int = 0
    standing: int = 0
    is_story: bool = False
    is_furniture: bool = False
    is_link: bool = False
    is_headline: bool = False


class Line(NamedTuple):
    """The text of one block (empty if it was stripped) and the context of its enclosing element."""

    text: str = ""
    within: ElementContext = ElementContext()


def extract_main_text(
    pages_df: DataFrame, window: int = WINDOW_LINES, surge: int = MIN_WINDOW_CHARS
) -> DataFrame:
    """Add a ``text`` column with the article blocks of each full ``html`` page, newline-separated in page order.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null, empty and
    boilerplate-only pages yield an empty string. Malformed markup is parsed leniently, in time linear in the page
    size. Rows are processed independently without a shuffle, so duplicates are preserved. Scripts and styles are
    removed in the JVM, before the page is sent to Python.
    """
    if window < 1 or surge < 1:
        raise ValueError("window and surge must be positive")
    markup = F.regexp_replace("html", NON_TEXT_PATTERN, "")
    return pages_df.withColumn(
        "text",
        apply_text_udf(
            lambda page: _extract_page_text(page, window, surge), "string", markup
        ),
    )


def find_dense_runs(line_lengths: list[int], window: int, surge: int) -> list[range]:
    """Return the line ranges of dense text runs, given the length of every line.

    Runs are separated by empty windows. A run is dense if one of its windows has at least ``surge`` characters, or
    the largest window sum if that is lower. Each run starts at its first non-empty window, so a short heading stays
    with its article.
    """
    prefix_sums = [0, *accumulate(line_lengths + [0] * window)]
    window_sums = [
        prefix_sums[start + window] - prefix_sums[start]
        for start in range(len(line_lengths) + 1)
    ]
    gaps = [
        -1,
        *(start for start, window_sum in enumerate(window_sums) if window_sum == 0),
    ]
    runs = [
        range(gap + 1, next_gap)
        for gap, next_gap in zip(gaps, gaps[1:])
        if next_gap > gap + 1
    ]
    threshold = min(surge, max(window_sums))
    return [run for run in runs if max(window_sums[run.start : run.stop]) >= threshold]


def _extract_page_text(markup: str, window: int, surge: int) -> str:
    def find_runs(use_name_hints: bool) -> list[list[Line]]:
        lines = _layout_lines(_strip_markup(markup, use_name_hints), window)
        spans = find_dense_runs([len(line.text) for line in lines], window, surge)
        return [
            [line for line in lines[span.start : span.stop] if line.text]
            for span in spans
        ]

    # A form or misleading name wrapping the whole page marks everything as boilerplate. If nothing is found, retry
    # without name hints and accept only runs that have a headline plus other text.
    runs = find_runs(True) or [
        run for run in find_runs(False) if len(run) > 1 and _has_headline(run)
    ]
    return (
        "\n".join(
            line.text for run in _select_article_runs(runs, surge) for line in run
        )
        if runs
        else ""
    )


def _select_article_runs(runs: list[list[Line]], surge: int) -> list[list[Line]]:
    """Return the primary run, other runs in its container, and runs with a comparable score.

    A run with a headline and two full paragraphs takes priority regardless of score. In that case, runs outside its
    container are excluded.
    """

    def score_run(run: list[Line]) -> int:
        return sum(len(line.text) for line in run) * (
            HEADLINE_BONUS if _has_headline(run) else 1
        )

    headline_runs = [
        run
        for run in runs
        if _has_headline(run) and sum(len(line.text) >= surge for line in run) > 1
    ]
    primary_run = max(headline_runs or runs, key=score_run)
    container_id = max(primary_run, key=lambda line: len(line.text)).within.home
    min_score = MIN_SECONDARY_RUN_RATIO * score_run(primary_run)

    def is_article_run(run: list[Line]) -> bool:
        is_comparable = score_run(run) >= min_score and (
            not headline_runs or run[0].within.outer == container_id
        )
        return is_comparable or any(line.within.home == container_id for line in run)

    return list(filter(is_article_run, runs))


def _has_headline(lines: list[Line]) -> bool:
    return any(line.within.is_headline for line in lines)


def _layout_lines(blocks: list[Line], window: int) -> list[Line]:
    """Convert blocks to lines, inserting blank lines where the markup separates two blocks.

    If the page marks up its article, text outside it is treated as boilerplate. A container that has a single block,
    or is nested in the middle of another container's text, is merged into its parent.
    """
    content_level = _select_content_level(blocks)
    block_counts = Counter(block.within.home for block in blocks if block.text)
    last_block_index = {
        block.within.home: index for index, block in enumerate(blocks) if block.text
    }
    lines = []
    prev_context = ElementContext()
    n_stripped = 0
    for index, (text, context) in enumerate(blocks):
        if (
            lines
            and context.tag in ("h2", "h3", "h4")
            and COMMENTS_HEADING_PATTERN.fullmatch(text)
        ):
            break
        if not text or context.standing < (
            min(content_level, 1) if context.is_headline else content_level
        ):
            n_stripped += 1
            continue
        is_nested = (
            0 < context.outer == prev_context.home
            and last_block_index.get(context.outer, 0) > index
        )
        if (is_nested or block_counts[context.home] == 1) and context.standing < 2:
            context = context._replace(home=context.outer)
        if context.home == prev_context.home:
            # Cap the gap within a container so that an inline ad does not end the article.
            n_blank_lines = min(n_stripped, window - 1) if context.home else n_stripped
        else:
            n_blank_lines = (
                n_stripped
                if prev_context.is_headline and not context.is_headline
                else window
            )
        lines += [Line()] * n_blank_lines + [Line(text, context)]
        prev_context, n_stripped = context, 0
    return lines


def _select_content_level(blocks: list[Line]) -> int:
    """Return the most specific content level that contains a headline or a large enough share of the text.

    Article markup alone is not sufficient, because teasers are marked as articles too.
    """
    for level in (2, 1):
        marked_blocks = [
            block for block in blocks if block.text and block.within.standing >= level
        ]
        marked_chars, total_chars = (
            sum(len(block.text) for block in group) for group in (marked_blocks, blocks)
        )
        if marked_chars > MIN_MARKED_TEXT_RATIO * total_chars or _has_headline(
            marked_blocks
        ):
            return level
    return 0


def _strip_markup(markup: str, use_name_hints: bool) -> list[Line]:
    """Parse markup into one line per text block, leaving boilerplate and link-heavy blocks blank."""
    blocks: list[Line] = []
    fragments: list[Line] = []
    stack = [ElementContext()]
    open_counts = Counter()
    container_ids = {}
    id_counter = count(1)

    def flush_block() -> None:
        if non_blank := [
            fragment for fragment in fragments if not fragment.text.isspace()
        ]:
            content = [
                fragment for fragment in fragments if not fragment.within.is_furniture
            ]
            text = " ".join("".join(fragment.text for fragment in content).split())
            link_chars = sum(
                len(" ".join(fragment.text.split()))
                for fragment in content
                if fragment.within.is_link
            )
            context = non_blank[0].within
            is_menu = link_chars > MAX_LINK_DENSITY * len(text) and not (
                context.is_headline and context.standing
            )
            blocks.append(Line("" if is_menu else text, context))
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            closed_tag = stack.pop().tag
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    parts = [
        *TAG_PATTERN.split(LONG_CHAR_REF_PATTERN.sub(r"&#0\1", markup)),
        None,
        None,
        None,
    ]
    for text, closing_slash, tag_name, attributes in zip(
        parts[0::4], parts[1::4], parts[2::4], parts[3::4]
    ):
        if text := html.unescape(text):
            fragments.append(Line(text, stack[-1]))
        tag = (tag_name or "").lower()
        if tag in BLOCK_TAGS:
            flush_block()
        if closing_slash:
            close_tag(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            if tag in BLOCK_TAGS:
                close_tag("p")
            if tag == stack[-1].tag and tag in ("a", "dd", "dt", "li", "td"):
                close_tag(tag)
            element, sibling_key = _open_element(
                stack[-1], tag, attributes, use_name_hints
            )
            if tag in CONTAINER_TAGS and tag != "body" and stack[-1].standing < 2:
                container_id = (
                    container_ids.setdefault(sibling_key, next(id_counter))
                    if sibling_key
                    else next(id_counter)
                )
                element = element._replace(home=container_id, outer=stack[-1].home)
            stack.append(element)
            open_counts[tag] += 1
    flush_block()
    return blocks


def _open_element(
    parent: ElementContext, tag: str, attributes: str, use_name_hints: bool
) -> tuple[ElementContext, tuple | None]:
    """Return the context for a start tag, and an optional key that groups similar siblings into one container."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words_per_name = [
        {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    ]
    words = {
        tag,
        *(
            word
            for name_words in words_per_name
            if not name_words & CLASS_MODIFIERS
            for word in name_words
        ),
    }
    words |= {word.removesuffix("s") for word in words}

    is_article = tag == "article" or attrs.get("itemprop") == "articleBody"
    is_main = tag == "main" or attrs.get("role") == "main"
    is_content = is_main or not words.isdisjoint(ARTICLE_NAMES)
    boilerplate_hints = {tag} & BOILERPLATE_TAGS | (
        words & BOILERPLATE_NAMES if use_name_hints else set()
    )
    if parent.standing == 2 or parent.is_story or is_content:
        # An article's own header contains its headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_root = tag in ("html", "body")
    element = parent._replace(
        tag=tag,
        standing=max(parent.standing, 2 * is_article, is_main),
        is_story=is_content and not is_root,
        is_furniture=(parent.is_furniture or is_hidden or bool(boilerplate_hints))
        and not (is_main or is_root),
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_headline=parent.is_headline or tag == "h1",
    )
    can_merge_siblings = not is_article and (tag == "section" or "class" in attrs)
    return element, (
        (parent.home, tag, attrs.get("class")) if can_merge_siblings else None
    )
