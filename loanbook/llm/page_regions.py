"""Detect boilerplate and the main content region of an HTML page using markup and text heuristics."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

from loanbook.llm.html_blocks import CONTENT, HEADER, HEADINGS, Block, Element

# English-language patterns that indicate boilerplate: comment section headings, inset labels and site notices.
COMMENTS_HEADING = re.compile(
    r"(?i)(?:\d+ |reader |user )?comments(?: \(\d+\))?|\d+ (?:comment|replies|responses)|leave a (?:comment|reply)"
)
INSET_LABEL = re.compile(
    r"(?i)(?:advertisement|sponsored(?: content| links)?|related(?: articles| links| posts| stories)?"
    r"|read (?:more|next)|most (?:popular|read)|you (?:may|might) also like|share this(?: \w+)?):?"
)
NOTICE = re.compile(
    r"(?i)©|(?:\(c\)|copyright) \d{4}|all rights reserved|uses? cookies"
)
# Insets and notices must have fewer characters than this.
SHORT_TEXT_CHARS = 300
MAX_TREE_STEPS = 8

# Score multiplier, applied once each for text in marked content, in an article, and next to the title.
_HINT_FACTOR = 4
# Maximum length of the author name that starts a comment, and maximum distance in blocks from a title to its text.
_NAME_CHARS, _LEAD_BLOCKS = 40, 3
_TEXT_TAGS = HEADINGS | {"p", "pre", "blockquote"}
_PAGE_TAGS = ("", "html", "body")
_LIST_TAGS = frozenset("dd dl dt li ol tbody tr ul".split())


def find_boilerplate(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return elements with boilerplate hints, insets and comment sections, including their descendants."""
    return _with_descendants(
        {
            *_find_hinted_boilerplate(blocks, elements),
            *_find_insets(blocks, elements),
            *_find_comment_sections(blocks, elements),
        },
        elements,
    )


def find_main_region(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> tuple[set[Element], bool]:
    """Return the elements of the region with the highest text density, and whether it is marked up as content."""
    in_content = _with_descendants(
        {el for el in elements if el.hint == CONTENT}, elements
    )
    in_article = _with_descendants(
        {el for el in elements if el.tag == "article"}, elements
    )
    density, first_blocks = Counter(), {}
    for block in blocks:
        hint_count = (block.box in in_content) + (block.box in in_article)
        score = len(block.text) * (1 - block.link_share) * _HINT_FACTOR**hint_count
        ancestors = islice(_iter_self_and_ancestors(block.box), MAX_TREE_STEPS)
        containers = (
            el
            for el in ancestors
            if el.tag not in _TEXT_TAGS and el.tag not in _LIST_TAGS
        )
        for container, weight in zip(containers, (1.0, 0.5)):
            density[container] += score * weight
            first_block = first_blocks.setdefault(container, block)
            # Skip the parent if the text starts with a likely author name, or a long thread would outscore any article.
            if (
                len(first_block.text) < _NAME_CHARS
                and first_block.box.tag not in HEADINGS
            ):
                break
    if not density:
        return set(), False

    for title_parent in {
        block.box.parent
        for block in blocks
        if block.box.tag == "h1" and not block.link_share
    }:
        density[title_parent] *= _HINT_FACTOR
    path_to_root = list(_iter_self_and_ancestors(max(density, key=density.get)))
    content_roots = [el for el in path_to_root if el.tag == "article"] or [
        el for el in path_to_root if el.hint == CONTENT
    ]
    region = _with_descendants(
        _expand_to_similar_siblings(
            (content_roots or path_to_root)[0], blocks, elements
        ),
        elements,
    )
    if not any(el.tag == "h1" for el in region):
        region |= _find_title_and_lead(blocks, region)
    return (
        region
        if content_roots
        else region - _find_elements_before_title(blocks, region)
    ), bool(content_roots)


def _find_hinted_boilerplate(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Iterator[Element]:
    """Return the elements whose tag or names mark them as boilerplate.

    An article's own header is excluded. So are wrappers like `<div class="sidebar-left">` or a page-wide form,
    which are identified by containing `<main>`, or the title and most of the paragraph text.
    """
    root = elements[0]
    paragraph_chars = _sum_by_subtree(
        ((block.box, len(block.text)) for block in blocks if block.box.tag == "p"),
        elements,
    )
    title_counts = _sum_by_subtree(
        ((block.box, 1) for block in blocks if block.box.tag == "h1"), elements
    )
    first_h2_counts = _sum_by_subtree(
        islice(((block.box, 1) for block in blocks if block.box.tag == "h2"), 1),
        elements,
    )
    main_counts = _sum_by_subtree(
        ((el, 1) for el in elements if el.tag == "main"), elements
    )
    content_counts = _sum_by_subtree(
        ((el, 1) for el in elements if el.hint == CONTENT), elements
    )
    in_article = _with_descendants(
        {el for el in elements if el.tag == "article"}, elements
    )

    def has_article_content(el: Element) -> bool:
        if el.hint == HEADER:
            return (
                el in in_article
                or el.parent.hint == CONTENT
                and title_counts[el] == title_counts[root] == 1
            )
        if 2 * paragraph_chars[el] <= paragraph_chars[root]:
            return False
        if title_counts[root]:
            return el in title_counts
        # Sidebars often start with an `<h2>` too, so only treat it as the title given further evidence.
        may_be_wrapper = content_counts[el] == content_counts[root] and (
            el in content_counts or el.tag in ("article", "form")
        )
        return (
            may_be_wrapper
            and el in first_h2_counts
            and paragraph_chars[el] >= SHORT_TEXT_CHARS
        )

    return (
        el
        for el in elements
        if el.hint not in (None, CONTENT)
        and el not in main_counts
        and not has_article_content(el)
    )


def _find_insets(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Iterator[Element]:
    """Yield labels like "Advertisement", and small elements that start with one or contain a form field."""
    labels = {
        block.box
        for block in blocks
        if block.box.tag != "h1" and INSET_LABEL.fullmatch(block.text)
    }
    candidates = labels | {el for el in elements if el.has_field}
    if candidates:
        char_counts = _sum_by_subtree(
            ((block.box, len(block.text)) for block in blocks), elements
        )
        title_parents = {block.box.parent for block in blocks if block.box.tag == "h1"}
        first_child = {
            el.parent: el for el in reversed(elements[1:]) if el in char_counts
        }
        for el in candidates | {
            parent for parent, child in first_child.items() if child in labels
        }:
            if (
                char_counts[el] < min(SHORT_TEXT_CHARS, char_counts[elements[0]] / 2)
                and el.hint != CONTENT
                and el not in title_parents
            ):
                yield el


def _find_comment_sections(
    blocks: Sequence[Block], elements: Sequence[Element]
) -> Iterator[Element]:
    """Yield comment headings with the siblings in their section, and untitled nested articles that have a footer."""
    in_article = _with_descendants(
        {el for el in elements if el.tag == "article"}, elements
    )
    articles_with_footer = {
        el.parent
        for el in elements
        if el.tag == "footer" and el.parent.tag == "article"
    }
    if nested_articles := [
        el for el in articles_with_footer if el.parent in in_article
    ]:
        title_counts = _sum_by_subtree(
            ((block.box, 1) for block in blocks if block.box.tag in ("h1", "h2")),
            elements,
        )
        yield from (el for el in nested_articles if el not in title_counts)

    headings = [
        block.box
        for block in blocks
        if block.box.tag in HEADINGS and COMMENTS_HEADING.fullmatch(block.text)
    ]
    if headings:
        block_counts = _sum_by_subtree(((block.box, 1) for block in blocks), elements)
        section_starts = {
            _find_outermost_wrapper(el, block_counts): el.tag
            for el in headings
            if el.tag != "h1"
        }
        open_sections: dict[Element | None, str] = {}
        for el in elements:
            if el in section_starts:
                open_sections[el.parent] = section_starts[el]
            elif el.tag in HEADINGS and el.tag <= open_sections.get(el.parent, ""):
                del open_sections[el.parent]
            if el.parent in open_sections:
                yield el


def _expand_to_similar_siblings(
    seed: Element, blocks: Sequence[Block], elements: Sequence[Element]
) -> set[Element]:
    """Return `seed` and the siblings that continue its text.

    Siblings match by tag and classes or, if `seed` contains a single block, by wrapper structure.
    """
    if seed.tag == "article":
        return {seed}
    matches = {seed}
    if seed.classes or seed.tag == "section":
        matches |= {
            el
            for el in elements
            if (el.parent, el.tag, el.classes) == (seed.parent, seed.tag, seed.classes)
        }
    block_counts = _sum_by_subtree(((block.box, 1) for block in blocks), elements)
    seed_wrapper = _find_outermost_wrapper(seed, block_counts)
    if (
        block_counts[seed] == 1
        and seed_wrapper.parent
        and seed_wrapper.parent.tag not in _PAGE_TAGS
    ):
        wrapper_pairs = (
            (_find_outermost_wrapper(block.box, block_counts), block.box)
            for block in blocks
        )
        signatures = {
            el: (el.parent, el.tag, el.classes, inner.tag, inner.depth)
            for el, inner in wrapper_pairs
        }
        matches |= {
            el
            for el, signature in signatures.items()
            if signature == signatures[seed_wrapper]
        }
    return matches


def _find_title_and_lead(blocks: Sequence[Block], region: set[Element]) -> set[Element]:
    """Return the title just before a region and the lead elements between them.

    A lead is only allowed if the region does not start with a heading.
    """
    start = next(i for i, block in enumerate(blocks) if block.box in region)
    lookback = 1 if blocks[start].box.tag in HEADINGS else _LEAD_BLOCKS
    for i in reversed(range(max(start - lookback, 0), start)):
        if blocks[i].link_share:
            break
        if blocks[i].box.tag == "h1":
            return {block.box for block in blocks[i:start]}
    return set()


def _find_elements_before_title(
    blocks: Sequence[Block], region: set[Element]
) -> set[Element]:
    """Return the elements of a region that end before its title, unless they contain most of its text."""
    region_blocks = [block for block in blocks if block.box in region]
    title_index = next(
        (i for i, block in enumerate(region_blocks) if block.box.tag == "h1"), 0
    )
    before = region_blocks[:title_index]
    after = region_blocks[title_index:]
    if sum(len(block.text) for block in before) > sum(
        len(block.text) for block in after
    ):
        return set()
    return {block.box for block in before} - {block.box for block in after}


def _iter_self_and_ancestors(el: Element | None) -> Iterator[Element]:
    while el:
        yield el
        el = el.parent


def _find_outermost_wrapper(el: Element, block_counts: Counter) -> Element:
    while el.parent and block_counts[el.parent] == 1:
        el = el.parent
    return el


def _with_descendants(roots: set[Element], elements: Sequence[Element]) -> set[Element]:
    for el in elements:
        if el.parent in roots:
            roots.add(el)
    return roots


def _sum_by_subtree(
    values: Iterable[tuple[Element, int]], elements: Sequence[Element]
) -> Counter:
    """Sum the values over each element's subtree, omitting elements whose subtree has none."""
    totals = Counter()
    for el, value in values:
        totals[el] += value
    for el in reversed(elements):
        if el in totals:
            totals[el.parent] += totals[el]
    return totals
