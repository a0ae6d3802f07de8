"""Conversion of HTML into weighted lines of text separated by gaps.

Each paragraph, heading or list item becomes a line, and a container of such blocks adds a gap
before and after them. No visible text is dropped here: markup hints only change line weights.
Secondary content, such as an advert, is moved after the main text so that it does not split the
surrounding lines.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

from transitloom.llm import markup_hints as hints

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("article body center div main section td".split())
_LIST_TAGS = set("dl ol ul".split())
_BLOCK_TAGS = {*_CONTAINER_TAGS, *_LIST_TAGS} | set(
    """address aside blockquote caption dd details dialog dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav p pre summary table th tr""".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Maps a start tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    tag: group for group in [("li",), ("dd", "dt"), ("td", "th")] for tag in group
}

_WORD = re.compile(r"\w")
# Marked sections and oversized character references would make the parser raise.
_UNPARSABLE_MARKUP = re.compile(r"<!\[[^<>]*>?|&#[0-9]{100,};?")
_LINE_END, _GAP = "line end", "gap"


class Line(NamedTuple):
    """A block's text and its weighted length. A gap is a line without text."""

    text: str = ""
    length: float = 0.0
    is_headline: bool = False


@dataclass(slots=True)
class _Element:
    """An HTML element with its visible children and a summary of its subtree."""

    tag: str
    attributes: dict[str, str | None]
    children: list["_Element | str"] = field(default_factory=list)
    links: int = 0
    has_blocks: bool = False
    has_headline: bool = False
    has_main: bool = False
    has_plain_words: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._stack = [_Element("html", {})]
        self._open = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            if self._stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        elif tag == "a":
            self.handle_endtag("a")
        self._stack.append(_Element(tag, dict(attrs)))
        self._open[tag] += 1
        if tag in _VOID_TAGS:
            self._close_innermost()

    def handle_endtag(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._close_innermost()

    def handle_data(self, data: str) -> None:
        self._stack[-1].children.append(data)
        self._stack[-1].has_plain_words |= not self._open["a"] and bool(
            _WORD.search(data)
        )

    def root(self) -> _Element:
        self.close()
        while len(self._stack) > 1:
            self._close_innermost()
        return self._stack[0]

    def _close_innermost(self) -> None:
        element = self._stack.pop()
        parent = self._stack[-1]
        self._open[element.tag] -= 1
        if hints.is_visible(element.tag, element.attributes):
            element.has_main |= (
                hints.get_content_role(element.tag, element.attributes) == "main"
            )
            parent.children.append(element)
            parent.links += element.links + (element.tag == "a")
            parent.has_blocks |= element.has_blocks or element.tag in _BLOCK_TAGS
            parent.has_headline |= element.has_headline or element.tag == "h1"
            parent.has_main |= element.has_main
            parent.has_plain_words |= element.has_plain_words


class _TextContext(NamedTuple):
    """State that text inherits from its ancestors: output `flow`, `weight`, role and tags."""

    flow: list[Line | str]
    weight: float = 1.0
    declared: str | None = None
    within: frozenset[str] = frozenset()
    after_paragraph: bool = False


def _extract_text(element: _Element) -> str:
    texts, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            texts.append(node)
        else:
            stack += reversed(node.children)
    return " ".join("".join(texts).split())


class _TextFlowBuilder:
    """Splits a page's text into the `main` flow and weighted `aside` flows."""

    def __init__(self, root: _Element):
        self.main = []
        self.aside = []
        self.has_declared_text = False
        self._follows_text = self._after_break = False
        # Traverse with a stack of generators, as deeply nested pages would hit the recursion limit.
        stack = [self._set(root, _TextContext(self.main))]
        while stack:
            if child_args := next(stack[-1], None):
                stack.append(self._set(*child_args))
            else:
                stack.pop()

    def _set_aside(self, ctx: _TextContext, weight: float) -> _TextContext:
        weight = min(weight, ctx.weight)
        self.aside.append((weight, []))
        return ctx._replace(flow=self.aside[-1][1], weight=weight)

    def _is_menu(self, element: _Element, parent_ctx: _TextContext) -> bool:
        is_candidate = element.tag in (
            _LIST_TAGS | {"div"}
            if parent_ctx.declared
            else _LIST_TAGS | _CONTAINER_TAGS
        )
        is_all_links = element.links > 1 and not element.has_plain_words
        return is_candidate and is_all_links and not element.has_headline

    def _inside(
        self, element: _Element, parent_ctx: _TextContext
    ) -> tuple[_TextContext, str | None]:
        """Return the context for an element's content and the separator around it, if any."""
        tag = element.tag
        attributes = element.attributes
        ancestor_tags = parent_ctx.within
        ctx = (
            parent_ctx._replace(within=ancestor_tags | {tag})
            if tag in hints.TEXT_TAGS
            else parent_ctx
        )
        is_continuation = parent_ctx.declared or (
            tag == "section" and parent_ctx.after_paragraph
        )
        needs_gap = (
            tag in _CONTAINER_TAGS and element.has_blocks and not is_continuation
        )
        separator = _GAP if needs_gap else _LINE_END if tag in _BLOCK_TAGS else None
        is_inline = "pre" in ancestor_tags or (ancestor_tags and tag not in _BLOCK_TAGS)
        if tag in ("html", "body") or is_inline:
            return ctx, separator

        weight = hints.element_weight(
            tag, attributes, bool(parent_ctx.declared), element.has_headline
        )
        if weight < hints.DOUBTFUL and not element.has_main:
            return self._set_aside(ctx, weight), separator and _LINE_END
        role = hints.get_content_role(tag, attributes)
        if (
            role
            and parent_ctx.flow is self.main
            and parent_ctx.declared in (None, "main")
        ):
            boost = hints.TITLED if element.has_headline else hints.DECLARED
            if role != parent_ctx.declared and boost >= parent_ctx.weight:
                return (
                    ctx._replace(weight=parent_ctx.weight * boost, declared=role),
                    _GAP,
                )
        if self._is_menu(element, parent_ctx):
            return self._set_aside(ctx, hints.NAMED), (
                _LINE_END if parent_ctx.declared else _GAP
            )
        if weight < 1 and not parent_ctx.declared:
            ctx = ctx._replace(weight=min(parent_ctx.weight, hints.DOUBTFUL))
        return ctx, separator

    def _opens_appendix(self, heading: _Element) -> bool:
        """Return whether the heading starts a comments or related-links section.

        A heading such as "3 comments" is part of a byline if it is a link or precedes the text.
        """
        is_plain = (
            heading.has_plain_words and not heading.has_blocks and heading.tag != "h1"
        )
        return (
            self._follows_text
            and is_plain
            and hints.is_appendix_heading(_extract_text(heading))
        )

    def _set(
        self, element: _Element, parent_ctx: _TextContext
    ) -> Iterator[tuple[_Element, _TextContext]]:
        element_ctx, separator = self._inside(element, parent_ctx)
        parent_ctx.flow.extend([separator] if separator else [])
        ctx = element_ctx
        appendix_level = 0
        after_paragraph = False
        for child in element.children:
            if isinstance(child, str):
                self._set_text(child, ctx)
            elif child.tag == "br":
                ctx.flow.append(_LINE_END if self._after_break else Line(" "))
                self._after_break = True
            else:
                if level := _HEADING_LEVELS.get(child.tag):
                    if level <= appendix_level:
                        ctx, appendix_level = element_ctx, 0
                    if not appendix_level and self._opens_appendix(child):
                        ctx = self._set_aside(element_ctx, hints.NEVER)
                        appendix_level = level
                yield child, ctx._replace(after_paragraph=after_paragraph)
                after_paragraph |= child.tag == "p" or bool(level)
        parent_ctx.flow.extend([separator] if separator else [])

    def _set_text(self, text: str, ctx: _TextContext) -> None:
        ancestor_tags = ctx.within
        num_chars = len(text.strip())
        is_heading = not ancestor_tags.isdisjoint(_HEADING_LEVELS)
        if num_chars and ctx.flow is self.main:
            self._follows_text = "h1" not in ancestor_tags and (
                self._follows_text or not is_heading
            )
            self.has_declared_text |= bool(ctx.declared)
        self._after_break &= not num_chars
        is_prose = ctx.declared or is_heading or "p" in ancestor_tags
        is_counted = is_prose or ("a" not in ancestor_tags and _WORD.search(text))
        is_headline = (
            bool(num_chars) and "h1" in ancestor_tags and "a" not in ancestor_tags
        )
        ctx.flow.append(
            Line(text, num_chars * ctx.weight if is_counted else 0.0, is_headline)
        )


def _flow_to_lines(flow: list[Line | str], with_headlines: bool) -> list[Line]:
    lines = []
    for item_type, group in groupby(flow, type):
        items = list(group)
        if item_type is str:
            lines += [Line()] * (_GAP in items)
        elif text := " ".join("".join(item.text for item in items).split()):
            is_headline = with_headlines and any(item.is_headline for item in items)
            lines.append(Line(text, sum(item.length for item in items), is_headline))
    return lines


def extract_page_lines(html: str) -> list[Line]:
    """Return all visible lines, with character references decoded and whitespace collapsed.

    The main flow comes first in document order, followed by the aside flows by descending weight.
    Top-level headings are marked as headlines only if the page declares no main or article content.
    """
    tree_builder = _TreeBuilder()
    tree_builder.feed(_UNPARSABLE_MARKUP.sub("", html))
    flows = _TextFlowBuilder(tree_builder.root())
    lines = _flow_to_lines(flows.main, with_headlines=not flows.has_declared_text)
    for _, flow in sorted(flows.aside, key=lambda weighted_flow: -weighted_flow[0]):
        lines += [Line(), *_flow_to_lines(flow, with_headlines=False)]
    return lines
