"""Heuristics for weighting an HTML element's text by its tag and attributes."""

import re

Attributes = dict[str, str | None]

# Per-character weights, in order: navigation and user comments, elements whose whole class or id
# indicates boilerplate, those where it only partly matches, declared article content, and declared
# article content that includes the headline. The default weight is 1.
NEVER = 0.0
NAMED = 1 / 1024
DOUBTFUL = 0.5
DECLARED = 8.0
TITLED = 1024.0

# Inline elements inside these tags are part of the surrounding text, regardless of class or id.
TEXT_TAGS = frozenset("a code h1 h2 h3 h4 h5 h6 p pre".split())

_INVISIBLE_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Class and id keywords that indicate user comments, site headers and other boilerplate.
_COMMENT_WORDS = set(
    "comment comments commentlist disqus replies reply respond".split()
)
_HEADER_WORDS = set("banner header logo masthead navbar topbar".split())
_BOILERPLATE_WORDS = {*_COMMENT_WORDS, *_HEADER_WORDS} | set(
    """ad ads adsense advert advertisement advertising adverts breadcrumb breadcrumbs consent cookie
    cookies copyright foot footer gdpr menu modal nav navigation newsletter notice pagination popup
    promo related share sharing side sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split()
)
# Words that only describe position or structure, so they don't weaken a boilerplate match.
_ARTICLE_WORDS = set("article entry post story".split())
_GENERIC_WORDS = _ARTICLE_WORDS | set(
    """area articles bar block body bottom box buttons col column container content form global
    icons inline inner item items left link links list main outer page panel posts primary reader
    right secondary section site slot stories text thread tools top unit user wrap
    wrapper""".split()
)
# Matches the full text of headings that introduce user comments or related links.
_APPENDIX_HEADING = re.compile(
    r"""(?: (?:[0-9]+\ |no\ |reader\ |user\ )? (?:comments?|commentaires?|kommentare?|comentarios?)
          | [0-9]+\ (?:repl(?:y|ies)|responses?) | (?:add|leave|post)\ a\ (?:comment|reply)
          | (?:more|related)\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like
        ) (?:\ ?\([0-9]+\))? \ ?:?""",
    re.IGNORECASE | re.VERBOSE,
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile("[0-9][A-Za-z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def is_visible(tag: str, attributes: Attributes) -> bool:
    """Return whether the element's text is visible to a reader."""
    return not (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ) or tag in ("html", "body")


def is_appendix_heading(text: str) -> bool:
    """Return whether the heading text introduces user comments or related links."""
    return bool(_APPENDIX_HEADING.fullmatch(text))


def get_content_role(tag: str, attributes: Attributes) -> str | None:
    """Return 'main' or 'article' if the element is marked up as primary content, else None."""
    if "main" in (tag, attributes.get("role")):
        return "main"
    return (
        "article"
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else None
    )


def _name_weight(
    name: str, is_anchor: bool, in_article: bool, has_headline: bool
) -> float:
    words = {word.lower() for word in _NAME_PARTS.findall(name)}
    if in_article or words & _ARTICLE_WORDS:
        words.discard("header")
    if not words & _BOILERPLATE_WORDS or _GENERATED_NAME.search(name):
        return 1.0
    if any(len(word) > 2 for word in words - _BOILERPLATE_WORDS - _GENERIC_WORDS):
        return DOUBTFUL
    if has_headline and not words & _HEADER_WORDS:
        return DOUBTFUL
    return NEVER if words & _COMMENT_WORDS else DOUBTFUL if is_anchor else NAMED


def element_weight(
    tag: str, attributes: Attributes, in_article: bool, has_headline: bool
) -> float:
    """Return a weight from 0 to 1, where lower means the element is more likely boilerplate.

    A form or boilerplate-named element containing a headline may wrap the whole page, and section
    and heading ids are often derived from their titles, so these are only weighted `DOUBTFUL`.
    """
    if tag == "form" and has_headline:
        return DOUBTFUL
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return NEVER
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article):
        return NEVER
    names = [(name, False) for name in (attributes.get("class") or "").split()]
    if element_id := attributes.get("id"):
        names.append((element_id, tag == "section" or tag in TEXT_TAGS))
    return min(
        (_name_weight(*name, in_article, has_headline) for name in names), default=1.0
    )
