"""Text blocks of one HTML page, told apart by the role of their elements."""

from __future__ import annotations

import re
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr br".split())
# Elements that never hold the article's text.
CHROME = frozenset("nav footer aside form button select dialog menu".split())
MAIN = frozenset("article main".split())
# Words in class, id or role that name the same things, or the article.
CHROME_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
                         "contentinfo cookie cookies disqus footer header menu modal navbar navigation newsletter nav "
                         "notice popup promo related replies respond share sharing sidebar social sponsored subscribe "
                         "toolbar widget".split())
MAIN_NAMES = frozenset("article articlebody main".split())
# Words that may stand beside them in a compound name and say nothing of their own.
PLAIN_NAMES = frozenset("area bar block body box buttons container content form inner item items links list outer section "
                        "slot text unit wrap wrapper".split())
# Elements that hold the text itself: a name alone doesn't take them out.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre html body".split()) | INLINE
# A start tag that ends an open element of the same kind.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

ARTICLE, OPEN, REMOVED = "article", "open", "removed"


def named(name: str, kinds: frozenset[str]) -> bool:
    """Whether a class name is one of ``kinds``, alone or in a compound with plain words only."""
    parts = set(re.split(r"[-_]+", name)) - {""}
    return bool(parts & kinds) and parts <= kinds | PLAIN_NAMES


def role_of(tag: str, attributes: str, outer: str) -> str:
    """The role of an element inside one of role ``outer``; what is removed stays removed."""
    if outer == REMOVED or tag in CHROME or (tag == "header" and outer != ARTICLE):
        return REMOVED
    names = {name for _, *values in ATTRIBUTE.findall(attributes) for name in "".join(values).lower().split()} if "=" in attributes else ()
    if tag not in PROSE and any(named(name, CHROME_NAMES) for name in names):
        return REMOVED
    return ARTICLE if outer == ARTICLE or tag in MAIN or any(named(name, MAIN_NAMES) for name in names) else OPEN


def text_blocks(html: str | None) -> list[tuple[str, str]]:
    """(role, text) of every block with text, in page order, without what is removed.

    Character references are decoded and white space inside a block becomes one
    space. Elements left open end with the one around them.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = [("", OPEN)]
    held: list[str] = []

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((stack[-1][1], text))

    for token in TOKEN.finditer(html or ""):
        text = token["text"]
        if text is not None:
            if stack[-1][1] != REMOVED:
                held.append(text)
            continue
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag in ("br", "wbr"):
            held.append(" " if tag == "br" else "")
            continue
        if tag not in INLINE:
            flush()
        if token["close"]:
            if any(name == tag for name, _ in stack):
                # The text so far belongs to the element that ends here.
                if held and tag in INLINE and stack[-1][0] not in INLINE:
                    continue
                while stack[-1][0] != tag:
                    stack.pop()
                stack.pop()
        elif tag not in VOID:
            ends = SIBLINGS.get(tag)
            if ends:
                depth = len(stack) - 1
                while depth and stack[depth][0] in INLINE:
                    depth -= 1
                if stack[depth][0] in ends:
                    del stack[depth:]
            role = role_of(tag, token["attributes"], stack[-1][1])
            if role != stack[-1][1]:
                flush()
            stack.append((tag, role))
    flush()
    return blocks
