"""Parse an HTML page into block-level containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Every alternative can match up to the end of input, so malformed HTML still parses in linear time.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_END_TAG = re.compile(r"</([^\s/<>]+)")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")

# HTML tags grouped by role. All other tags are inline and do not split a text block.
_BREAK_TAGS = frozenset({"br", "hr"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p pre address li dt dd figcaption caption summary legend".split()
)
_GROUPING_TAGS = frozenset(
    "ul ol dl table thead tbody tfoot tr th blockquote figure details hgroup".split()
)
_CONTAINER_TAGS = frozenset("main article section div td center".split())
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form fieldset dialog".split()
)
_WIDGET_TAGS = frozenset(
    "button select label template svg canvas object video audio".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names, ids and roles that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright
    disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply respond share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
# Boilerplate keywords that never name an article or one of its sections.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert adverts comment commentlist comments disqus".split()
)
# Class name prefixes that describe a page's topic or state rather than an element's purpose.
_QUALIFIERS = frozenset(
    "author cat category has no series tag topic with without".split()
)
_ARTICLE_BONUS = 2.0


class _StartTag(NamedTuple):
    """A parsed start tag: normalized selector (``step``), exact selector (``spelling``) and hints.

    ``furniture`` is true if its names, on balance, indicate boilerplate. ``by_title`` means the
    only such evidence is the id, which may just be a heading anchor.
    """

    step: str
    spelling: str
    hidden: bool
    furniture: bool
    by_title: bool
    bonus: float


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element and its character counts.

    ``direct`` counts non-link characters outside child elements. ``plain`` and ``linked`` count
    non-link and link characters, including those in child elements.
    """

    tag: str
    step: str
    spelling: str
    parent: _Element | None = None
    furniture: bool = False
    bonus: float = 1.0
    direct: int = 0
    plain: int = 0
    linked: int = 0
    holds_headline: bool = False
    holds_main: bool = False
    in_article: bool = False


@dataclass(slots=True)
class _SkippedElement:
    """An inline element being skipped, with counts of the tags opened since it started."""

    tag: str
    open_tags: Counter[str]

    def ends_with(self, tag: str, is_closing: bool) -> bool:
        """Record a tag and return whether it closes this element or an enclosing block."""
        self.open_tags[tag] += -1 if is_closing else 1
        return (
            self.open_tags[self.tag] == 0
            or tag in _BLOCK_TAGS
            and self.open_tags[tag] < 0
        )


class Page:
    """A parsed HTML page. Like a browser, the parser tolerates missing and unmatched end tags.

    A container's path identifies it and its ancestors by tag and sorted class names, with digits
    removed, e.g. ``>div.page>article.post-``. Pages built from the same template share paths.

    A path cannot distinguish ``col-8`` from ``col-4``, or unnamed sibling cells. An exact key can:
    it is a hash that also covers digits, ids, and an unnamed element's position among unnamed
    siblings with the same tag.
    """

    def __init__(self, html: str):
        self._elements = [_Element("body", "", "body")]
        self._blocks: list[tuple[_Element, str]] = []
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._parse(html)
        self._settle_furniture()

    def best_path(self) -> str | None:
        """Return the path of the most article-like container, or None if none contains text."""
        steps, element = [], self._best
        while element:
            steps.append(element.step)
            element = element.parent
        return ">".join(reversed(steps)) if steps else None

    def path_keys(self) -> Iterator[tuple[int, bool]]:
        """Yield ``(path hash, is best path)`` for each container path with non-boilerplate text."""
        keys = {None: 0}
        non_empty = {element for element, _ in self._blocks}
        for element in self._content:
            keys[element] = hash_text(element.step, keys[element.parent])
        for element in reversed(self._content):
            if element in non_empty:
                non_empty.add(element.parent)
        containers = (
            e
            for e in self._content
            if e in non_empty and (e.tag in _CONTAINER_TAGS or not e.parent)
        )
        return (
            (key, key == keys[self._best]) for key in set(map(keys.get, containers))
        )

    def parts_at(self, path: str) -> dict[int, str]:
        """Return the text of each container at ``path`` by exact key, if more than one matches."""
        containers = self._containers_at(path)
        blocks_by_key: dict[int, list[str]] = {}
        for container, text in (
            self._blocks_in(containers) if len(containers) > 1 else ()
        ):
            blocks_by_key.setdefault(self._exact_keys[container], []).append(text)
        return {key: "\n".join(blocks) for key, blocks in blocks_by_key.items()}

    def text_at(self, path: str, excluded_keys: Collection[int] = ()) -> str:
        """Return the non-boilerplate text at ``path``.

        If several containers match, those whose exact key is in ``excluded_keys`` are skipped.
        """
        containers = self._containers_at(path)
        if excluded_keys and len(containers) > 1:
            containers = [
                c for c in containers if self._exact_keys[c] not in excluded_keys
            ]
        return "\n".join(text for _, text in self._blocks_in(containers))

    def labelled_blocks(self) -> list[tuple[str, bool]]:
        """Return all text blocks, including boilerplate, flagging the content at the best path."""
        path = self.best_path()
        article = self._outside_furniture(
            [] if path is None else self._containers_at(path)
        )
        return [(text, element in article) for element, text in self._blocks]

    @cached_property
    def _content(self) -> list[_Element]:
        return list(self._outside_furniture(self._elements[:1]))

    @cached_property
    def _best(self) -> _Element | None:
        """The highest-scoring container, with ties broken by document order.

        The score is the length of the non-link text in a container's own paragraphs, plus 60% of
        that in its child containers. An ``article`` counts the non-link text of all descendants.
        """
        best, best_score = None, 0.0
        own_chars = Counter()
        child_chars = Counter()
        total_chars = Counter()
        for element in reversed(self._content):
            own_chars[element] += element.direct
            total_chars[element] += element.direct
            total_chars[element.parent] += total_chars[element]
            if element.tag not in _CONTAINER_TAGS and element.parent:
                own_chars[element.parent] += own_chars[element]
                continue
            child_chars[element.parent] += own_chars[element]
            score = own_chars[element] + 0.6 * child_chars[element]
            score = element.bonus * (
                total_chars[element] if element.tag == "article" else score
            )
            if score > 0 and score >= best_score:
                best, best_score = element, score
        return best

    @cached_property
    def _exact_keys(self) -> dict[_Element | None, int]:
        steps = {element: element.spelling for element in self._elements}
        unnamed = [
            element for element in self._elements[1:] if element.spelling == element.tag
        ]
        sibling_counts = Counter((element.parent, element.tag) for element in unnamed)
        positions = Counter()
        for element in unnamed:
            positions[sibling_key := (element.parent, element.tag)] += 1
            steps[
                element
            ] += f"[{positions[sibling_key]}/{sibling_counts[sibling_key]}]"
        keys = {None: 0}
        for element, step in steps.items():
            keys[element] = hash_text(step, keys[element.parent])
        return keys

    def _containers_at(self, path: str) -> list[_Element]:
        steps = path.split(">")
        matched = {self._elements[0]: 1}
        for element in self._elements[1:]:
            depth = matched.get(element.parent, len(steps))
            if (
                depth < len(steps)
                and element.step == steps[depth]
                and not element.furniture
            ):
                matched[element] = depth + 1
        return [element for element, depth in matched.items() if depth == len(steps)]

    def _blocks_in(
        self, containers: Iterable[_Element]
    ) -> Iterator[tuple[_Element, str]]:
        root_of = self._outside_furniture(containers)
        return (
            (root_of[element], text)
            for element, text in self._blocks
            if element in root_of
        )

    def _outside_furniture(self, roots: Iterable[_Element]) -> dict[_Element, _Element]:
        """Map each element reachable from ``roots`` to its root, skipping boilerplate subtrees."""
        root_of = {root: root for root in roots}
        for element in self._elements:
            if element.parent in root_of and not element.furniture:
                root_of[element] = root_of[element.parent]
        return root_of

    def _settle_furniture(self) -> None:
        """Flag link-dense elements as boilerplate, and unflag article wrappers regardless of name."""
        page_chars = sum(element.plain for element in self._elements)
        for element in reversed(self._elements[1:]):
            if (
                element.holds_main
                or element.holds_headline
                and 2 * element.plain > page_chars
            ):
                element.furniture = element.furniture and element.tag in (
                    "header",
                    "nav",
                    "footer",
                )
            elif element.tag not in _PARAGRAPH_TAGS and not element.holds_headline:
                is_cell = element.tag in ("td", "th", "tr")
                element.furniture |= element.linked > 3 * element.plain and not is_cell
            parent = element.parent
            parent.plain += element.plain
            parent.linked += 0 if element.furniture else element.linked
            parent.holds_headline |= element.holds_headline
            parent.holds_main |= element.holds_main

    def _parse(self, html: str) -> None:
        position = 0
        in_link = False
        in_code = False
        skipped = None
        last_end_tags = cache(
            lambda: {end[1].lower(): end.start() for end in _END_TAG.finditer(html)}
        )
        for markup in _MARKUP.finditer(html):
            if markup.start() > position and not skipped:
                self._add_text(html[position : markup.start()], in_link)
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _VOID_TAGS or tag in _DOCUMENT_TAGS:
                continue
            if skipped:
                is_unclosed = (
                    tag in _BLOCK_TAGS
                    and last_end_tags().get(skipped.tag, 0) < position
                )
                if not (is_unclosed or skipped.ends_with(tag, bool(closing))):
                    continue
                skipped = None
            if tag in _BREAK_TAGS:
                self._end_block()
            elif tag in _BLOCK_TAGS:
                self._end_block()
                if closing:
                    in_link = in_code = False
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif not closing and self._is_hidden(tag, attributes, in_code):
                skipped = _SkippedElement(tag, Counter([tag]))
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "code":
                in_code = not closing
        if not skipped:
            self._add_text(html[position:], in_link)
        self._end_block()

    def _is_hidden(self, tag: str, attributes: str, in_code: bool) -> bool:
        """Return whether an inline element should be skipped.

        Boilerplate names are ignored inside code, where they only mark syntax highlighting.
        """
        start = _parse_start_tag(tag, attributes)
        has_boilerplate_name = start.furniture and not (
            in_code or self._open_tags["pre"]
        )
        return (start.hidden or has_boilerplate_name) and not attributes.endswith("/")

    def _add_text(self, text: str, in_link: bool) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub("�", text))
        self._run.append(text)
        element = self._open[-1]
        num_chars = len(text.strip())
        if in_link:
            element.linked += num_chars
        else:
            element.plain += num_chars
            element.direct += num_chars

    def _end_block(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            self._blocks.append((self._open[-1], text))
        self._run.clear()

    def _start(self, tag: str, attributes: str) -> None:
        while (top := self._open[-1]).tag == "p" or top.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(top.tag)
        start = _parse_start_tag(tag, attributes)
        in_content = top.in_article or top.bonus > 1 and top.tag != "main"
        is_article_section = (
            start.by_title and in_content and (tag == "section" or tag in _HEADING_TAGS)
        )
        has_boilerplate_name = start.furniture and not is_article_section
        is_article_header = tag == "header" and top.in_article
        element = _Element(
            tag,
            start.step,
            start.spelling,
            top,
            start.hidden or has_boilerplate_name,
            start.bonus,
        )
        element.furniture |= tag in _BOILERPLATE_TAGS and not is_article_header
        element.holds_headline, element.holds_main = tag == "h1", tag == "main"
        element.in_article = top.in_article or tag == "article"
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of ``text`` that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode(errors="replace"), seed) >> 1


def _build_selector(tag: str, classes: str, element_id: str) -> str:
    selector = ".".join([tag, *sorted(set(classes.split()))]) + (
        element_id and f"#{element_id}"
    )
    return selector.replace(">", "")


@lru_cache(maxsize=4096)
def _parse_start_tag(tag: str, attributes: str) -> _StartTag:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").lower()
    element_id = attrs.get("id", "").lower()
    normalized_classes = _DIGITS.sub("", classes).strip()
    id_names = _tokenize_names(attrs.get("id", ""))
    other_names = _tokenize_names(
        " ".join(attrs.get(key, "") for key in ("class", "role", "itemprop"))
    )
    names = id_names + other_names
    words = set().union(*names)
    is_content_tag = tag in ("article", "main")
    boilerplate_names = [tokens for tokens in names if tokens & _BOILERPLATE_WORDS]
    # A name counts as content only if all its tokens are article keywords, unlike "comment-text".
    content_score = is_content_tag + sum(tokens <= _ARTICLE_WORDS for tokens in names)
    hidden = (
        tag in _WIDGET_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", "").lower())
    )
    return _StartTag(
        step=_build_selector(
            tag,
            normalized_classes,
            "" if normalized_classes else _DIGITS.sub("", element_id),
        ),
        spelling=_build_selector(tag, classes, element_id),
        hidden=bool(hidden),
        furniture=bool(words & _STRONG_BOILERPLATE_WORDS)
        or len(boilerplate_names) >= max(content_score, 1),
        by_title=boilerplate_names == id_names
        and not words & _STRONG_BOILERPLATE_WORDS,
        bonus=_ARTICLE_BONUS if is_content_tag or words & _ARTICLE_WORDS else 1.0,
    )


def _tokenize_names(names: str) -> list[set[str]]:
    """Split each name into a set of lowercase words, skipping names that start with a qualifier."""
    tokenized = (
        [word.lower() for word in _NAME_PARTS.findall(name)] for name in names.split()
    )
    return [set(words) for words in tokenized if words and words[0] not in _QUALIFIERS]
