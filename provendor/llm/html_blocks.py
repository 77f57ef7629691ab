"""Parse HTML into leaf text blocks and compute features for separating main content from boilerplate.

A block is a run of text uninterrupted by block-level tags. Malformed markup is tolerated: missing end tags are
inferred, and unmatched ones are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import takewhile

_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table td th tr ul".split()
)
# Elements whose content is not body text, and void elements, which have no content.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Elements that structure their parent's text without starting a new container.
_TEXT_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre ul".split()
)

# Keywords that identify page regions in tags, classes, ids and roles. The first matching region takes precedence.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses reviews",
    "advert": "ad ads adsbygoogle adslot advert advertisement advertising banner promo promotion sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signin signup subscribe subscription",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination share sharing social tags",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "header": "branding byline header logo masthead meta topbar",
    "article": "article body content entry main post prose story text",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
# Generic layout words that can accompany a region keyword without changing its meaning, as in "cookie-bar".
_LAYOUT_KEYWORDS = frozenset(
    "area bar block box column container global inner item items left links list outer page panel primary right "
    "secondary section site slot top unit wrap wrapper".split()
)
# Region keywords that also appear in section titles and style names, as in "side-effects".
AMBIGUOUS_KEYWORDS = tuple(
    "advertising alert bottom consent discussion foot form legal navigation notice popular promotion rail related "
    "responses reviews search share sharing side social".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-social" do not identify the element's own region.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:advertisement|all rights reserved|cookies?|copyright|log in|newsletter|privacy|read more|share this"
    r"|sign up|sponsored|subscribe)\b"
)
_COMMENT_HEADING_PATTERN = re.compile(
    r"\W*\d*\s*(?:reader |leave a )?(?:comments?|repl(?:y|ies)|responses)\W*\d*\W*"
)
_MAX_BOILERPLATE_CHARS = 240
_MIN_PROSE_CHARS = 80
# Features marking the containers that hold the most prose, the headline, and the first prose after the headline.
_LANDMARK_FEATURES = frozenset({"in_densest", "in_story", "in_lead"})
# int() rejects strings with thousands of digits. Eight significant digits already exceed the maximum code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{8})\d*")
_TRUNCATED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!].*", re.DOTALL)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    region: str | None = None
    unread: bool = False
    classes: str = ""
    hint: tuple[str, ...] = ()
    characters: int = 0
    link_characters: int = 0
    own_prose: int = 0
    own_tags: list[str] = field(default_factory=list)

    def __post_init__(self):
        self.container = self.parent.container if self.tag in _TEXT_TAGS else self


@dataclass
class _TextRun:
    text: str
    link_characters: int
    element: _Element


@dataclass
class Block:
    """A block's text, features and transition type from the previous block: 0 sibling, 1 same region, 2 unrelated."""

    text: str
    features: list[str]
    step: int


NUM_TRANSITION_TYPES = 3


def parse_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    markup, bracket, tail = _LONG_CHAR_REF_PATTERN.sub(r"&#\1", html or "").rpartition(
        ">"
    )
    parser.feed(markup + bracket + _TRUNCATED_TAG_PATTERN.sub("", tail))
    parser.close()
    return _featurize_blocks(parser) if parser.leaves else []


class _BlockParser(HTMLParser):
    """HTML parser that collects a page's block-level elements and their text runs."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body", None)]
        self.leaves = []
        self.title = ""
        self._current = self.elements[0]
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._link_owner = None
        self._after_break = False
        # The open inline element that matches a region, its tag's nesting depth, and whether it wraps the whole block.
        self._wrapper = None
        self._wrapper_depth = 0
        self._is_wrapped = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attr_map = {name: value or "" for name, value in attrs}
        hidden = bool(attr_map) and (
            "hidden" in attr_map
            or bool(_HIDDEN_STYLE_PATTERN.search(attr_map.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._current.tag in _HEADING_TAGS or self._current.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._leave()
            self._enter(tag, hidden)
            self._current.region, self._current.hint = _classify_element_names(
                tag, attr_map
            )
            self._current.classes = attr_map.get("class", "")
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif (
            tag in _SKIPPED_TAGS
            or self._open[tag]
            or (hidden and tag not in {*_VOID_TAGS, "html", "body"})
        ):
            self._enter(tag, unread=True)
        elif tag == "a" and "href" in attr_map:
            self._link_owner = self._current
        elif self._wrapper_depth:
            self._wrapper_depth += tag == self._wrapper.tag
        elif (
            attr_map
            and tag not in {*_VOID_TAGS, "html", "body"}
            and (region := _classify_element_names(tag, attr_map)[0])
        ):
            self._wrapper, self._wrapper_depth = _Element(tag, self._current, region), 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_owner = None
        if self._wrapper_depth:
            self._wrapper_depth -= tag == self._wrapper.tag
        if tag in _BLOCK_TAGS and (self._open[tag] or tag == "p"):
            self._end_block()
        while self._open[tag] and self._leave() != tag:
            continue

    def handle_data(self, data: str) -> None:
        if not self._current.unread:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._is_wrapped &= bool(self._wrapper_depth) or data.isspace()
            self._linked += len(data.strip()) if self._link_owner else 0
        elif self._current.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. Some Python versions would raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current.unread:
            self._leave()
        self._end_block()

    def _enter(self, tag: str, unread: bool) -> None:
        self._current = _Element(
            tag, self._current, unread=unread or self._current.unread
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if self._link_owner is closed:
            self._link_owner = None
        if self._wrapper_depth and self._wrapper.parent is closed:
            self._wrapper_depth = 0
        return closed.tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._current
            if self._is_wrapped:
                self.elements.append(
                    element := _Element("div", element, self._wrapper.region)
                )
            self.leaves.append(_TextRun(text, min(self._linked, len(text)), element))
        self._parts, self._linked, self._after_break, self._is_wrapped = (
            [],
            0,
            False,
            True,
        )


def _classify_element_names(
    tag: str, attr_map: dict[str, str]
) -> tuple[str | None, tuple[str, ...]]:
    """Return the region that fully matches the tag or a name in its attributes, or hints for a partial match."""
    if not attr_map:
        return _REGION_BY_KEYWORD.get(tag), ()
    matched_regions = {_REGION_BY_KEYWORD.get(tag)}
    hint = ()
    for attribute in ("itemprop", "role", "id", "class"):
        for name in _MODIFIER_CLASS_PATTERN.sub(
            "", attr_map.get(attribute, "")
        ).split():
            words = {
                word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)
            } - _LAYOUT_KEYWORDS
            if words <= _REGION_BY_KEYWORD.keys():
                matched_regions.update(map(_REGION_BY_KEYWORD.get, words))
            elif keywords := {
                word
                for word in words
                if _REGION_BY_KEYWORD.get(word, "article") != "article"
            }:
                kind = (
                    "everyday" if keywords.issubset(AMBIGUOUS_KEYWORDS) else "technical"
                )
                hint = (
                    f"hint={kind},{attribute}",
                    f"hint={kind},on={'text' if tag in _TEXT_TAGS else tag}",
                )
    region = next(
        (region for region in REGION_KEYWORDS if region in matched_regions), None
    )
    return region, hint if region in (None, "article") else ()


def _featurize_blocks(page: _BlockParser) -> list[Block]:
    _accumulate_text_stats(page)
    total_chars = page.elements[0].characters
    headline = _find_headline(page)
    inherited_features = _compute_inherited_features(page, headline)
    is_headline_certain = headline is not None and (
        headline.element.tag == "h1" or headline.text in page.title
    )
    blocks = []
    section = "before_headline" if headline else "no_headline"
    prev_context = None
    for leaf in page.leaves:
        element, text = leaf.element, leaf.text
        container = _find_shared_container(element, len(text))
        is_short = len(text) <= _MAX_BOILERPLATE_CHARS
        if leaf is headline:
            section = "after_headline"
        elif (
            is_short
            and element.tag in _HEADING_TAGS
            and _COMMENT_HEADING_PATTERN.fullmatch(text.lower())
        ):
            section = "after_comment_heading"
        position = "headline" if leaf is headline else section
        features = [
            *inherited_features[element],
            f"tag={'heading' if element.tag in _HEADING_TAGS else element.tag}",
            position,
            f"{position},certain={is_headline_certain}",
            f"{position},{','.join(sorted(inherited_features[element] & _LANDMARK_FEATURES))}",
            f"length={min(len(text).bit_length(), 9)}",
            f"links={_ratio_to_quarters(leaf.link_characters, len(text))}",
            f"group_links={_ratio_to_quarters(container.link_characters, container.characters)}",
            f"group_share={_ratio_to_quarters(container.characters, total_chars)}",
            f"sentence={text[-1] in '.!?。'}",
            f"stock_phrase={is_short and bool(_BOILERPLATE_PATTERN.search(text.lower()))}",
        ]
        context = container, inherited_features[element]
        transition = (
            2
            if prev_context is None or prev_context[1] != context[1]
            else int(prev_context[0] is not container)
        )
        blocks.append(Block(text, features, transition))
        prev_context = context
    return blocks


def _accumulate_text_stats(page: _BlockParser) -> None:
    for leaf in page.leaves:
        leaf.element.characters += len(leaf.text)
        leaf.element.link_characters += leaf.link_characters
    for element in reversed(page.elements[1:]):
        element.parent.characters += element.characters
        element.parent.link_characters += element.link_characters
    for leaf in page.leaves:
        container = _find_shared_container(leaf.element, len(leaf.text))
        container.own_prose += len(leaf.text) - leaf.link_characters
        container.own_tags.append(leaf.element.tag)


def _find_shared_container(element: _Element, block_length: int) -> _Element:
    """Return the container a block shares with its neighbours, skipping elements that contain only that block."""
    while element.parent and element.characters == block_length:
        element = element.parent
    return element.container


def _find_headline(page: _BlockParser) -> _TextRun | None:
    """Return the most likely headline, preferring an unlinked h1 that introduces prose and appears in the title."""
    headings = [leaf for leaf in page.leaves if leaf.element.tag in _HEADING_TAGS]
    candidates = [
        leaf
        for leaf in headings
        if leaf.element.tag in ("h1", "h2") or leaf.text in page.title
    ]

    def score_heading(leaf: _TextRun) -> int:
        container = _find_shared_container(leaf.element, len(leaf.text))
        has_prose = (
            container.characters - container.link_characters - len(leaf.text)
            >= _MIN_PROSE_CHARS
        )
        signals = (
            leaf.text in page.title,
            leaf.element.tag == "h1",
            not leaf.link_characters,
        )
        return sum(signals) + 2 * (has_prose and container.region in (None, "article"))

    return max(candidates, key=score_heading, default=None)


def _compute_inherited_features(
    page: _BlockParser, headline: _TextRun | None
) -> dict[_Element, frozenset[str]]:
    """Map each element to the tag, region and landmark features its blocks inherit from it and its ancestors."""
    densest = max(page.elements, key=lambda element: element.own_prose)
    headline_ancestors = set()
    headline_container = None
    element = headline.element if headline else None
    while element:
        headline_ancestors.add(element)
        if (
            headline_container is None
            and element.container is element
            and element.characters > len(headline.text)
        ):
            headline_container = element
        element = element.parent
    following_leaves = (
        page.leaves[page.leaves.index(headline) + 1 :] if headline else []
    )
    prose_leaves = (
        leaf
        for leaf in following_leaves
        if len(leaf.text) - leaf.link_characters >= _MIN_PROSE_CHARS
    )
    lead = next(
        (_find_shared_container(leaf.element, len(leaf.text)) for leaf in prose_leaves),
        None,
    )
    inherited_features = {None: frozenset()}
    continuations = _find_continuation_containers(page, lead)
    for element in page.elements:
        features = (
            set()
            if element.tag in ("p", "div", *_HEADING_TAGS)
            else {f"in_tag={element.tag}"}
        )
        if element is densest:
            features.add("in_densest")
        if element is headline_container and element.parent:
            features.add("in_story")
        if (
            lead
            and element.parent
            and (element is lead or _has_same_classes(element, lead))
        ):
            features.add("in_lead")
        if element in continuations:
            features.add(
                f"continues_lead,in_paragraphs={element.own_tags[:2] == ['p', 'p']}"
            )
        if element not in headline_ancestors:
            features.update(element.hint)
        if element.region:
            # On an ancestor of the headline, a name such as "sidebar-left" describes the layout, not the content.
            features.add(
                f"{'around' if element in headline_ancestors else 'in_region'}={element.region}"
            )
            if element.region != "article" and element not in headline_ancestors:
                features.add("in_furniture")
        parent_features = inherited_features[element.parent]
        inherited_features[element] = (
            parent_features
            if features <= parent_features
            else parent_features | features
        )
    return inherited_features


def _find_continuation_containers(
    page: _BlockParser, lead: _Element | None
) -> set[_Element]:
    """Return the consecutive siblings after ``lead`` that are mostly prose and share its tag, classes and region."""

    def is_continuation(element: _Element) -> bool:
        is_prose = element.own_prose >= max(0.8 * element.characters, _MIN_PROSE_CHARS)
        return is_prose and (element.tag, element.classes, element.region) == (
            lead.tag,
            lead.classes,
            lead.region,
        )

    following = page.elements[page.elements.index(lead) + 1 :] if lead else []
    return set(
        takewhile(
            is_continuation,
            (
                other
                for other in following
                if other.parent is lead.parent and other.characters
            ),
        )
    )


def _has_same_classes(element: _Element, other: _Element) -> bool:
    """Check whether two elements share a parent, tag and non-empty classes, as the parts of a split article do."""
    return bool(element.classes) and (element.parent, element.tag, element.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )


def _ratio_to_quarters(numerator: int, denominator: int) -> int:
    return -(-4 * numerator // denominator)
