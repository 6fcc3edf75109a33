"""Score the containers of an HTML page to locate its main content, and extract their text without boilerplate."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Sequence
from html import unescape
from itertools import groupby
from typing import NamedTuple

from matchlytics.llm.markup import CONTAINER_TAGS, HEADING_TAGS, Element, ParsedPage

# Tags and keywords (in classes, IDs and roles) that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer disqus footer form gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# A class that starts with one of these describes a state or a topic, as in "has-sidebar" or "tag-cookies".
QUALIFIER_WORDS = frozenset("category has no tag with without".split())

ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HASH_LIKE_PATTERN = re.compile("[0-9][A-Za-z]")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

PARENT_SCORE_SHARE = 0.5
CONTENT_BONUS = 1.5
HEADLINE_BONUS = 2.0
MENU_MIN_LINKS = 3
MENU_LINK_DENSITY = 0.8


class TagFeatures(NamedTuple):
    """Features of an element, derived from its start tag."""

    step: str
    """The element's segment in a generalised path: its tag and first class, with numbers masked."""
    furniture: bool
    suspect: bool
    """Matches a boilerplate keyword. Not conclusive, since a whole-page wrapper can match too."""
    header: bool
    content: bool

    @classmethod
    def of(cls, tag: str, attributes: str) -> TagFeatures:
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        words = {tag}
        for name in " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split():
            parts = [part.lower() for part in NAME_WORD_PATTERN.findall(name)]
            if (
                parts
                and parts[0] not in QUALIFIER_WORDS
                and not HASH_LIKE_PATTERN.search(name)
            ):
                words.update(parts)
        is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        return cls(
            step=".".join(
                [tag, *re.sub("[0-9]+", "#", attrs.get("class", "")).split()[:1]]
            ),
            furniture=tag in BOILERPLATE_TAGS
            or is_hidden
            or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))),
            suspect=not words.isdisjoint(BOILERPLATE_WORDS) and tag not in HEADING_TAGS,
            header="header" in words and tag not in HEADING_TAGS,
            content=not words.isdisjoint(CONTENT_WORDS),
        )


class TagFeaturesCache(dict):
    """Caches :class:`TagFeatures` by tag and attributes, since pages from one site reuse the same start tags."""

    def __missing__(self, start_tag: tuple[str, str]) -> TagFeatures:
        self[start_tag] = TagFeatures.of(*start_tag)
        return self[start_tag]


class PageLayout:
    """A parsed page with boilerplate flagged and containers scored. Per-element lists are indexed by element number."""

    def __init__(self, html: str, cache: TagFeaturesCache):
        self.page = ParsedPage(html)
        self.elements = self.page.elements
        self.traits = [
            cache[e.tag, "" if _is_bare_link(e) else e.attributes]
            for e in self.elements
        ]
        self.own_chars = [0] * len(self.elements)
        for text in self.page.texts:
            self.own_chars[text.element.number] += len(text.raw.strip())
        self.linked = self._inherited(
            [e.tag == "a" and "href" in e.attributes.lower() for e in self.elements]
        )
        self.dropped = self._inherited(self._furniture())
        self.containers = [
            e
            for e in self.elements
            if e.tag in CONTAINER_TAGS and not self.dropped[e.number]
        ]
        # Each element's nearest enclosing container (possibly itself), defaulting to the root.
        self.home = [self.elements[0]] * len(self.elements)
        for e in self.elements[1:]:
            self.home[e.number] = (
                e if e.tag in CONTAINER_TAGS else self.home[e.parent.number]
            )
        self.scores = self._scores()

    def best(self) -> Element:
        """Return the highest-scoring container, expanded to cover the article it belongs to."""
        best = max([self.elements[0], *self.containers], key=self.scores.__getitem__)
        article = next(
            (ancestor for ancestor in self._lineage(best) if ancestor.tag == "article"),
            None,
        )
        return article or self._with_siblings(best)

    def path(self, container: Element) -> str:
        """Return the generalised path from the root to ``container``, skipping non-container elements."""
        return " ".join(
            self.traits[ancestor.number].step
            for ancestor in reversed(self._lineage(container))
        )

    def path_checksums(self) -> list[int]:
        """Return the CRC-32 of every distinct :meth:`path` in the page, computed incrementally from its parent's."""
        checksums = {self.elements[0]: zlib.crc32(self.traits[0].step.encode())}
        for container in self.containers:
            segment = f" {self.traits[container.number].step}".encode()
            checksums[container] = zlib.crc32(
                segment, checksums[self.home[container.parent.number]]
            )
        return list(set(checksums.values()))

    def follow(self, paths: Sequence[str]) -> Element | None:
        """Return the highest-scoring container at the first of ``paths`` that matches, or None if none does."""
        for path in paths:
            segments = path.split()
            depths = {self.elements[0]: 1}
            for container in self.containers:
                depth = depths.get(self.home[container.parent.number], len(segments))
                if (
                    depth < len(segments)
                    and self.traits[container.number].step == segments[depth]
                ):
                    depths[container] = depth + 1
            # Skip the root-only path, which matches every page.
            if len(segments) > 1 and (
                matches := [c for c, depth in depths.items() if depth == len(segments)]
            ):
                return max(matches, key=self.scores.__getitem__)
        return None

    def text(self, container: Element) -> str:
        """Return the non-boilerplate text in ``container``, one block per line, separated by blank lines."""
        in_container = self._inherited([e is container for e in self.elements])
        text_nodes = (
            t
            for t in self.page.texts
            if in_container[t.element.number] and not self.dropped[t.element.number]
        )
        blocks = (
            "".join(_unescape_html(t.raw) for t in parts)
            for _, parts in groupby(text_nodes, lambda t: t.paragraph)
        )
        return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to its descendants, in place."""
        for element in self.elements[1:]:
            flags[element.number] = (
                flags[element.number] or flags[element.parent.number]
            )
        return flags

    def _totals(self, values: list[int]) -> list[int]:
        """Accumulate per-element values into subtree sums, in place."""
        for element in reversed(self.elements[1:]):
            values[element.parent.number] += values[element.number]
        return values

    def _lineage(self, container: Element) -> list[Element]:
        lineage = [container]
        while lineage[-1].parent:
            lineage.append(self.home[lineage[-1].parent.number])
        return lineage

    def _furniture(self) -> list[bool]:
        total_chars = self._totals(self.own_chars.copy())
        link_chars = self._totals(
            [
                num_chars * in_link
                for num_chars, in_link in zip(self.own_chars, self.linked)
            ]
        )
        link_counts = self._totals([e.tag == "a" for e in self.elements])
        landmark_counts = self._totals([e.tag in ("h1", "main") for e in self.elements])
        in_article = self._inherited(
            [e.tag in ("article", "main") for e in self.elements]
        )

        def is_boilerplate(element: Element, features: TagFeatures) -> bool:
            idx = element.number
            if features.furniture:
                return True
            if features.suspect or (
                features.header
                and not (in_article[idx] or features.content and landmark_counts[idx])
            ):
                return not (
                    landmark_counts[idx] and 2 * total_chars[idx] > total_chars[0]
                )
            is_menu_candidate = element.tag in CONTAINER_TAGS or (
                element.tag in ("ul", "ol") and not in_article[idx]
            )
            is_menu = (
                is_menu_candidate
                and link_counts[idx] >= MENU_MIN_LINKS
                and link_chars[idx] > MENU_LINK_DENSITY * total_chars[idx]
            )
            return is_menu and not landmark_counts[idx]

        return [*map(is_boilerplate, self.elements, self.traits)]

    def _scores(self) -> Counter:
        """Score containers by their own non-link text length plus a share of child scores, times any bonuses."""
        scores, containers_with_h1 = Counter(), set()
        for element, num_chars, in_link, is_dropped in zip(
            self.elements, self.own_chars, self.linked, self.dropped
        ):
            if num_chars and not (in_link or is_dropped):
                scores[self.home[element.number]] += num_chars
            if element.tag == "h1" and not is_dropped:
                containers_with_h1.add(self.home[element.number])
        for container in reversed(self.containers):
            scores[self.home[container.parent.number]] += (
                PARENT_SCORE_SHARE * scores[container]
            )
            scores[container] *= (
                CONTENT_BONUS if self.traits[container.number].content else 1
            )
            scores[container] *= (
                HEADLINE_BONUS if container in containers_with_h1 else 1
            )
        return scores

    def _with_siblings(self, container: Element) -> Element:
        """Expand ``container`` to the outermost ancestor that adds only headings or siblings with the same signature."""
        content_chars = [
            0 if is_dropped else num_chars
            for num_chars, is_dropped in zip(self.own_chars, self.dropped)
        ]
        body_chars = self._totals(
            [
                0 if e.block.tag in HEADING_TAGS else num_chars
                for e, num_chars in zip(self.elements, content_chars)
            ]
        )
        total_chars = self._totals(content_chars)
        signature = _container_signature(container)
        similar_containers = [
            c
            for c in self.containers
            if c is container or signature and _container_signature(c) == signature
        ]
        sibling_body_chars = sum(
            body_chars[c.number]
            for c in similar_containers
            if c.parent is container.parent
        )
        for ancestor in self._lineage(container)[1:]:
            if (
                body_chars[ancestor.number] == sibling_body_chars
                and total_chars[ancestor.number] > total_chars[container.number]
            ):
                container = ancestor
        return container


def _container_signature(container: Element) -> str:
    """Return a key shared by containers that are parts of one article, such as its sections, or "" if there is none."""
    return (
        container.tag
        if container.tag == "section"
        else container.attributes if container.tag == "div" else ""
    )


def _is_bare_link(element: Element) -> bool:
    return element.tag == "a" and element.attributes.count("=") <= 1


def _unescape_html(raw: str) -> str:
    return unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw)) if "&" in raw else raw
