"""Compute the extractor's features for each leaf block from its ancestors, its text and its position in the page."""

import re
from collections import Counter
from itertools import takewhile
from typing import NamedTuple

from assaylake.llm.html_blocks import Block, Element, parse_leaf_blocks

# Adjacent blocks have one of three container relations (same, parent/child, other), and equal or different roles.
EDGE_KINDS = 6

# Keywords that are typical of page boilerplate.
_BOILERPLATE_CUES = re.compile(
    r"©|\b(?:cookies?|copyright|rights reserved|privacy|subscribe|newsletter|sign (?:in|up)|log ?in|advertisement"
    r"|sponsored|comments?|reply|says|wrote|posted|share|read more|related)\b"
)
_CUE_CHARS = 200
_HEADING_TAGS = ("h1", "h2", "h3")
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li pre dt dd figcaption".split())
_GROUPING_TAGS = frozenset("ul ol dl blockquote figure".split())
_STRUCTURAL_TAGS = (
    frozenset("article main section nav aside header footer form table".split())
    | _GROUPING_TAGS
)


class Ancestry(NamedTuple):
    """The structural tags and roles of an element and its ancestors, and its depth below each landmark."""

    tags: frozenset[str] = frozenset()
    roles: frozenset[str] = frozenset()
    below_core: int = 0
    below_section: int = 0

    @property
    def is_furniture(self) -> bool:
        """Whether the element is boilerplate, meaning it has any role other than ``article``."""
        return bool(self.roles - {"article"})


class Page:
    """A parsed page, with its blocks and three landmarks.

    The landmarks are the ``headline``, the *section* that contains it, and the *core*, the container with the most
    body text.
    """

    def __init__(self, html: str) -> None:
        self._elements, self.blocks = parse_leaf_blocks(html)
        self._sizes, self._lengths = Counter(), Counter()
        for block in self.blocks:
            self._sizes[block.element] += _count_non_link_chars(block)
            self._lengths[block.element] += len(block.text)
        for element in reversed(self._elements[1:]):
            self._sizes[element.parent] += self._sizes[element]
            self._lengths[element.parent] += self._lengths[element]
        self._roles = self._inherited_roles()

        self._containers = [_find_container(block) for block in self.blocks]
        self._direct = Counter()
        for block, container in zip(self.blocks, self._containers):
            if self._roles[block.element] <= {"article"}:
                self._direct[container] += _count_non_link_chars(block)
        self._core = max(self._direct, key=self._direct.get, default=None)
        self.headline = self._best_heading()
        self._section = self._headline_section()
        self._known = self._ancestries()
        self.ancestries = [self._known[block.element] for block in self.blocks]
        self.landmarks_agree = self._known[self._core].below_section > 0

    def features(self) -> list[list[str]]:
        """Return the feature names for each block."""
        landmark = self.headline.element if self.headline else self._core
        has_article = "article" in self._known[landmark].roles
        core_in_section = self.landmarks_agree
        total_chars = sum(self._direct.values()) or 1
        state = "before" if self.headline else "without"
        features = []
        for block, container, ancestry in zip(
            self.blocks, self._containers, self.ancestries
        ):
            text, tag = block.text, block.element.tag
            position, state = (
                ("headline", "after") if block is self.headline else (state, state)
            )
            word_bucket = min(text.count(" ").bit_length(), 7)
            link_bucket = round(3 * block.link_share)
            has_cue = len(text) <= _CUE_CHARS and bool(
                _BOILERPLATE_CUES.search(text.lower())
            )
            role_flags = (
                f"{has_article} {'article' in ancestry.roles} {ancestry.is_furniture}"
            )
            context = f"{ancestry.below_section > 0} {ancestry.is_furniture} {position}"
            landmark_flags = f"{core_in_section} {ancestry.below_core > 0} {ancestry.below_section > 0} {container is self._core}"
            features.append(
                [
                    f"tag {tag} {context}",
                    f"tag {tag} in {container.tag}",
                    f"words {word_bucket} {tag in _TEXT_TAGS}",
                    f"links {link_bucket} {tag == 'p'} {block.link_share > 0.9}",
                    f"links {link_bucket > 1} {position}",
                    f"plain around {round(3 * self._sizes[container] / self._lengths[container])}",
                    f"cue {has_cue} {tag == 'p'} {role_flags}",
                    f"share {round(4 * self._direct[container] / total_chars)} {ancestry.below_section > 0}",
                    f"marked {role_flags}",
                    f"marked {role_flags} {context}",
                    f"depth {min(ancestry.below_section, 5)} {tag in _TEXT_TAGS} {position}",
                    f"section {self._section and self._section.tag == 'body'} {context} {ancestry.below_core > 0}",
                    f"landmarks {landmark_flags} {position}",
                    f"headed {self.headline and self.headline.element.tag} {core_in_section} {context}",
                    f"landmarks {landmark_flags} {tag in _TEXT_TAGS} {link_bucket > 1}",
                    *(
                        f"within {name} {ancestry.below_section > 0}"
                        for name in ancestry.tags
                    ),
                    *("role " + name for name in ancestry.roles),
                ]
            )
        return features

    def edges(self) -> list[int]:
        """Return the edge type between each block and the previous one; 0 for the first block."""
        edge_types = [0] * len(self.blocks)
        for i in range(1, len(edge_types)):
            previous, current = self._containers[i - 1 : i + 1]
            distance = (
                0
                if previous is current
                else (
                    1 if previous.parent is current or current.parent is previous else 2
                )
            )
            edge_types[i] = 2 * distance + (
                self.ancestries[i - 1].roles != self.ancestries[i].roles
            )
        return edge_types

    def _inherited_roles(self) -> dict[Element, frozenset[str]]:
        """Map each element to its own and inherited roles.

        An element that contains an ``h1`` or ``main`` and most of the text is a layout wrapper, so its own role is
        ignored unless it is ``article`` or ``header``.
        """
        wrappers = set()
        half_size = self._sizes[self._elements[0]] / 2
        for element in reversed(self._elements):
            if element.tag in ("h1", "main") or element in wrappers:
                wrappers.add(element.parent)
        roles = {None: frozenset()}
        for element in self._elements:
            is_wrapper = (
                element in wrappers
                and self._sizes[element] > half_size
                and element.role not in ("article", "header")
            )
            inherited = roles[element.parent]
            roles[element] = (
                inherited
                if is_wrapper or not element.role
                else inherited | {element.role}
            )
        return roles

    def _best_heading(self) -> Block | None:
        """Return the first highest-level heading outside the boilerplate, preferring those followed by body text."""
        candidates = [
            block
            for block in self.blocks
            if self._roles[block.element] <= {"article", "header"}
        ]

        def rank_heading(i: int) -> tuple:
            heading = candidates[i]
            roles = self._roles[candidates[i].element]
            following = takewhile(
                lambda block: block.element.tag != heading.element.tag,
                candidates[i + 2 : i + 4],
            )
            precedes_text = any(
                block.link_share < 0.7
                for block in [*candidates[i + 1 : i + 2], *following]
            )
            is_site_title = roles == {"header"} or heading.link_share > 0.9
            return (
                not precedes_text,
                int(heading.element.tag[1]) + 1.5 * is_site_title,
                "article" not in roles,
            )

        heading_indices = [
            i
            for i, block in enumerate(candidates)
            if block.element.tag in _HEADING_TAGS
        ]
        return (
            candidates[min(heading_indices, key=rank_heading)]
            if heading_indices
            else None
        )

    def _headline_section(self) -> Element | None:
        """Return the smallest element enclosing the headline that is more than a heading group."""
        section = self.headline.element if self.headline else None
        while section and (
            self._sizes[section] <= _count_non_link_chars(self.headline)
            or "header" in self._roles[section]
        ):
            section = section.parent
        return section

    def _ancestries(self) -> dict[Element | None, Ancestry]:
        ancestries = {None: Ancestry()}
        for element in self._elements:
            tags, _, below_core, below_section = ancestries[element.parent]
            if element.tag in _STRUCTURAL_TAGS:
                tags |= {
                    (
                        "inner article"
                        if element.tag == "article" and "article" in tags
                        else element.tag
                    )
                }
            below_core += below_core > 0 or element is self._core
            below_section += below_section > 0 or element is self._section
            ancestries[element] = Ancestry(
                tags, self._roles[element], below_core, below_section
            )
        return ancestries


def _count_non_link_chars(block: Block) -> int:
    return round(len(block.text) * (1 - block.link_share))


def _find_container(block: Block) -> Element:
    """Return a block's parent container, skipping one grouping element such as a list or blockquote."""
    container = block.element.parent or block.element
    return container.parent if container.tag in _GROUPING_TAGS else container
