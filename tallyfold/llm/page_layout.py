"""Separate a page's main article content from its boilerplate."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple
from zlib import crc32

from tallyfold.llm.page_names import (
    ARTICLE_WORDS,
    HEADING_TAGS,
    ElementNames,
    extend,
    path_names,
)
from tallyfold.llm.page_tree import Block, Container, Page, parse_page

# Tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)

# Boilerplate keywords that often appear in the name of a full-page wrapper, e.g. "sidebar-right".
_WRAPPER_WORDS = frozenset(
    "aside footer header menu nav navbar navigation side sidebar".split()
)

# Headings that introduce comments, related links or adverts in a few common languages.
_BOILERPLATE_HEADING = re.compile(
    r"""\W*+\d*+\s*+(?:
        comments? | replies | leave\ a\ (?:comment|reply) | commentaires? | kommentare | comentarios
        | related\ (?:articles|posts|stories)
        | advertisement | sponsored | publicité | anzeige | publicidad
    )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)

# Elements that belong to an article's text flow and are never the article container itself.
_FLOW_TAGS = frozenset(
    """address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup
    li ol p pre summary table tbody tfoot thead tr ul""".split()
)

# A headline followed by more characters than this is unlikely to be a site name with a tagline.
_MAX_TAGLINE_LENGTH = 200

# Score multiplier for a headline and body inside a container whose name suggests boilerplate.
_NAME_PENALTY = 0.05


class PathVote(NamedTuple):
    """One page's vote on a DOM path.

    For an article candidate, ``place`` is its zero-based rank among the strict paths, or among the
    loose paths if ``is_loose`` is set. For a container with a class or id nested in the page's top
    candidate, ``text`` and ``article`` are checksums of its own text and of that candidate's text,
    and ``is_link`` indicates whether it is mostly link text.
    """

    path: int
    place: int | None = None
    text: int | None = None
    article: int | None = None
    is_link: bool | None = None
    is_loose: bool = False


@dataclass(slots=True)
class _ContentStats:
    """Content statistics for a container. Only ``whole_size`` includes boilerplate."""

    whole_size: int = 0
    size: int = 0
    linked: int = 0
    links: int = 0
    blocks: int = 0
    heading_size: int = 0
    title_size: int = 0
    title_in_flow: bool = False
    title_claimed: bool = False
    has_main: bool = False
    is_promising: bool = False
    has_promising: bool = False
    flow_credit: float = 0.0
    box_credit: float = 0.0
    boxes: int = 0
    checksum: int = 0

    @property
    def credit(self) -> float:
        """Text score. Non-link text has full weight, or half if split across child containers."""
        return self.flow_credit + self.box_credit * (0.9 if self.boxes == 1 else 0.5)

    @property
    def is_story(self) -> bool:
        """Whether the container has a headline directly above body text."""
        return self.title_in_flow and self.flow_credit > _MAX_TAGLINE_LENGTH

    def add(self, block: Block, is_data: bool) -> None:
        """Add a direct text block. One or two links in a data cell do not count as navigation."""
        self.whole_size += len(block.text)
        self.size += len(block.text)
        self.linked += block.linked
        self.links += 0 if is_data and block.links <= 2 else block.links
        self.blocks += 1
        self.checksum += crc32(block.text.encode(errors="replace"))
        self.flow_credit += len(block.text) - 0.9 * block.linked

    def take_in(self, child: _ContentStats, tag: str) -> None:
        """Merge in the statistics of a non-boilerplate child."""
        self.size += child.size
        self.linked += child.linked
        self.links += child.links
        self.blocks += child.blocks
        self.checksum += child.checksum
        self.heading_size += child.size if tag in HEADING_TAGS else child.heading_size
        self.title_size += child.size if tag == "h1" else child.title_size
        self.title_claimed |= child.title_claimed
        self.has_promising |= child.has_promising or child.is_promising
        self.has_main |= child.has_main or tag == "main"
        self.has_main |= tag == "article" and child.title_size > 0
        if tag in _FLOW_TAGS:
            self.flow_credit += child.credit
            self.title_in_flow |= child.title_in_flow or tag == "h1"
        elif tag == "section" or child.blocks == 1 and tag not in ("article", "main"):
            self.flow_credit += 0.8 * child.credit
        elif child.blocks:
            self.box_credit += child.credit
            self.boxes += 1

    def claim_title(self, is_root: bool) -> float:
        """Assign the headline to this container if eligible, and return a score multiplier.

        A headline belongs to the smallest container that also has body text, and that container's
        ancestors are penalised. A headline in its own container with several siblings is treated
        as the site name.
        """
        if self.title_claimed:
            return 0.5
        self.title_claimed = 0 < 2 * self.title_size <= self.size
        introduces_body = self.title_in_flow or self.boxes <= 1 and not is_root
        if not (self.title_claimed and introduces_body):
            return 1
        return 8 if self.is_story else 3


class Layout:
    """A parsed page with a strict path, a loose path and an article score for each container.

    Containers explicitly marked up as boilerplate are excluded. Boilerplate-like names only lower
    a container's score, and votes from other pages on the same host can override them.
    """

    def __init__(self, html: str | None) -> None:
        self._page = parse_page(
            html, lambda element: ElementNames(element).is_inline_furniture()
        )
        containers = self._page.containers
        self._names = list(map(ElementNames, containers))
        self._paths = [(0, 0)] * len(containers)
        self._scores = [0.0] * len(containers)
        self._declared = [False] * len(containers)
        self._named = [False] * len(containers)
        self._contents = self._judge_from_the_leaves_up(spare_frames=False)
        if not self._contents[0].has_promising:
            self._contents = self._judge_from_the_leaves_up(spare_frames=True)
        excluded = list(self._declared)
        self._doubted = list(self._named)
        for i, container in enumerate(containers):
            excluded[i] |= excluded[container.parent]
            self._doubted[i] |= self._doubted[container.parent]
            if excluded[i]:
                self._scores[i] = 0
                continue
            self._paths[i] = extend(self._paths[container.parent], container)
            if self._doubted[i]:
                self._scores[i] *= _NAME_PENALTY * self._contents[i].is_story

    def ballot(self) -> list[PathVote]:
        """Return votes for containers with a nonzero score and named descendants of the top one."""
        ranked = [i for i in self._best_first() if self._scores[i]]
        votes = []
        for is_loose in (False, True):
            candidates = dict.fromkeys(self._paths[i][is_loose] for i in ranked)
            votes += [
                PathVote(path, rank, is_loose=is_loose)
                for rank, path in enumerate(candidates)
            ]
        for i in self._within(ranked[:1])[1:] if ranked else ():
            container = self._page.containers[i]
            stats = self._contents[i]
            if (
                stats.size
                and path_names(container)
                and container.tag not in HEADING_TAGS
            ):
                article_checksum = self._contents[ranked[0]].checksum
                is_link = stats.links > 0 and 2 * stats.linked > stats.size
                votes.append(
                    PathVote(
                        self._paths[i][0],
                        None,
                        stats.checksum,
                        article_checksum,
                        is_link,
                    )
                )
        return votes

    def extract(
        self, article_paths: Sequence[int] = (), template_paths: Collection[int] = ()
    ) -> str:
        """Return the best container's text, preferring the first match in ``article_paths``.

        An article split across similar sibling containers is reassembled. Containers matching
        ``template_paths`` are dropped along with the boilerplate.
        """
        ranked = self._best_first()
        matches = (
            i for path in article_paths for i in ranked if self._stands_on(i, path)
        )
        included = set(
            self._within(self._parts(next(matches, ranked[0])), template_paths)
        )
        return "\n".join(
            block.text for block in self._page.blocks if block.owner in included
        )

    def _best_first(self) -> list[int]:
        return sorted(
            range(len(self._scores)), key=lambda i: (-self._scores[i], self._doubted[i])
        )

    def _stands_on(self, index: int, path: int) -> bool:
        """Whether a container matches ``path``. Loose paths are ambiguous, so match only likely articles."""
        (strict, loose), has_class = (
            self._paths[index],
            "class" in self._page.containers[index].attributes,
        )
        is_candidate = (
            self._contents[index].is_promising or has_class and self._scores[index] > 0
        )
        return path == strict or path == loose and is_candidate

    def _parts(self, best: int) -> list[int]:
        """Return ``best``, plus its same-path siblings if its name indicates an article body."""
        containers = self._page.containers
        if not self._names[best].words & {"body", "content", "text"}:
            return [best]
        return [
            i
            for i, other in enumerate(containers)
            if (other.parent, self._paths[i])
            == (containers[best].parent, self._paths[best])
            and (i == best or not self._is_furniture(i))
        ]

    def _within(
        self, roots: Sequence[int], template_paths: Collection[int] = ()
    ) -> list[int]:
        """Return ``roots``, then their descendants, pruning boilerplate and ``template_paths``."""
        included = dict.fromkeys(roots)
        for i in range(roots[0] + 1, len(self._paths)):
            is_excluded = self._is_furniture(i) or self._paths[i][0] in template_paths
            if self._page.containers[i].parent in included and not is_excluded:
                included[i] = None
        return list(included)

    def _is_furniture(self, index: int) -> bool:
        return self._declared[index] or self._named[index]

    def _own_contents(self) -> list[_ContentStats]:
        """Aggregate each container's direct blocks, treating table cells in an article as data."""
        containers = self._page.containers
        all_stats = [_ContentStats() for _ in containers]
        in_article = [False] * len(containers)
        for i, container in enumerate(containers):
            in_article[i] = (
                in_article[container.parent]
                or _article_markup_score(container, self._names[i].words) > 1
            )
        for block in self._page.blocks:
            is_cell = containers[block.owner].tag in ("td", "th")
            all_stats[block.owner].add(
                block, is_data=is_cell and in_article[block.owner]
            )
        return all_stats

    def _judge_from_the_leaves_up(self, spare_frames: bool) -> list[_ContentStats]:
        """Score containers bottom-up, flag boilerplate, and return per-container statistics."""
        containers = self._page.containers
        all_stats = self._own_contents()
        leading_blocks = _find_leading_blocks(self._page)
        page_size = sum(stats.size for stats in all_stats)
        for i in reversed(range(len(containers))):
            container, stats, names = containers[i], all_stats[i], self._names[i]
            if _is_article_entry(container, stats):
                container = replace(container, tag="section")
            weight = _article_markup_score(container, names.words) * stats.claim_title(
                is_root=not i
            )
            self._scores[i] = stats.credit * weight
            stats.is_promising = weight > 1 and stats.size > 0
            if not i:
                break
            leading_text = leading_blocks.get(i, "")
            keywords = names.furniture_words(leading_text, stats.title_size > 0)
            exemptions = _get_boilerplate_exemptions(
                container, names.words, stats, page_size
            )
            keep_wrapper = spare_frames and _is_page_wrapper(
                container, keywords, stats, page_size
            )
            is_removable = not keep_wrapper and not stats.has_main
            self._named[i] = is_removable and bool(keywords - exemptions)
            self._declared[i] = is_removable and _is_explicit_boilerplate(
                container, stats, leading_text, exemptions
            )
            all_stats[container.parent].whole_size += stats.whole_size
            if not self._is_furniture(i):
                all_stats[container.parent].take_in(stats, container.tag)
        return all_stats


def _find_leading_blocks(page: Page) -> dict[int, str]:
    """Map each container that starts with a heading or direct text to that block's text."""
    leading_blocks, seen = {}, {0}
    for block in page.blocks:
        i = block.owner
        owner = page.containers[block.owner]
        target = owner.parent if owner.tag in HEADING_TAGS else i
        if target not in seen and owner.tag not in ("td", "th"):
            leading_blocks[target] = block.text
        while i not in seen:
            seen.add(i)
            i = page.containers[i].parent
    return {
        target: text
        for target, text in leading_blocks.items()
        if page.containers[target].tag not in _FLOW_TAGS
    }


def _is_article_entry(container: Container, stats: _ContentStats) -> bool:
    """Whether a nested article is a section with its own subheading, such as a live blog entry."""
    is_nested = container.tag == "article" and container.in_article
    return is_nested and stats.heading_size > 0 and not stats.title_size


def _is_page_wrapper(
    container: Container, keywords: set[str], stats: _ContentStats, page_size: int
) -> bool:
    """Whether a form or boilerplate-named container wraps the article and most of the page."""
    indicators = keywords - _WRAPPER_WORDS | {container.tag} & _BOILERPLATE_TAGS - {
        "form"
    }
    is_boilerplate = (
        bool(indicators) or container.attributes.get("role") in _BOILERPLATE_ROLES
    )
    return (
        not is_boilerplate and stats.has_promising and 2 * stats.whole_size > page_size
    )


def _get_boilerplate_exemptions(
    container: Container, words: set[str], stats: _ContentStats, page_size: int
) -> set[str]:
    """Return exemptions for an article's own header and for a form that wraps the whole page."""
    exemptions = set()
    in_content = (
        container.in_article
        or container.in_main
        or words & {"article", "entry", "post"}
    )
    introduces_body = (
        stats.title_size or container.in_article and stats.heading_size == stats.size
    )
    if (
        in_content
        and introduces_body
        or container.tag in HEADING_TAGS
        and "site" not in words
    ):
        exemptions.add("header")
    if stats.whole_size > 0.9 * page_size and stats.whole_size > stats.size:
        exemptions.add("form")
    return exemptions


def _is_explicit_boilerplate(
    container: Container, stats: _ContentStats, leading_text: str, exemptions: set[str]
) -> bool:
    """Whether a container is boilerplate based on its tag, role, heading or link density."""
    # The HTML spec uses nested articles for comments on the outer article.
    is_comment = (
        container.tag == "article" and container.in_article and not stats.title_size
    )
    by_heading = _BOILERPLATE_HEADING.fullmatch(leading_text) and not (
        stats.is_promising or stats.title_size
    )
    is_menu = (
        stats.links >= 3 and stats.linked > 0.7 * stats.size and container.tag != "p"
    )
    by_tag = container.tag in _BOILERPLATE_TAGS and container.tag not in exemptions
    by_role = container.attributes.get("role") in _BOILERPLATE_ROLES
    return any((is_comment, by_heading, is_menu, by_tag, by_role))


def _article_markup_score(container: Container, words: set[str]) -> float:
    """Score how strongly a container's markup suggests that it is the article."""
    if (
        container.tag in _FLOW_TAGS
        or container.tag == "section"
        and container.in_article
    ):
        return 0
    if (
        container.tag == "article"
        or container.attributes.get("itemprop") == "articleBody"
    ):
        return 4
    is_main = container.tag == "main" or container.attributes.get("role") == "main"
    return 1.5 if is_main or words & ARTICLE_WORDS else 1
