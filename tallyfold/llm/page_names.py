"""Classify HTML elements and build DOM path hashes from their classes and ids."""

from __future__ import annotations

import re
from hashlib import blake2b

from tallyfold.llm.page_tree import Container

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))

# Class and id keywords that indicate article content or boilerplate.
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())
_ADVERT_WORDS = frozenset(
    "ad ads adslot advert advertisement advertising adverts promo sponsor sponsored".split()
)
_NOTICE_WORDS = frozenset(
    "consent cookie cookies gdpr newsletter notice share sharing signup social subscribe".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    _NOTICE_WORDS,
    """alert aside banner breadcrumb breadcrumbs comment commentlist comments copyright disclaimer
    discussion foot footer header masthead menu modal nav navbar navigation pager pagination popup
    recommended related replies reply respond side sidebar toolbar topbar widget""".split(),
)

# Boilerplate keywords that also commonly start a topic name, e.g. "side-effects".
_AMBIGUOUS_WORDS = frozenset("discussion foot recommended related side social".split())

# All page layout keywords. A name containing any other word may describe the topic instead.
_LAYOUT_WORDS = _BOILERPLATE_WORDS.union(
    ARTICLE_WORDS,
    """area articles bar block bottom box btn button buttons col column container form holder icon
    icons inner item items left link links list outer page panel posts primary right row secondary
    section site slot stories thread top unit wrap wrapper""".split(),
)

# Words that identify a modifier class: modifier words before the last word, state words as the last.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_STATE_WORDS = frozenset("closed disabled enabled open".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile("[A-Za-z]*[0-9]+[A-Za-z][A-Za-z0-9]*")
_NUMERIC_SUFFIX = re.compile("(?<=[a-z]{4})[-_]?[0-9]+$")


class ElementNames:
    """An element's tokenised names, excluding generated names and modifiers like ``has-menu``.

    Heading ids are ignored because they only repeat the heading text.
    """

    def __init__(self, element: Container) -> None:
        self._tag = element.tag
        self._names: list[tuple[str, list[str]]] = []
        for attr in (
            ("class",) if element.tag in HEADING_TAGS else ("class", "id", "itemprop")
        ):
            for name in element.attributes.get(attr, "").split():
                words = _split_name(name)
                is_modifier = _MODIFIER_WORDS.intersection(
                    words[:-1]
                ) or _STATE_WORDS.intersection(words[-1:])
                if words and not is_modifier and not _GENERATED_NAME.fullmatch(name):
                    self._names.append((attr, words))
        self.words = {word for _, words in self._names for word in words}

    def furniture_words(self, leading_text: str, has_title: bool) -> set[str]:
        """Return the boilerplate keywords in a container's names, given its leading text.

        Sites also name containers after their topic, which can cause false positives. A name is
        treated as a topic if it has a non-layout word and that word comes last, the element is an
        article, or the name is an id that repeats ``leading_text``. An article with a headline is
        never flagged by name.
        """
        is_article = self._tag in ("article", "main") or any(
            ARTICLE_WORDS.issuperset(words) for _, words in self._names
        )
        keywords: set[str] = set()
        for attr, words in self._names:
            matches = _BOILERPLATE_WORDS.intersection(words)
            if matches and not _LAYOUT_WORDS.issuperset(words):
                is_anchor = attr == "id" and self._tag == "section"
                if (
                    is_article
                    or attr == "id"
                    and set(words) <= set(_split_name(leading_text))
                ):
                    continue
                if words[-1] not in _LAYOUT_WORDS:
                    matches = frozenset() if is_anchor else matches - _AMBIGUOUS_WORDS
            keywords |= matches
        return set() if is_article and has_title else keywords

    def is_inline_furniture(self) -> bool:
        """Whether an inline element is an advert, a notice or a share link."""
        return not self.words.isdisjoint(_ADVERT_WORDS) or any(
            _NOTICE_WORDS.intersection(words) and _LAYOUT_WORDS.issuperset(words)
            for _, words in self._names
        )


def path_names(container: Container) -> list[str]:
    """Return the classes, falling back to the id, with known page-specific parts removed.

    Strips numeric suffixes, as in ``post-17``, and drops modifiers such as ``tag-travel``.
    """
    attributes = container.attributes
    names = (attributes.get("class") or attributes.get("id", "")).lower().split()
    return [
        _NUMERIC_SUFFIX.sub("", name)
        for name in names
        if name.split("-")[0] not in _MODIFIER_WORDS
    ]


def extend(parent_paths: tuple[int, int], container: Container) -> tuple[int, int]:
    """Append ``container`` to its parent's strict and loose paths and return the new hashes.

    A strict segment uses the tag and all names. A loose segment uses only the tag and first class,
    so it is stable across pages whose ids and additional classes vary.
    """
    names = path_names(container)
    first_class = names[:1] if container.attributes.get("class") else []
    strict = ".".join([f"{parent_paths[0]}/{container.tag}", *sorted(set(names))])
    loose = ".".join([f"{parent_paths[1]}~{container.tag}", *first_class])
    return _hash(strict), _hash(loose)


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _hash(path: str) -> int:
    return int.from_bytes(blake2b(path.encode(), digest_size=8).digest(), signed=True)
