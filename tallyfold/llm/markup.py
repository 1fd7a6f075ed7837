"""Single-pass HTML tokenizer that tolerates malformed markup."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

# Matches everything between a tag's name and its closing bracket. Quoted values may contain ">".
_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""

# Matches a comment, raw text element, tag or declaration. Each may be truncated by the end of the
# input, so unterminated markup never causes a failed match and a rescan.
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
        | (script|style|textarea|title)(?![^\s/>]){_TAG_BODY}(?:(?<=/)>|.*?(?:</\1[^>]*>?|\Z))
        | (/?)([a-z][^\s/>]*+)({_TAG_BODY})>?
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


def tokens(html: str) -> Iterator[tuple[str | None, bool, str, str]]:
    """Yield ``(name, is_end_tag, tag_body, following_text)`` for each tag.

    The name is ``None`` for the start of the page and for comments, scripts and similar markup.
    """
    parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    yield None, False, "", _decode(parts[0])
    for slash, name, tag_body, text in zip(
        *(parts[group::5] for group in (2, 3, 4, 5))
    ):
        yield name and name.lower(), slash == "/", tag_body, _decode(text)


def attributes(tag_body: str) -> dict[str, str]:
    """Parse a start tag's attributes. Attributes without a value map to an empty string."""
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(tag_body)
    }


def _decode(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))
