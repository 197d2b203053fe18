"""Parse HTML into a flat list of text fragments, with the range and hashes of each element's subtree.

The parser is lenient, like a browser's, and non-recursive, so it handles malformed, truncated and
arbitrarily nested pages.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Separator between blocks. Text fragments never contain this character.
BREAK = "\n"

# Void elements have no content, raw text elements have content that is neither parsed nor rendered,
# and block elements start a new block of text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements that make up article prose.
PROSE_TAGS = frozenset("blockquote h1 p pre".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
ADVERT_WORDS = frozenset("ad ads advert advertisement adverts sponsored".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related share sidebar social subscribe""".split()
)

# Generic layout words that are ignored when classifying a label. Any other word next to a boilerplate
# keyword, as in "related-work" or "share-price", means the label does not indicate boilerplate.
CONTAINER_WORDS = frozenset(
    "area bar box buttons container links list main page posts section site top wrapper".split()
)

# Ids and roles that identify a page's main content.
MAIN_LABELS = frozenset("content main main-content".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?
    |<(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}

# Python rejects very long integer strings. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A subtree covering the fragments in ``[first, end)``, with ``chars`` non-whitespace characters.

    Attributes:
        furniture: whether the markup flags it as boilerplate. ``hidden`` and ``main`` are also
            derived from the markup.
        path: a hash of the tags and classes from the root to this element.
        signature: a hash of its tags and text. Attributes and whitespace are ignored because they
            vary between pages that share a template.
        shape: a hash of its path and the set of its children's shapes (``parts``). Menus that differ
            only in text or number of entries have the same shape.
        prose: the number of prose elements and line breaks; ``titles`` counts the ``h1`` elements.
    """

    tag: str
    first: int
    path: int = 0
    furniture: bool = False
    hidden: bool = False
    main: bool = False
    end: int = 0
    chars: int = 0
    signature: int = 0
    shape: int = 0
    prose: int = 0
    titles: int = 0
    parts: set[int] = field(default_factory=set)

    @property
    def is_story(self) -> bool:
        """Whether the element contains both a title and other prose."""
        return 0 < self.titles < self.prose

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or is contained in it."""
        return self.first <= other.first and other.end <= self.end

    def absorb(self, content: str | bytes, num_chars: int) -> None:
        """Update the signature and character count with a child element or text fragment."""
        self.signature = xxh3_64_intdigest(content, self.signature) >> 1
        self.chars += num_chars


class Outline:
    """A parsed page: its text fragments (``pieces``) and non-empty block and boilerplate ``elements``."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags: Counter[str] = Counter()
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW_TAGS:
                if not match[3].endswith("/"):
                    position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start(tag, match[3])
        self._text(html[position:])
        while len(self._open) > 1:
            self._close()

    def _text(self, raw_text: str) -> None:
        decoded = (
            unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        text = decoded.replace(BREAK, " ")
        self.pieces.append(text)
        if non_whitespace := "".join(text.split()):
            self._open[-1].absorb(non_whitespace, len(non_whitespace))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            if self._open_tags["p"]:
                self._end("p")
            while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self.pieces.append(BREAK)
        elif attributes.endswith("/"):
            return
        parent, (path_segment, is_boilerplate, is_hidden, is_main) = self._open[
            -1
        ], _classify_element(tag, attributes)
        parent.prose += tag == "br"
        # Other inline elements are tracked only to find the end of boilerplate with the same tag.
        should_track = (
            tag in BLOCK_TAGS or is_boilerplate or is_hidden or self._open_tags[tag]
        )
        if should_track and tag not in VOID_TAGS:
            path_hash = xxh3_64_intdigest(path_segment, parent.path)
            self._open.append(
                Element(
                    tag, len(self.pieces), path_hash, is_boilerplate, is_hidden, is_main
                )
            )
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        if tag in BLOCK_TAGS:
            self.pieces.append(BREAK)

    def _close(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.chars:
            parent, element.end = self._open[-1], len(self.pieces)
            element.absorb(element.tag, 0)
            element.shape = (
                xxh3_64_intdigest(str(sum(element.parts)), element.path) >> 1
            )
            element.prose += element.tag in PROSE_TAGS
            element.titles += element.tag == "h1"
            parent.absorb(element.signature.to_bytes(8, "little"), element.chars)
            parent.parts.add(element.shape)
            parent.prose += element.prose
            parent.titles += element.titles
            self.elements.append(element)
        return element.tag


def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return an element's path segment and whether it is boilerplate, hidden or the main content."""
    if tag in ("html", "body") or not attributes:
        return tag, tag in BOILERPLATE_TAGS, False, tag == "main"
    attr_values = {
        name: raw_value.strip("\"'")
        for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    # Ignore heading ids, which are generated from the heading text.
    element_id = "" if re.fullmatch("h[1-6]", tag) else attr_values.get("id", "")
    classes = attr_values.get("class", "")
    id_and_roles = f"{element_id} {attr_values.get('role', '')}".split()
    keywords = BOILERPLATE_WORDS if tag in BLOCK_TAGS else ADVERT_WORDS
    label_words = (
        set(re.findall("[a-z]+", label)) - CONTAINER_WORDS
        for label in classes.split() + id_and_roles
    )
    return (
        f"{tag} {re.sub('[0-9]+', '', classes)}",
        tag in BOILERPLATE_TAGS
        or any(words and words <= keywords for words in label_words),
        "hidden" in attr_values
        or bool(re.search(r"display\s*:\s*none", attr_values.get("style", ""))),
        tag == "main" or not MAIN_LABELS.isdisjoint(id_and_roles),
    )
