"""Parse HTML, including malformed pages, into a tree of block elements and their text."""

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from io import BytesIO
from typing import NamedTuple

from xxhash import xxh64_intdigest

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Splitting on this pattern yields text, then four groups for each markup token, then text again.
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
          | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])
            {_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
          | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
          | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numbers this large are not valid code points, and Python refuses to parse very long integers.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags and ARIA roles, grouped by how they affect main content extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_CONTAINER_TAGS = {"center", "div", "dl", "ol", "section", "table", "td", "ul"}
_BOILERPLATE_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav", "select"}
_BOILERPLATE_ROLES = set(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_BLOCK_TAGS = {
    *HEADING_TAGS,
    *_CONTAINER_TAGS,
    *_BOILERPLATE_TAGS,
    *"address article blockquote caption dd details dt fieldset figcaption figure form".split(),
    *"header hgroup li main p pre summary th tr".split(),
}
# Open elements that each start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Common class and id keywords for boilerplate inside or around an article.
_COMMENT_WORDS = {"comment", "comments", "replies"}
_INLINE_BOILERPLATE_WORDS = {
    *_COMMENT_WORDS,
    *"ad ads advert advertisement newsletter promo related".split(),
    *"share social sponsor sponsored subscribe".split(),
}
_BOILERPLATE_WORDS = {
    *_INLINE_BOILERPLATE_WORDS,
    *"banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu modal nav".split(),
    *"navbar navigation notice pagination popup reply sidebar widget".split(),
}
# Words that describe only an element's layout or position.
_LAYOUT_WORDS = {
    *"area articles bar block body bottom box buttons container inline item left links".split(),
    *"list posts right section site slot top wrap wrapper".split(),
}
# Prefixes that mark a name as a topic or state, as in "tag-social" or "has-sidebar".
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}
_COMMENTS_HEADING = re.compile(
    r"\W*(\w+ )?(comments?|replies|responses|commentaires|comentarios|kommentare)[\W\d]*",
    re.IGNORECASE,
)


def node_id(label: str, parent_id: int) -> int:
    """Hash a DOM path to an id that is stable across all pages of a site."""
    return xxh64_intdigest(label.encode(), parent_id % 2**64) >> 1


def _tokenize_names(names: str) -> list[set[str]]:
    """Split each class or id name into words, skipping names that start with a qualifier."""
    tokenized = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names.split()
    )
    return [set(words) for words in tokenized if words and words[0] not in _QUALIFIERS]


def _matches_only_keywords(names: list[set[str]], keywords: set[str]) -> bool:
    return any(
        words & keywords and words - keywords <= _LAYOUT_WORDS for words in names
    )


@dataclass(slots=True, eq=False)
class Element:
    """A block element. ``furniture`` flags boilerplate identified from markup, such as a menu.

    ``suspect`` means a class or id contains a boilerplate keyword, and ``named_as_furniture`` means
    that name has no other meaningful words. ``in_article`` is true inside the page's main article.
    """

    tag: str
    node: int
    parent: "Element | None" = None
    depth: int = 0
    furniture: bool = False
    suspect: bool = False
    named_as_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    in_main: bool = False
    in_comments: bool = False
    holds_title: bool = False
    holds_article: bool = False
    chars: int = 0

    def ancestry(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    element: Element
    text: str
    only_links: bool


class Outline(NamedTuple):
    """A page's non-boilerplate ``elements`` and text ``blocks``, in document order."""

    elements: list[Element]
    blocks: list[Block]

    def packed(self) -> bytes:
        """Serialise to a compact format that loads much faster than reparsing the HTML."""
        indices = {element: index for index, element in enumerate(self.elements)}
        tree = [
            (e.tag, e.node, indices.get(e.parent), e.in_article, e.in_main)
            for e in indices
        ]
        texts = [block.text.encode() for block in self.blocks]
        block_metadata = [
            (indices[b.element], len(t), b.only_links)
            for b, t in zip(self.blocks, texts)
        ]
        # The node hashes and the text compress better with separate Huffman tables.
        compressor = zlib.compressobj()
        header = compressor.compress(
            pickle.dumps((tree, block_metadata))
        ) + compressor.flush(zlib.Z_BLOCK)
        return header + compressor.compress(b"".join(texts)) + compressor.flush()

    @classmethod
    def unpacked(cls, payload: bytes) -> "Outline":
        stream = BytesIO(zlib.decompress(payload))
        (tree, block_metadata), elements = pickle.load(stream), []
        for tag, node, index, in_article, in_main in tree:
            parent = None if index is None else elements[index]
            elements.append(
                Element(tag, node, parent, in_article=in_article, in_main=in_main)
            )
        blocks = [
            Block(elements[index], stream.read(size).decode(), only_links)
            for index, size, only_links in block_metadata
        ]
        return cls(elements, blocks)


class Page:
    """A parsed HTML page, with its ``elements`` and text ``blocks`` in document order."""

    def __init__(self, html: str, site: int) -> None:
        self.elements = [Element("", site)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._in_link = False
        self._only_links = True

        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text:
                self._add_text(text)
        self._end_block()
        self._settle_furniture()

    def outline(self) -> Outline:
        elements = [element for element in self.elements if not element.furniture]
        return Outline(
            elements, [block for block in self.blocks if not block.element.furniture]
        )

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        self._only_links = self._only_links and (
            self._in_link or not any(map(str.isalnum, text))
        )

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if is_end_tag:
                while self._open_tags[tag] and self._close() != tag:
                    pass
            else:
                while self._current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    self._close()
                self._open(tag, attributes)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                only_links = self._only_links and any(map(str.isalnum, text))
                self.blocks.append(Block(self._current, text, only_links))
                self._current.chars += len(text)
            self._pieces, self._only_links = [], True

    def _close(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open_tags[closed.tag] -= 1
        self._in_link = False
        return closed.tag

    def _open(self, tag: str, attributes: str) -> None:
        parent = self._current
        classes = []
        ids = []
        role = None
        is_hidden = False
        if attributes:
            matches = _ATTRIBUTE.findall(attributes)
            attrs = {name.lower(): "".join(value) for name, *value in matches}
            classes, ids = (
                _tokenize_names(attrs.get(name, "")) for name in ("class", "id")
            )
            role = attrs.get("role")
            is_hidden = "hidden" in attrs or bool(
                _HIDDEN_STYLE.search(attrs.get("style", ""))
            )
        words = set().union(*classes, *ids)
        label = " ".join([tag, *sorted(words)])
        # Repeated items such as paragraphs share a node id; unnamed containers are keyed by position.
        if label in _CONTAINER_TAGS:
            self._siblings[parent, tag] += 1
            label = f"{tag} {self._siblings[parent, tag]}"
        if parent.in_main:
            # In the main content, an id is usually a section anchor that describes the topic.
            is_inline_boilerplate = tag not in HEADING_TAGS and _matches_only_keywords(
                ids, _INLINE_BOILERPLATE_WORDS
            )
            is_suspect = has_boilerplate_name = (
                tag == "form"
                or is_inline_boilerplate
                or _matches_only_keywords(classes, _BOILERPLATE_WORDS)
            )
        else:
            has_boilerplate_name = tag in ("form", "header") or _matches_only_keywords(
                classes + ids, _BOILERPLATE_WORDS
            )
            is_suspect = (
                has_boilerplate_name
                or "header" in words
                or bool(words & _BOILERPLATE_WORDS)
            )
        self._current = Element(
            tag,
            node_id(label, parent.node),
            parent,
            parent.depth + 1,
            furniture=parent.furniture
            or is_hidden
            or tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES,
            suspect=is_suspect,
            named_as_furniture=has_boilerplate_name,
            is_article="article" in (tag, role),
            in_main=parent.in_main or "article" in (tag, role) or "main" in (tag, role),
            in_comments=parent.in_comments
            or (has_boilerplate_name and bool(words & _COMMENT_WORDS)),
            holds_title=tag == "h1" or "main" in (tag, role),
        )
        self._open_tags[tag] += 1
        self.elements.append(self._current)

    def _set_comments_apart(self) -> None:
        """Flag a heading like "3 comments" as boilerplate, with later siblings containing articles.

        The heading is flagged only if at least one such sibling exists.
        """
        for element in reversed(self.elements[1:]):
            element.holds_article |= element.is_article
            element.parent.holds_article |= element.holds_article
        headings = {
            block.element.parent: block.element
            for block in self.blocks
            if block.element.tag in HEADING_TAGS
            and _COMMENTS_HEADING.fullmatch(block.text)
        }
        comment_sections = set()
        for element in self.elements if headings else ():
            if element is headings.get(element.parent):
                comment_sections.add(element.parent)
            elif element.parent in comment_sections and element.holds_article:
                element.furniture = headings[element.parent].furniture = True

    def _own_article(self) -> Element | None:
        """Return the article with the title or else most of the text, not a teaser or comment."""
        likely_boilerplate = set()
        for element in self.elements:
            if element.named_as_furniture or element.parent in likely_boilerplate:
                likely_boilerplate.add(element)
        articles = [
            e for e in self.elements if e.is_article and not e.furniture and e.chars
        ]
        if not articles:
            return None
        best = max(
            articles,
            key=lambda e: (e.holds_title, e not in likely_boilerplate, e.chars),
        )
        root = self.elements[0]
        if best in likely_boilerplate:
            is_main_article = best.chars > root.chars and not (
                root.holds_title or best.in_comments
            )
        else:
            is_main_article = 2 * best.chars > root.chars
        return best if best.holds_title or is_main_article else None

    def _settle_furniture(self) -> None:
        """Resolve boilerplate flags. Name matches never flag the main article or its ancestors."""
        self._set_comments_apart()
        root, *descendants = self.elements
        for element in descendants:
            element.furniture |= element.parent.furniture
        for element in reversed(descendants):
            if element.tag == "header" and element.named_as_furniture:
                # A heading in the page-level header is the site name, not the article title.
                element.holds_title = False
            if not element.furniture:
                element.parent.holds_title |= element.holds_title
                if element.holds_title or not element.named_as_furniture:
                    element.parent.chars += element.chars

        main_article = self._own_article()
        main_elements = [
            e
            for e in descendants
            if e.in_main and not e.parent.in_main and not e.is_article
        ]
        protected = {
            ancestor
            for e in filter(None, [main_article, *main_elements[:1]])
            for ancestor in e.ancestry()
        }
        for element in descendants:
            has_title = element.holds_title or not (
                root.holds_title or element.named_as_furniture
            )
            wraps_content = element in protected or (
                has_title and 2 * element.chars > root.chars
            )
            element.furniture |= element.parent.furniture or (
                element.suspect and not wraps_content
            )
            element.in_article = element is main_article or element.parent.in_article
