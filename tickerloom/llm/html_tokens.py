"""Lenient HTML tokenizer that splits even malformed pages into tags and text runs."""

import html
import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){ATTRIBUTES_PATTERN}(?<!/)>
      .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES_PATTERN})(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)
    | (?P<text>.[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{32,};?")

# HTML elements grouped by layout role; all others are treated as containers.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rp rt ruby s samp select small span strike strong sub sup svg time tt u var wbr".split()
)
TEXT_BLOCK_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre "
    "table tbody td tfoot th thead tr ul".split()
)
SIBLING_CLOSED_TAGS = set("dd dt li option td th tr".split())

# Tags, and parts of class, id and role names, that indicate boilerplate.
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_NAMES = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies reply share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Names with these prefixes describe an element's context or topic, not its purpose.
QUALIFIER_PREFIXES = ("category", "has", "no", "tag", "with")

# Non-lead articles are treated as teasers unless together they hold this fraction of the words.
ARTICLE_SHARE = 0.1


class Token(NamedTuple):
    """A tag or a run of text.

    Attributes:
        zone: ``article`` inside the page's lead article, ``unmarked`` anywhere else the markup
            allows main text, and ``outside`` where it does not.
        linked: Whether most words in the token's block are link text.
        role: ``text``, or a tag's layout role: ``inline``, ``block`` or ``container``.
        content: The decoded text, or the tag name.
        size: The word count for text, or 1 for a tag.
    """

    zone: str
    linked: bool
    role: str
    content: str
    size: int


@dataclass(slots=True)
class Element:
    """An HTML element with its token range and word counts, including its descendants."""

    name: str
    start: int
    stop: int = 0
    is_furniture: bool = False
    mark: str = ""
    words: int = 0
    linked_words: int = 0
    has_headline: bool = False


class Page:
    """The tokens and elements of a parsed page. Scripts, styles and comments are skipped."""

    def __init__(self, source: str) -> None:
        self._root = Element("", 0)
        self._open = [self._root]
        self._open_names = Counter()
        self._blocks = [self._root]
        self._elements: list[Element] = []
        self._items: list[tuple[Element, str, str, int]] = []
        for match in MARKUP_PATTERN.finditer(source):
            if match["text"]:
                self._add_text(match["text"])
            elif match["closing"]:
                self._add_tag(match["name"].lower())
                self._close(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        while len(self._open) > 1:
            self._close(self._open[-1].name)

    def bare_tokens(self) -> list[Token]:
        """Return all tokens as ``unmarked``, ignoring semantic markup."""
        return [self._token(pos, "unmarked") for pos in range(len(self._items))]

    def tokens(self) -> dict[int, Token]:
        """Return zoned tokens by position, with each boilerplate element collapsed to one tag."""
        retained_elements, positions = self._without(self._is_furniture)
        zones = self._zones([e for e in retained_elements if e.words], positions)
        if any(e.mark == "article" and e.words for e in retained_elements):
            _, positions = self._without(lambda e: self._is_furniture(e) or _is_menu(e))
        return {pos: self._token(pos, zones.get(pos, "outside")) for pos in positions}

    def _zones(
        self, text_elements: list[Element], positions: list[int]
    ) -> dict[int, str]:
        """Assign a zone to each position that may hold main text, possibly in several articles."""
        articles = [e for e in text_elements if e.mark == "article"]
        main_elements = [e for e in text_elements if e.mark == "main"]
        landmarks = main_elements + [e for e in text_elements if e.name == "h1"]
        lead_article = max(
            articles, key=lambda e: (e.has_headline, e.words), default=None
        )
        if not lead_article or not self._leads(lead_article, landmarks, positions):
            return dict.fromkeys(
                (
                    _inner_token_positions(main_elements + articles)
                    if main_elements
                    else positions
                ),
                "unmarked",
            )

        zones = dict.fromkeys(_inner_token_positions([lead_article]), "article")
        secondary_positions = (
            _inner_token_positions(articles).intersection(positions).difference(zones)
        )
        text_block_positions = [
            pos
            for pos in secondary_positions
            if self._items[pos][0].name in TEXT_BLOCK_TAGS
        ]
        if text_block_positions and self._words(
            text_block_positions
        ) >= ARTICLE_SHARE * self._words(positions):
            zones |= dict.fromkeys(secondary_positions, "unmarked")
        return zones

    def _leads(
        self, article: Element, landmarks: list[Element], positions: list[int]
    ) -> bool:
        """Check whether an article has a headline and overlaps every landmark, or has all words."""
        if article.has_headline:
            return all(
                e.start < article.stop and article.start < e.stop for e in landmarks
            )
        return not self._words(
            [pos for pos in positions if not article.start <= pos < article.stop]
        )

    def _words(self, positions: list[int]) -> int:
        return sum(
            self._items[pos][3] for pos in positions if self._items[pos][1] == "text"
        )

    def _is_furniture(self, element: Element) -> bool:
        """Check for boilerplate, exempting wrappers around the headline and most of the text."""
        wraps_page = element.has_headline and 2 * element.words > self._root.words
        return element.is_furniture and not (
            wraps_page and not _is_mostly_links(element)
        )

    def _without(
        self, should_exclude: Callable[[Element], bool]
    ) -> tuple[list[Element], list[int]]:
        """Return retained elements and positions; excluded elements keep only their opening tag."""
        retained_elements, positions, next_pos = [], [], 0
        for element in self._elements:
            if element.start < next_pos:
                continue
            if should_exclude(element):
                positions += range(next_pos, element.start + 1)
                next_pos = element.stop
            else:
                retained_elements.append(element)
        return retained_elements, [*positions, *range(next_pos, len(self._items))]

    def _token(self, pos: int, zone: str) -> Token:
        block, role, content, size = self._items[pos]
        return Token(zone, _is_mostly_links(block), role, content, size)

    def _add_text(self, raw_text: str) -> None:
        text = (
            html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        word_count = len(text.split())
        self._open[-1].words += word_count
        self._open[-1].linked_words += word_count if self._open_names["a"] else 0
        self._items.append((self._blocks[-1], "text", text, word_count))

    def _add_tag(self, name: str) -> None:
        role = (
            "inline"
            if name in INLINE_TAGS
            else "block" if name in TEXT_BLOCK_TAGS else "container"
        )
        self._items.append((self._blocks[-1], role, name, 1))

    def _start(self, name: str, attributes: str) -> None:
        block_name = self._blocks[-1].name
        if name not in INLINE_TAGS and (
            block_name == "p" or block_name == name and name in SIBLING_CLOSED_TAGS
        ):
            self._close(block_name)
        element = Element(name, len(self._items), has_headline=name in ("h1", "main"))
        _classify_element(
            element, attributes, in_article=self._open_names["article"] > 0
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_names[name] += 1
        if name not in INLINE_TAGS:
            self._blocks.append(element)
        self._add_tag(name)
        if (
            name in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            self._close(name)

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, and its unclosed descendants."""
        target_depth = self._open_names[name] - 1
        while self._open_names[name] > max(target_depth, 0):
            element = self._open.pop()
            element.stop, parent = len(self._items), self._open[-1]
            parent.words += element.words
            parent.linked_words += element.linked_words
            parent.has_headline |= element.has_headline
            self._open_names[element.name] -= 1
            if element is self._blocks[-1]:
                self._blocks.pop()


def _inner_token_positions(elements: list[Element]) -> set[int]:
    """Return the positions inside the elements, after each opening tag, visiting each only once."""
    positions, next_pos = set(), 0
    for element in sorted(elements, key=lambda e: e.start):
        positions.update(range(max(element.start + 1, next_pos), element.stop))
        next_pos = max(next_pos, element.stop)
    return positions


def _is_mostly_links(element: Element) -> bool:
    return 2 * element.linked_words > element.words


def _is_menu(element: Element) -> bool:
    return (
        element.name in ("div", "ol", "ul")
        and element.linked_words == element.words > 0
    )


def _classify_element(element: Element, attributes: str, in_article: bool) -> None:
    """Flag an element as boilerplate, article or main content from its tag and attributes."""
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    boilerplate_hints = {element.name} & BOILERPLATE_TAGS
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [part.lower() for part in NAME_PART_PATTERN.findall(name)]
        if parts and parts[0] not in QUALIFIER_PREFIXES:
            boilerplate_hints |= BOILERPLATE_NAMES.intersection(parts)
    if in_article:
        boilerplate_hints.discard("header")
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    element.is_furniture = bool(
        boilerplate_hints or is_hidden
    ) and element.name not in ("html", "body")
    if element.name == "article" or attrs.get("itemprop") == "articleBody":
        element.mark = "article"
    elif "main" in (element.name, attrs.get("role")):
        element.mark = "main"
