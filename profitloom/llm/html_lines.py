"""Parse HTML into lines of visible text, each annotated with flags derived from the enclosing markup."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

# Per-line bit flags. ARTICLE is greater than MAIN, so a higher value under CONTENT_ZONE_MASK is a more specific zone.
MAIN, ARTICLE, PROSE, TITLE, HEADER, FURNITURE, HIDDEN, _BOX = (
    1 << bit for bit in range(8)
)
CONTENT_ZONE_MASK = MAIN | ARTICLE

_MARKUP_PATTERN = re.compile(
    r"""<(?: (script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]) .*? (?:</\1[^<>]*>|\Z)
           | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")

# Void elements have no content, prose elements hold running text, and block elements start and end a line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address article aside body br center details dialog div dl fieldset figure footer form header hgroup hr html
    main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_TAG_FLAGS = (
    dict.fromkeys(_PROSE_TAGS, PROSE)
    | dict.fromkeys("aside dialog footer menu nav".split(), FURNITURE)
    | dict.fromkeys(
        "audio button canvas noscript object select svg template video".split(), HIDDEN
    )
    | {
        "article": ARTICLE | MAIN,
        "form": _BOX,
        "h1": PROSE | TITLE,
        "header": HEADER,
        "main": MAIN,
    }
)
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies search share sidebar social sponsor sponsored subscribe""".split()
)
# Neutral words that only describe position or structure, as in "top-ad" or "comment-list".
_LAYOUT_WORDS = frozenset(
    """area articles author bar block body bottom box buttons col column container content form global inner item
    items left links list main meta page panel post posts primary right secondary section side signup site slot text
    thread top unit user widget wrap wrapper""".split()
)
# Exact class, id and role values that identify the article or the main content column.
_CONTENT_NAME_FLAGS = dict.fromkeys(
    "content main main-content".split(), MAIN
) | dict.fromkeys(
    "article article-body article-content entry-content post post-body post-content story story-body".split(),
    CONTENT_ZONE_MASK,
)
# When locating the article, text length is multiplied by this factor once per enclosing container.
_BOX_DISCOUNT = 0.25


class Page(NamedTuple):
    """A page's text lines, with the bit flags of each line in ``marks``.

    A *container* is a form, or an element whose class, id or role suggests boilerplate. It may be real boilerplate or
    just a wrapper around the article. ``boxes`` holds the id of each line's innermost container, and ``outer_boxes``
    holds the parent id of each container. Container 0 is the page itself.
    """

    lines: list[str]
    marks: bytes
    boxes: list[int]
    outer_boxes: list[int]

    @classmethod
    def without_markup(cls, lines: list[str]) -> "Page":
        """Create a page from plain lines, with no markup information."""
        return cls(lines, bytes(len(lines)), [0] * len(lines), [0])

    def size_of(self, indices: Iterable[int]) -> int:
        """Return the total character count of the given lines."""
        return sum(len(self.lines[i]) for i in indices)

    def without_furniture(self, indices: list[int]) -> list[int]:
        """Filter out the indices of lines that are boilerplate or lie outside an ``article`` or ``main`` element.

        Teasers use these elements too, so they only count if they contain the headline or at least half of the text.
        """
        indices = [i for i in indices if not self.marks[i] & FURNITURE]
        wrapper_ids = self._wrappers(indices)
        indices = [i for i in indices if self.boxes[i] in wrapper_ids]
        headline_indices = {
            i
            for i in indices
            if self.marks[i] & TITLE and self.marks[i] & CONTENT_ZONE_MASK
        }
        for zone in (ARTICLE, MAIN):
            zone_indices = {i for i in indices if self.marks[i] & zone}
            if zone_indices and (
                zone_indices & headline_indices
                or 2 * self.size_of(zone_indices) >= self.size_of(indices)
            ):
                return sorted(
                    headline_indices
                    | {i for i in zone_indices if not self.marks[i] & HEADER}
                )
        return [i for i in indices if not self.marks[i] & HEADER]

    def _wrappers(self, indices: list[int]) -> set[int]:
        """Return the ids of the article's container and its ancestors.

        Containers are ranked by whether they hold a headline or article element, then by depth-discounted text length.
        """
        depths = [0]
        lines_by_container = defaultdict(list)
        for parent_id in self.outer_boxes[1:]:
            depths.append(depths[parent_id] + 1)
        for i in indices:
            lines_by_container[self.boxes[i]].append(i)

        def score_container(container_id: int) -> tuple[bool, float]:
            has_article_markup = any(
                self.marks[i] & (TITLE | ARTICLE)
                for i in lines_by_container[container_id]
            )
            return (
                has_article_markup,
                self.size_of(lines_by_container[container_id])
                * _BOX_DISCOUNT ** depths[container_id],
            )

        container_id, wrapper_ids = max(
            lines_by_container, key=score_container, default=0
        ), {0}
        while container_id:
            wrapper_ids.add(container_id)
            container_id = self.outer_boxes[container_id]
        return wrapper_ids


def extract_visible_lines(page_html: str) -> Page:
    """Extract the non-empty text blocks, decoding character references and collapsing whitespace.

    Scripts, styles, comments and hidden elements are skipped. Any string is parsed in linear time, even if malformed:
    unclosed elements end with the page, and unmatched end tags are ignored.
    """
    parser, offset = _LineParser(), 0
    for token in _MARKUP_PATTERN.finditer(page_html):
        start, end = token.span()
        if start > offset:
            parser.text(page_html[offset:start])
        offset = end
        _, closing_slash, tag, attributes = token.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.text(page_html[offset:])
    parser.end_line()
    return Page(
        parser.lines, bytes(parser.line_marks), parser.line_boxes, parser.outer_boxes
    )


class _LineParser:
    def __init__(self):
        self.lines = []
        self.line_marks = []
        self.line_boxes = []
        self.outer_boxes = [0]
        self._parts = []
        self._open_counts = Counter()
        # Stack of open elements, each as (tag, flags, depth of the nearest block, innermost container id).
        self._open = [("", 0, 0, 0)]

    def text(self, raw_text: str) -> None:
        if not self._open[-1][1] & HIDDEN:
            self._parts.append(
                _unescape_html(raw_text) if "&" in raw_text else raw_text
            )

    def end_line(self) -> None:
        if self._parts:
            if line := " ".join("".join(self._parts).split()):
                _, flags, _, container_id = self._open[self._open[-1][2]]
                self.lines.append(line)
                # Text directly inside a container is the boilerplate its name refers to, not wrapped article content.
                self.line_marks.append(flags | FURNITURE if flags & _BOX else flags)
                self.line_boxes.append(container_id)
            self._parts = []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                block_tag := self._open[self._open[-1][2]][0], ()
            ):
                self.close(block_tag)
        if tag in _VOID_TAGS or (not is_block and attributes.endswith("/")):
            return
        _, inherited_flags, block_depth, container_id = self._open[-1]
        flags = _TAG_FLAGS.get(tag, 0)
        if attributes and tag not in ("html", "body", "main"):
            use_name_flags = is_block and tag not in _HEADING_TAGS
            flags |= _get_attribute_flags(attributes) & (
                ~0 if use_name_flags else HIDDEN
            )
        if self._open_counts["article"] and (tag == "article" or flags & _BOX):
            flags |= FURNITURE
        elif tag == "main":
            inherited_flags &= ~FURNITURE
        elif flags & _BOX:
            self.outer_boxes.append(container_id)
            container_id = len(self.outer_boxes) - 1
        self._open.append(
            (
                tag,
                inherited_flags & ~_BOX | flags,
                len(self._open) if is_block else block_depth,
                container_id,
            )
        )
        self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        while self._open_counts[tag]:
            current_tag = self._open[-1][0]
            if (
                current_tag in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _TAG_FLAGS
            ):
                return
            self._open.pop()
            self._open_counts[current_tag] -= 1
            if current_tag == tag:
                return


def _get_attribute_flags(attributes: str) -> int:
    flags = 0
    for name, raw_value in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = raw_value.strip("\"'")
        if name in ("class", "id", "role"):
            for token in value.split():
                flags |= _get_name_flags(token)
        elif name == "itemprop" and value == "articlebody":
            flags |= CONTENT_ZONE_MASK
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            flags |= HIDDEN
    return flags


def _get_name_flags(token: str) -> int:
    """Return the flags for one class, id or role. Names with an unrecognised word, like "related-work", get none."""
    words = set(re.findall("[a-z]+", token)) - _LAYOUT_WORDS
    if words == {"header"}:
        return HEADER
    return (
        _BOX
        if words and words - {"header"} <= _BOILERPLATE_WORDS
        else _CONTENT_NAME_FLAGS.get(token, 0)
    )


def _unescape_html(raw_text: str) -> str:
    # Truncate decimal references: int() rejects thousands of digits, and eight digits are already out of range.
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text)
        if "&#" in raw_text
        else raw_text
    )
