"""Parse possibly malformed HTML into a tree of block elements and their text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Body text elements. Siblings with the same tag and attribute words are merged into one node.
FLOW_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote".split())
BLOCK_TAGS = FLOW_TAGS | frozenset(
    """address article aside caption center details dialog div dl fieldset figcaption figure footer
    form header hgroup main menu nav ol section summary table tbody td tfoot th thead tr ul
    """.split()
)

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog footer
    gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply share sharing sidebar signup sponsor sponsored subscribe
    toolbar topbar
    """.split()
)

# Tags and roles that mark content, followed by keywords for site headers and for articles.
CONTENT_ROLES = ("article", "main")
_MASTHEAD_WORDS = frozenset(["banner", "header", "masthead", "topbar"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ROOT_TAGS = frozenset(["html", "head", "body"])

# Open elements that each start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*+>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)-\S*")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Node:
    """A block element. Blocks at the same DOM path on pages from one host share a `key`."""

    key: int
    parent: "Node | None" = None
    plain: bool = False
    furniture: bool = False
    article: "Node | None" = None
    layout: list[str] = field(default_factory=list)
    children: dict[str, list["Node"]] = field(default_factory=dict)
    runs: list[str] = field(default_factory=list)
    link_chars: int = 0


class Page:
    """A parsed page, whose `nodes` list parents before their children.

    A node is `plain` if it is an unlabelled part of its parent's body text. `furniture` flags nodes
    marked up as boilerplate, such as menus, adverts or comments. A node's `article` is the outermost
    enclosing element marked up as content. `main` is the first such element, outside sidebars and
    footers, that is the main landmark or contains a first-level heading.
    """

    def __init__(self, html: str, host: str):
        self.nodes = [Node(digest(host))]
        self.main: Node | None = None
        self._pieces: list[tuple[Node | None, str]] = []
        self._open: list[tuple[str, Node]] = [("", self.nodes[0])]
        self._open_tags: Counter[str] = Counter()
        self._link_depth = 0
        self._headlines: set[Node] = set()
        self._mastheads: set[Node] = set()
        parts = _MARKUP.split(html)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[i::5] for i in range(2, 6))):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        if self._headlines and not self.main:
            self._unwrap()

    def text_of(self, nodes: set[Node]) -> str:
        """Return the text of `nodes` in page order, single-spaced within and between blocks."""
        fragments = (
            text for node, text in self._pieces if node is None or node in nodes
        )
        return " ".join("".join(fragments).split())

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("�", text))
        node = self._open[-1][1]
        self._pieces.append((node, text))
        if run := text.strip():
            node.runs.append(run)
            node.link_chars += len(run) if self._link_depth else 0

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._pieces.append((None, " "))
        if (
            tag in _VOID_TAGS
            or tag in _ROOT_TAGS
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        while is_block and self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        parent = self._open[-1][1]
        attr_words, role, is_hidden = _parse_attributes(attributes)
        signals = _boilerplate_signals(tag, attr_words, parent)
        is_boilerplate = is_hidden or bool(signals)
        if is_block or is_boilerplate:
            node = self._child(parent, tag, attr_words + "!" * is_boilerplate)
            node.furniture = is_boilerplate
            self._open.append((tag, node))
            self._open_tags[tag] += 1
            if tag in CONTENT_ROLES or role in CONTENT_ROLES:
                node.article = parent.article or node
            if signals & _MASTHEAD_WORDS:
                self._mastheads.add(node)
            if tag in ("h1", "main") or role == "main":
                self._confirm(node)

    def _confirm(self, landmark: Node) -> None:
        """Set the main content from `landmark` and mark it and its ancestors as non-boilerplate."""
        if self.main or any(self._open_tags[tag] for tag in ("aside", "nav", "footer")):
            return
        self._headlines.add(landmark)
        node = self.main = landmark.article
        while node:
            node.furniture = False
            node = node.parent

    def _unwrap(self) -> None:
        """Clear the boilerplate flag on wrappers that contain a headline and most of the text.

        This is the fallback for pages whose markup declares no main content.
        """
        sizes = Counter(
            {node: sum(map(len, node.runs)) - node.link_chars for node in self.nodes}
        )
        total = sizes.total()
        headline_containers = set(self._headlines)
        for node in reversed(self.nodes):
            if (
                node in headline_containers
                and node not in self._mastheads
                and 2 * sizes[node] > total
            ):
                node.furniture = False
            if not node.furniture:
                sizes[node.parent] += sizes[node]
                if node in headline_containers:
                    headline_containers.add(node.parent)

    def _child(self, parent: Node, tag: str, attr_words: str) -> Node:
        label = f"{tag} {attr_words}"
        parent.layout.append(label)
        matching_siblings = parent.children.setdefault(label, [])
        if not matching_siblings or tag not in FLOW_TAGS:
            node = Node(
                digest(f"{parent.key} {len(matching_siblings)} {label}"), parent
            )
            node.article = parent.article
            is_body_text = (
                tag in FLOW_TAGS
                or bool(parent.article)
                and tag not in ("div", "header")
            )
            node.plain = is_body_text and not attr_words
            matching_siblings.append(node)
            self.nodes.append(node)
        return matching_siblings[-1]

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self._pieces.append((None, " "))
        if tag == "a":
            self._link_depth = 0
        remaining = self._open_tags.get(tag, 0) - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._close()

    def _close(self) -> None:
        self._open_tags[self._open.pop()[0]] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0


def digest(text: str) -> int:
    """Return a signed 64-bit hash that fits a Spark long."""
    return xxh3_64_intdigest(text.encode()) - 2**63


def _parse_attributes(attributes: str) -> tuple[str, str, bool]:
    """Return the words in an element's class, id and role, its role, and whether it is hidden."""
    attributes = attributes.lower()
    if not any(name in attributes for name in ("class", "id", "role", "style")):
        return "", "", False
    values = {
        name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)
    }
    attr_text = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    words = re.findall("[a-z]+", _STATE_CLASS.sub("", attr_text))
    return " ".join(words), values.get("role", ""), is_hidden


def _boilerplate_signals(tag: str, attr_words: str, parent: Node) -> frozenset[str]:
    if not attr_words and tag not in BOILERPLATE_TAGS:
        return frozenset()
    words = attr_words.split()
    signals = BOILERPLATE_WORDS.intersection(words) | (BOILERPLATE_TAGS & {tag})
    # An article's header contains its title, so it is not boilerplate.
    return (
        signals - {"header"}
        if parent.article or _ARTICLE_WORDS.intersection(words)
        else signals
    )
