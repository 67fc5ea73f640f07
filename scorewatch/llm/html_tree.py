"""Parse HTML into a tree of block elements with text nodes as leaves, and extract per-node features."""

import re
from bisect import bisect
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
# Maps each block-level tag to its node kind.
_TAG_KINDS = {
    tag: kind
    for kind, tags in {
        "article": "article",
        "main": "main",
        "headline": "h1",
        "heading": "h2 h3 h4 h5 h6",
        "prose": "p pre blockquote",
        "listing": "ul ol dl li dt dd caption figure figcaption details summary",
        "box": "div section center hgroup table thead tbody tfoot tr td th",
        "header": "header",
        "furniture": "nav aside footer form fieldset legend menu dialog address search",
    }.items()
    for tag in tags.split()
}
# Maps a start tag to (open tags it implicitly closes, scope tags that bound the search for them).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in class, id, role and itemprop attributes, grouped by the element type they suggest.
_HINTS = {
    "furniture": re.compile(
        r"ads?|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner"
        r"|nav|navbar|navigation|menu\w*|(bread)?crumbs?|pager|pagination|masthead|topbar|toolbar"
        r"|foot|footer|contentinfo|copyright|legal|disclaimer"
        r"|side|sidebar|aside|rail|widgets?|complementary|related|recommend\w*|popular|trending|teasers?"
        r"|share|sharing|social|tags|newsletter|subscri\w*|signup|login|search|paywall"
        r"|cookies?|consent|gdpr|notices?|alert|popup|modal|dialog|overlay"
        r"|comments?|commentlist|repl(y|ies)|respond|responses?|discussion|disqus|feedback"
    ),
    "header": re.compile("head|header|top|byline|meta"),
    "content": re.compile(
        "article|articlebody|main|content|post|entry|story|body|text|prose"
    ),
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A class such as "has-sidebar" or "tag-social" describes the page, not the element it is set on.
_MODIFIER = re.compile(r"(?<!\S)(?:\S+[-_])?(?:has|with|no|tag|category)[-_]\S+")

# Minimum number of non-link characters for a text node to count as a paragraph.
_PARAGRAPH_CHARACTERS = 80
# Bin edges for each numeric feature.
_BINS = {"length": (25, 80, 250), "links": (0.1, 0.5, 0.9), "share": (0.1, 0.3, 0.6)}
_FLAGS = ("has_headline", "in_furniture", "beside_landmark", "beside_story")
FEATURES = (
    *(f"kind:{kind}" for kind in sorted({*_TAG_KINDS.values(), "page", "text"})),
    *(f"hint:{hint}" for hint in _HINTS),
    *(
        f"{name}:{bin_index}"
        for name, edges in _BINS.items()
        for bin_index in range(len(edges) + 1)
    ),
    *_FLAGS,
)


@dataclass(slots=True)
class Node:
    """An element or text node (kind ``text``). ``parent`` is the index of an earlier node, or -1 for the root."""

    parent: int
    kind: str
    hints: list[str] = field(default_factory=list)
    tag: str = ""
    text: str = ""
    characters: int = 0
    link_characters: int = 0
    paragraphs: int = 0
    has_headline: bool = False
    in_furniture: bool = False
    in_landmark: bool = False
    beside_landmark: bool = False
    beside_story: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this element as boilerplate, such as a menu, advert or comment."""
        return self.kind == "furniture" or "furniture" in self.hints


def _match_hints(attributes: dict[str, str | None]) -> list[str]:
    names = _MODIFIER.sub(
        "",
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        ),
    )
    words = [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)]
    return [
        hint for hint, pattern in _HINTS.items() if any(map(pattern.fullmatch, words))
    ][:1]


class _TreeBuilder(HTMLParser):
    """Lenient parser that infers common missing end tags as a browser would and never fails on malformed HTML."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node(-1, "page")]
        # Stack of open elements: (tag, index of its own or enclosing block, block tag, whether its text is skipped).
        self._open = [("", 0, "", False)]
        self._places: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_characters = 0

    def _innermost(self, tags) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        if self._open[-1][1] != self._open[depth - 1][1]:
            self.end_run()
        while len(self._open) > depth:
            self._places[self._open.pop()[0]].pop()

    def end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_characters, len(text))
            self.nodes.append(
                Node(
                    self._open[-1][1],
                    "text",
                    text=text,
                    characters=len(text),
                    link_characters=link_chars,
                )
            )
        self._pieces, self._link_characters = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _TAG_KINDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS.get(tag, ((), ()))
            if self._innermost(tags_to_close) > self._innermost(scope_tags):
                self._close_from(self._innermost(tags_to_close))
            elif (block_tag := self._open[-1][2]) == "p" or block_tag in HEADINGS:
                self._close_from(self._innermost([block_tag]))
        _, block, block_tag, is_skipped = self._open[-1]
        if tag in ("br", "hr") and not is_skipped:
            self.end_run()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        is_hidden = (
            "hidden" in attributes
            or _INVISIBLE.search(attributes.get("style") or "") is not None
        )
        is_skipped = is_skipped or is_hidden or tag in _SKIPPED_TAGS
        if tag in _TAG_KINDS and not is_skipped:
            self.end_run()
            self.nodes.append(
                Node(
                    block,
                    _TAG_KINDS[tag],
                    _match_hints(attributes) if attrs else [],
                    tag,
                )
            )
            block, block_tag = len(self.nodes) - 1, tag
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, block, block_tag, is_skipped))

    def handle_endtag(self, tag):
        depth = self._innermost(HEADINGS if tag in HEADINGS else [tag])
        # Closing an inline formatting tag must not close blocks that were opened inside it.
        if depth and (
            tag in _TAG_KINDS or tag == "a" or self._open[depth][1] == self._open[-1][1]
        ):
            self._close_from(depth)

    def handle_data(self, data):
        if not self._open[-1][3]:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if self._places.get("a") else 0

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)


def _simplify_tree(nodes: list[Node]) -> list[Node]:
    """The tree without empty elements and without unnamed boxes that only wrap all of their parent's text.

    An element around the headline and most of the text is no furniture, even if it is a form or named like one.
    """
    sizes = [node.characters for node in nodes]
    main_flags = [node.kind in ("headline", "main") for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        sizes[nodes[index].parent] += sizes[index]
        main_flags[nodes[index].parent] |= main_flags[index]

    retained_nodes, new_indices = nodes[:1], [0]
    for node, size, has_main_content in zip(
        nodes[1:], sizes[1:], main_flags[1:], strict=True
    ):
        if has_main_content and 2 * size > sizes[0] and node.is_furniture:
            node.kind, node.hints = "box" if node.kind == "furniture" else node.kind, []
        is_redundant = not size or (node.kind, node.hints, size) == (
            "box",
            [],
            sizes[node.parent],
        )
        node.parent = new_indices[node.parent]
        new_indices.append(node.parent if is_redundant else len(retained_nodes))
        if not is_redundant:
            retained_nodes.append(node)
    return retained_nodes


def _find_landmark(nodes: list[Node]) -> int | None:
    """Return the index of the best ``article`` or ``main`` element with a headline or over 30% of the text, if any.

    Prefers ``article`` elements, then those with a headline, then the largest.
    """
    candidates = [
        (node.kind == "article", node.has_headline, node.characters, -index)
        for index, node in enumerate(nodes)
        if node.kind in ("article", "main")
        and not node.in_furniture
        and (node.has_headline or node.characters > 0.3 * nodes[0].characters)
    ]
    return -max(candidates)[-1] if candidates else None


def _find_story_container(nodes: list[Node]) -> int | None:
    """Return the index of the innermost element containing a headline and body text, if there is exactly one.

    A ``section`` is only part of a story, so it resolves to its nearest non-section ancestor.
    """
    containers = {
        index
        for index, node in enumerate(nodes)
        if node.has_headline
        and not node.in_furniture
        and (
            node.paragraphs > 1
            or node.characters - node.link_characters > 0.3 * nodes[0].characters
        )
    }
    innermost = containers - {nodes[index].parent for index in containers}
    if len(innermost) != 1:
        return None
    (index,) = innermost
    while nodes[index].tag == "section":
        index = nodes[index].parent
    return index


def _places(nodes: list[Node], target: int | None) -> list[str]:
    """Label each node relative to ``target``: ``inside`` (its subtree), ``around`` (its ancestors) or ``beside``."""
    if target is None:
        return ["around"] * len(nodes)
    relations = ["beside"] * len(nodes)
    for index in range(target, len(nodes)):
        relations[index] = (
            "inside" if index == target else relations[nodes[index].parent]
        )
    while (target := nodes[target].parent) >= 0:
        relations[target] = "around"
    return relations


def parse(html: str | None, *, anonymous: bool = False) -> list[Node]:
    """Parse HTML into nodes in document order, each with counts of the non-boilerplate text in its subtree.

    ``anonymous`` ignores hints and treats semantic containers as plain ``div`` elements.
    """
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_run()
    nodes = builder.nodes
    for node in nodes if anonymous else ():
        node.kind, node.hints = (
            "box"
            if node.kind in ("article", "main", "header", "furniture")
            else node.kind
        ), []
    nodes = _simplify_tree(nodes)
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        if not node.is_furniture:
            parent.characters += node.characters
            parent.link_characters += node.link_characters
            is_paragraph = (
                node.kind == "text"
                and node.characters - node.link_characters >= _PARAGRAPH_CHARACTERS
            )
            parent.paragraphs += node.paragraphs + is_paragraph
            parent.has_headline |= node.has_headline or node.kind == "headline"
    for node in nodes[1:]:
        node.in_furniture = node.is_furniture or nodes[node.parent].in_furniture

    landmark = _find_landmark(nodes)
    story = (
        None
        if landmark is not None and nodes[landmark].kind == "article"
        else _find_story_container(nodes)
    )
    for node, landmark_rel, story_rel in zip(
        nodes, _places(nodes, landmark), _places(nodes, story), strict=True
    ):
        node.in_landmark, node.beside_landmark = (
            landmark_rel == "inside",
            landmark_rel == "beside",
        )
        node.beside_story = story_rel == "beside"
    return nodes


def features(node: Node, page: Node) -> list[str]:
    """Return the names of the ``FEATURES`` that are active for a node."""
    metrics = {"links": node.link_characters / max(node.characters, 1)}
    if node.kind == "text":
        metrics["length"] = node.characters
    elif node.kind in ("page", "box", "article", "main"):
        metrics["share"] = (node.characters - node.link_characters) / max(
            page.characters - page.link_characters, 1
        )
    return [
        f"kind:{node.kind}",
        *(f"hint:{hint}" for hint in node.hints),
        *(
            f"{name}:{bisect(_BINS[name], value)}"
            for name, value in metrics.items()
            if node.characters
        ),
        *(flag for flag in _FLAGS if getattr(node, flag)),
    ]
