"""Extract article text by wrapper induction over pages from the same site.

The pages' DOM trees are merged into one tree of slots by simple tree matching (Yang, 1991). Text
that appears in the same slot on most pages is template text. The slot with the most non-template
text contains the article. Menus, adverts and comments also vary between pages, so they are
detected by their markup, their link density, or their position outside the article's slot.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from reeltally.llm.html_tree import PROSE, Node, Page
from reeltally.llm.tree_matching import Call, TreeMatcher, Shape, run

# Text counts as template if this fraction of pages (at least two) have it in the same slot.
TEMPLATE_TEXT_THRESHOLD = 0.8
# Articles can share lines by chance, so body text must be on this many pages to count as template.
MIN_PAGES_FOR_PROSE = 8
MENU_LINK_DENSITY = 0.8
# Score multiplier, applied once for being in an article element and once for having the headline.
ARTICLE_BONUS = 3

# Tags treated as repeated records even without a class, and tags that are only parts of a text.
RECORD_TAGS = frozenset(("article", "section", "tr"))
CONTENT_TAGS = frozenset(
    (PROSE, *"dl figure h1 ol table tbody tfoot thead tr ul".split())
)


@dataclass(slots=True, eq=False)
class Slot:
    """A position in the site's layout, with statistics aggregated over the nodes mapped to it."""

    shape: Shape
    children: list["Slot"] = field(default_factory=list)
    pages_by_text: Counter[str] = field(default_factory=Counter)
    n_nodes: int = 0
    most_blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    varying_chars: int = 0


@dataclass(slots=True, eq=False)
class Path:
    """A path from the root to a node. ``declared`` is true within an article or main element."""

    node: Node
    above: "Path | None" = None
    declared: bool = False


class Wrapper:
    """Learns the layout of one or more pages and extracts their articles."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self._slots: dict[Node, Slot] = {}
        self._holders: dict[Path, Path] = {}
        self._matcher = TreeMatcher()
        root = Slot(self._matcher.shape("body"))
        for page in pages:
            run(self._merge(root, page.root, self._shapes(page)))
        self._prose = {page.root: list(_iter_content_paths(page)) for page in pages}
        unique_pages = _deduplicate_pages(pages)
        self._min_pages = max(2, TEMPLATE_TEXT_THRESHOLD * len(unique_pages))
        for page in unique_pages:
            self._count_texts(page)
        for page in pages:
            self._weigh_slots(page)

    def extract(self, page: Page) -> str:
        paths = self._prose[page.root]
        if not paths:
            return ""
        main, start, end = self._article(page, paths)
        texts, template_mask = [], []
        for path in paths:
            leaf = path.node
            if start <= leaf.first < end and not self._is_menu(path, main):
                for block in page.blocks[leaf.first : leaf.end]:
                    texts.append(block.text)
                    template_mask.append(self._is_template(path, main, block.text))
        content = [
            text for text, is_template in zip(texts, template_mask) if not is_template
        ]
        return " ".join(content or texts)

    def _shapes(self, page: Page) -> dict[Node, Shape]:
        """Compute each node's shape, collapsing each run of repeated records to its first."""
        nodes, shapes = [page.root], {}
        for node in nodes:
            nodes.extend(node.children)
        for node in reversed(nodes):
            children = [shapes[group[0]] for group in _group_repeated_children(node)]
            shapes[node] = self._matcher.shape(node.label, children)
        return shapes

    def _merge(self, slot: Slot, node: Node, shapes: dict[Node, Shape]) -> Call:
        """Merge a node into a slot, adding new slots for unmatched children."""
        self._slots[node] = slot
        slot.n_nodes += 1
        slot.most_blocks = max(slot.most_blocks, node.end - node.first)
        if not node.children:
            return
        matches = self._matcher.partners(slot.shape, shapes[node])
        merged, n_consumed = [], 0
        for index, nodes in enumerate(_group_repeated_children(node)):
            if index in matches:
                merged += slot.children[n_consumed : matches[index] + 1]
                n_consumed = matches[index] + 1
            else:
                merged.append(Slot(self._matcher.shape(nodes[0].label)))
            for child in nodes:
                yield self._merge(merged[-1], child, shapes)
        slot.children = merged + slot.children[n_consumed:]
        slot.shape = self._matcher.shape(
            node.label, [child.shape for child in slot.children]
        )

    def _count_texts(self, page: Page) -> None:
        slot_texts = {
            (self._slots[path.node], block.text)
            for path in self._prose[page.root]
            for block in page.blocks[path.node.first : path.node.end]
        }
        for slot, text in slot_texts:
            slot.pages_by_text[text] += 1

    def _weigh_slots(self, page: Page) -> None:
        for path in self._prose[page.root]:
            leaf = path.node
            slot = self._slots[leaf]
            container_slot = self._slots[self._holder(path).node]
            for text, link_chars in page.blocks[leaf.first : leaf.end]:
                slot.chars += len(text)
                slot.link_chars += link_chars
                if slot.pages_by_text[text] < self._min_pages:
                    container_slot.varying_chars += len(text) - link_chars

    def _holder(self, path: Path) -> Path:
        """Return the path to the innermost container that has a leaf's blocks as paragraphs."""
        visited = []
        while (
            path.above and path not in self._holders and self._is_text_part(path.node)
        ):
            visited.append(path)
            path = path.above
        container = self._holders.get(path, path)
        self._holders.update(dict.fromkeys(visited, container))
        return container

    def _is_text_part(self, node: Node) -> bool:
        return node.tag in CONTENT_TAGS or (
            node.tag not in ("article", "main") and self._slots[node].most_blocks < 2
        )

    def _article(self, page: Page, paths: list[Path]) -> tuple[Node, int, int]:
        """Return the node scoring highest on non-template text, and its article's block range."""
        headlines = [
            leaf.first
            for leaf in (path.node for path in paths if path.above.node.tag == "h1")
            if self._slots[leaf].pages_by_text[page.blocks[leaf.first].text]
            < self._min_pages
        ]

        def score_candidate(path: Path) -> float:
            node = path.node
            slot = self._slots[path.node]
            in_article = path.declared
            has_h1 = any(
                node.first <= headline < node.end for headline in headlines[:1]
            )
            return (1 + slot.varying_chars / slot.n_nodes) * ARTICLE_BONUS ** (
                in_article + has_h1
            )

        path = max(dict.fromkeys(map(self._holder, paths)), key=score_candidate)
        main, article = path.node, path
        while article and article.node.tag != "article":
            article = article.above
        if article:
            start, end = article.node.first, article.node.end
        else:
            siblings = path.above.node.children if path.above else [main]
            parts = [
                node for node in siblings if self._slots[node] is self._slots[main]
            ]
            start, end = parts[0].first, parts[-1].end
        if not any(start <= headline < end for headline in headlines):
            start = max(
                (headline for headline in headlines if headline < start), default=start
            )
        return main, start, end

    def _is_menu(self, path: Path, main: Node) -> bool:
        parent, leaf = path.above.node, path.node
        slot = self._slots[leaf]
        outside_prose = (
            parent.tag != "h1" and self._slots[parent] is not self._slots[main]
        )
        return outside_prose and slot.link_chars >= MENU_LINK_DENSITY * slot.chars

    def _is_template(self, path: Path, main: Node, text: str) -> bool:
        parent, leaf = path.above.node, path.node
        n_pages = self._slots[leaf].pages_by_text[text]
        if n_pages < self._min_pages or parent.tag == "th":
            return False
        in_prose = (
            parent.tag in CONTENT_TAGS or self._slots[parent] is self._slots[main]
        )
        return n_pages >= MIN_PAGES_FOR_PROSE or not in_prose


def _group_repeated_children(node: Node) -> list[list[Node]]:
    """Group a node's children so that each run of repeated records (e.g. comments) is one entry."""
    groups: list[list[Node]] = []
    for child in node.children:
        is_record = child.tag in RECORD_TAGS or child.label != child.tag
        if is_record and groups and groups[-1][0].label == child.label:
            groups[-1].append(child)
        else:
            groups.append([child])
    return groups


def _iter_content_paths(page: Page) -> Iterator[Path]:
    """Yield the paths to all leaves outside boilerplate elements, in document order."""
    root_path = Path(page.root)
    stack = [(node, root_path, False) for node in reversed(page.root.children)]
    while stack:
        node, parent, headlines_only = stack.pop()
        if node.furniture and not _wraps_article(page, node):
            if node.furniture != "header" or not parent.declared:
                continue
            headlines_only = True
        path = Path(node, parent, parent.declared or node.tag in ("article", "main"))
        if node.tag == PROSE and (not headlines_only or parent.node.tag == "h1"):
            yield path
        stack += [(child, path, headlines_only) for child in reversed(node.children)]


def _wraps_article(page: Page, node: Node) -> bool:
    """Return whether apparent boilerplate (e.g. a form or ``with-sidebar``) wraps the article."""
    if node.tag == "main":
        return True
    if node.furniture == node.tag != "form":
        return False
    if not any(node.first <= headline.first < node.end for headline in page.headlines):
        return False
    n_chars = sum(len(block.text) for block in page.blocks[node.first : node.end])
    return node.tag in ("article", "h1") or 2 * n_chars > sum(
        len(text) for text, _ in page.blocks
    )


def _deduplicate_pages(pages: Sequence[Page]) -> list[Page]:
    """Keep one page per article, so that duplicated articles are not mistaken for template text."""

    def get_heading_key(page: Page) -> tuple:
        return page.title, *(
            tuple(page.blocks[h1.first : h1.end]) for h1 in page.headlines
        )

    def get_longest_block(page: Page) -> str:
        return max((block.text for block in page.blocks), key=len, default="")

    pages_by_key = {get_heading_key(page): page for page in pages if page.blocks}
    if len(pages_by_key) < 2:
        pages_by_key = {get_longest_block(page): page for page in pages if page.blocks}
    return list(pages_by_key.values())
