"""Wrapper induction: infer the template shared by the pages of a site.

Each page's DOM tree is aligned with the wrapper by simple tree matching (Yang, 1991), and unmatched
nodes are inserted (Zhai and Liu, 2005). Text that is constant across articles is part of the template,
while variable slots hold the content. Near-duplicate pages count as one page throughout.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

from growthledger.llm.dom import HEADINGS, TEXT, Node, remove_boilerplate
from growthledger.llm.editions import Edition, group_article_versions

# Minimum fraction of a slot's pages, or of its text, that must repeat for it to count as constant.
CONSTANT_SHARE = 0.8

# Text on a smaller fraction of a slot's pages is treated as a republished article, not rotating boilerplate.
ROTATING_SHARE = 0.05

# On fewer pages than this, a line may be identical by chance.
MIN_PAGES = 3

# Minimum fraction of a page's variable text that an element must contain to count as the article.
ARTICLE_SHARE = 1 / 3

# Subtree depth compared when matching siblings. Deeper levels are aligned later in the recursion.
LOOKAHEAD = 3

# Up to this many sibling layout nodes without a class are distinguished by position. More are treated as a list.
MAX_COLUMNS = 8

# Above this many groups, siblings are treated as a list and grouped by tag only, since matching is quadratic in groups.
MAX_KINDS = 64

_LAYOUT_TAGS = ("div", "td", "tr", TEXT)
_PROSE_TAGS = HEADINGS | {"p"}
_EMBEDDED_BLOCK_TAGS = HEADINGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "pre",
    "table",
    "ul",
}
_CONTAINER_TAGS = (
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "tbody",
    "td",
    "tr",
)

# A group of similar siblings that map to one slot, such as the paragraphs of an article.
Run = list[Node]

# The key that nodes are matched on: their tag and stable classes.
Label = tuple[str, frozenset[str]]


class Slot:
    """A template node that tracks the page count (`texts`) and total length (`chars`) of each text aligned to it."""

    def __init__(self, label: Label, node: Node):
        self.label = label
        self.looks = _node_signature(node)
        self.children: list[Slot] = []
        self.texts: Counter[str] = Counter()
        self.chars: dict[str, float] = defaultdict(float)
        self.pages = 0

    def varies(self, text: str) -> bool:
        """Return whether `text` appears in this slot on at most one page or a small fraction of pages."""
        return self.texts[text] <= max(ROTATING_SHARE * self.pages, 1)

    @cached_property
    def varying_chars(self) -> int:
        """The total length of this slot's variable text across all pages."""
        return sum(chars for text, chars in self.chars.items() if self.varies(text))

    @cached_property
    def repeated_share(self) -> float:
        """The fraction of this slot's text that is not variable."""
        return 1 - self.varying_chars / (sum(self.chars.values()) or 1)

    @cached_property
    def most_varying(self) -> "Slot":
        """The slot with the most variable text among this slot and its descendants."""
        return max(
            [self, *(child.most_varying for child in self.children)],
            key=lambda slot: slot.varying_chars,
        )


def _stable_classes(pages: Sequence[Node]) -> dict[str, frozenset[str]]:
    """Map each class attribute to its names used on multiple pages. One-offs like `post-17` can't identify a slot."""
    per_page = [{element.classes for element in page.elements()} for page in pages]
    counts = Counter(
        name for attributes in per_page for name in set(" ".join(attributes).split())
    )
    return {
        classes: frozenset(name for name in classes.split() if counts[name] > 1)
        for classes in {""}.union(*per_page)
    }


def _node_signature(node: Node) -> tuple[str, str, str]:
    return node.classes, node.id, node.text


class Wrapper:
    """A template built by merging the DOM trees of `pages` from one site.

    Ads and comments vary between pages just as articles do. With `markup_hints`, elements that the
    markup identifies as such boilerplate are removed from each page in place after it is aligned.
    """

    def __init__(self, pages: Sequence[Node], markup_hints: bool = True):
        self._markup_hints = markup_hints
        self._slot_of: dict[Node, Slot] = {}
        self._runs: dict[Node, list[Run]] = {}
        self._stable_classes = _stable_classes(pages)
        body = Node("body")
        root = Slot(self._label(body), body)
        self._whole_site = Slot(self._label(body), body)
        unique_pages = {}
        for page in pages:
            self._align(root, page)
            self._runs.clear()
            if markup_hints:
                remove_boilerplate(page, page.chars)
            unique_pages.setdefault(tuple(leaf.text for leaf, _ in page.texts()), page)
        for near_duplicates in self._near_copies(list(unique_pages.values())):
            self._count_texts(near_duplicates)

    def _near_copies(self, pages: Sequence[Node]) -> list[list[Node]]:
        """Group near-duplicate pages that contain the same article."""
        headings = [
            [leaf for leaf, parent in page.texts() if parent.tag in HEADINGS]
            for page in pages
        ]
        slot_counts = Counter(
            slot
            for leaves in headings
            for slot in {self._slot_of[leaf] for leaf in leaves}
        )
        text_counts = Counter(
            slot_text
            for leaves in headings
            for slot_text in set(map(self._placed, leaves))
        )
        variable_texts = {
            text
            for (slot, text), count in text_counts.items()
            if count < slot_counts[slot]
        }
        editions = [
            self._edition(
                page, [leaf for leaf in leaves if leaf.text in variable_texts]
            )
            for page, leaves in zip(pages, headings, strict=True)
        ]
        return [
            [pages[index] for index in indices]
            for indices in group_article_versions(editions)
        ]

    def _edition(self, page: Node, variable_headings: list[Node]) -> Edition:
        """Select the content for near-duplicate detection: the main article if unambiguous, else the whole page.

        Outside the main article, only `variable_headings` (those that differ between pages) can form the
        title. The title uses two headings, because the first may be a site section name.
        """
        articles = list(_find_article_nodes(page)) if self._markup_hints else []
        main_articles = [article for article in articles if article.headline]
        if len(articles) == 1 and {leaf for leaf, _ in articles[0].texts()} > set(
            variable_headings
        ):
            main_articles = articles
        headings = [
            leaf
            for article in main_articles
            for leaf, parent in article.texts()
            if parent.tag in HEADINGS
        ]
        return Edition(
            main_articles or [page],
            [leaf.text for leaf in (headings or variable_headings)[:2]],
        )

    def _count_texts(self, near_duplicates: Sequence[Node]) -> None:
        """Count near-duplicates as one page of average length, so their article isn't mistaken for template text."""
        counts_by_slot = defaultdict(Counter)
        for page in near_duplicates:
            for slot, text in dict.fromkeys(
                self._placed(leaf) for leaf, _ in page.texts()
            ):
                counts_by_slot[slot][text] += 1
                counts_by_slot[self._whole_site][text] += 1
        for slot, text_counts in counts_by_slot.items():
            slot.pages += 1
            for text, count in text_counts.items():
                slot.texts[text] += 1
                slot.chars[text] += len(text) * count / len(near_duplicates)

    def _placed(self, leaf: Node) -> tuple[Slot, str]:
        return self._slot_of[leaf], leaf.text

    def _label(self, node: Node) -> Label:
        return node.tag, self._stable_classes[node.classes]

    def _align(self, slot: Slot, node: Node) -> None:
        self._slot_of[node] = slot
        if node.children:
            for child_slot, run in self._merge(slot, self._runs_of(node)):
                for child in run:
                    self._align(child_slot, child)

    def _runs_of(self, node: Node) -> list[Run]:
        if len(node.children) == 1:
            return [node.children]
        if node not in self._runs:
            layout_tag_counts = Counter(
                child.tag for child in node.children if child.tag in _LAYOUT_TAGS
            )
            runs = defaultdict(list)
            for index, child in enumerate(node.children):
                is_column = 0 < layout_tag_counts[child.tag] <= MAX_COLUMNS
                group_key = (
                    (child.tag, child.classes or index)
                    if is_column
                    else self._label(child)
                )
                runs[group_key].append(child)
            if len(runs) > MAX_KINDS:
                runs.clear()
                for child in node.children:
                    runs[child.tag].append(child)
            self._runs[node] = list(runs.values())
        return self._runs[node]

    def _merge(self, parent: Slot, runs: Sequence[Run]) -> list[tuple[Slot, Run]]:
        """Pair runs with child slots using the best order-preserving alignment, adding slots for unmatched runs."""
        slots = parent.children
        labels = [self._label(run[0]) for run in runs]
        # Fast path for most pages: the same distinct labels in the same order allow only one alignment.
        if labels == [slot.label for slot in slots] and len(set(labels)) == len(labels):
            return list(zip(slots, runs, strict=True))
        scores = self._matchings(slots, runs, LOOKAHEAD)
        pairs = []
        row, column = len(slots), len(runs)
        while row or column:
            if row and scores[row][column] == scores[row - 1][column]:
                row -= 1
                pairs.append((slots[row], []))
            elif scores[row][column] == scores[row][column - 1]:
                column -= 1
                pairs.append((Slot(labels[column], runs[column][0]), runs[column]))
            else:
                row, column = row - 1, column - 1
                pairs.append((slots[row], runs[column]))
        parent.children = [slot for slot, _ in reversed(pairs)]
        return pairs

    def _matchings(
        self, slots: Sequence[Slot], runs: Sequence[Run], depth: int
    ) -> list[list[int]]:
        """Build the simple tree matching table: the best score for each pair of prefixes of `slots` and `runs`."""
        scores = [[0] * (len(runs) + 1)]
        for slot in slots:
            prev, row = scores[-1], [0]
            for column, run in enumerate(runs):
                row.append(
                    max(
                        row[column],
                        prev[column + 1],
                        prev[column] + self._likeness(slot, run[0], depth),
                    )
                )
            scores.append(row)
        return scores

    def _likeness(self, slot: Slot, node: Node, depth: int) -> int:
        """Score subtree similarity as the number of matching nodes, counting those with equal signatures twice."""
        if slot.label != self._label(node):
            return 0
        score = (
            self._matchings(slot.children, self._runs_of(node), depth - 1)[-1][-1]
            if depth and node.children
            else 0
        )
        return 1 + (slot.looks == _node_signature(node)) + score

    def content_of(self, page: Node) -> list[str]:
        """Extract the article's variable text blocks in document order. `page` must be one of the wrapper's pages."""
        blocks = []
        for part in self._article_of(page):
            has_hint = part.article and self._markup_hints
            # If even the most variable slot mostly repeats, the pages are near-duplicates, so ignore repetition.
            is_duplicate = self._slot_of[part].most_varying.repeated_share > 0.5
            peers = self._peers(part, has_hint)
            for leaf, parent in part.texts():
                is_template = not is_duplicate and self._is_template(
                    leaf, MIN_PAGES if has_hint else 2, peers[leaf]
                )
                if has_hint:
                    keep = not is_template or parent.tag == "h1"
                elif parent.tag in _PROSE_TAGS:
                    keep = not is_template
                else:
                    is_rotating = not is_duplicate and self._rotates(leaf)
                    keep = (
                        not is_template
                        and not is_rotating
                        and 2 * leaf.chars > len(leaf.text)
                    )
                if keep:
                    blocks.append(leaf.text)
        return blocks

    def _peers(self, part: Node, has_hint: bool) -> Counter[Node]:
        """Return each article block's peer count: the number of pages with their article in the same position.

        Without a markup hint, the article is located by its longest variable text, and only embedded blocks
        such as quotes and lists have peers, since a plain block in a rarely used slot belongs to a rare layout.
        """
        leaves = [leaf for leaf, _ in part.texts()]
        if has_hint or not leaves:
            return Counter(
                dict.fromkeys(
                    leaves,
                    max((self._slot_of[leaf].pages for leaf in leaves), default=0),
                )
            )
        longest = max(
            leaves, key=lambda leaf: leaf.chars * self._slot_of[leaf].varies(leaf.text)
        )
        return Counter(
            dict.fromkeys(_embedded_text_nodes(part), self._slot_of[longest].pages)
        )

    def _article_of(self, page: Node) -> list[Node]:
        """Find the article elements from markup hints, else from the slot around the headline or most variable text."""
        weights = self._weights(page)
        min_weight = ARTICLE_SHARE * weights[page]
        if self._markup_hints and (articles := list(_find_article_nodes(page))):
            best = max(
                articles, key=lambda article: (article.headline, weights[article])
            )
            if best.headline or weights[best] >= min_weight:
                same_slot = [
                    article
                    for article in articles
                    if self._slot_of[article] is self._slot_of[best]
                ]
                parts = [
                    article
                    for article in same_slot
                    if article.headline == best.headline
                ]
                return (
                    parts
                    if best.headline
                    else self._headline_before(parts[0], page) + parts
                )

        titles = [(leaf, parent) for leaf, parent in page.texts() if parent.tag == "h1"]
        headlines = {
            h1
            for leaf, h1 in titles
            if not self._is_template(leaf) and not self._rotates(leaf)
        }
        run = [page]
        while len(run) == 1 and (
            child_run := self._narrowed(run[0], headlines, weights, min_weight)
        ):
            run = child_run
        return run

    def _headline_before(self, article: Node, page: Node) -> list[Node]:
        """Return the last h1 before the article in its parent container, or [] if it is missing or template text."""
        parent = next(
            element for element in page.elements() if article in element.children
        )
        preceding_siblings = (
            [] if parent is page else parent.children[: parent.children.index(article)]
        )
        headlines = [
            element
            for child in preceding_siblings
            for element in child.elements()
            if element.tag == "h1"
        ]
        return [
            h1
            for h1 in headlines[-1:]
            if not any(self._is_template(leaf) for leaf, _ in h1.texts())
        ]

    def _narrowed(
        self,
        node: Node,
        headlines: set[Node],
        weights: dict[Node, float],
        min_weight: float,
    ) -> Run | None:
        """Return the run of child containers that holds the whole article, or None if there isn't one."""
        runs = self._runs_of(node)
        headline_runs = [
            run
            for run in runs
            if any(_contains_headline(child, headlines) for child in run)
        ]
        best_run = max(
            headline_runs or runs,
            key=lambda run: sum(map(weights.get, run)),
            default=None,
        )
        if best_run is None or not _is_container(best_run[0]):
            return None
        weight = sum(map(weights.get, best_run))
        if headline_runs:
            return best_run if weight >= min_weight else None
        has_own_prose = any(
            weights[child] for child in node.children if child.tag in _PROSE_TAGS
        )
        return (
            best_run
            if weight > weights[node] - min_weight and not has_own_prose
            else None
        )

    def _is_template(self, leaf: Node, min_pages: int = 2, peer_count: int = 0) -> bool:
        """Return whether this exact text appears on most of its slot's pages, or the site's if the slot is rare.

        The page total is taken to be at least `peer_count`. The `min_pages` threshold only applies to
        slots whose text mostly repeats; other slots require MIN_PAGES.
        """
        slot = self._slot_of[leaf]
        min_count = (
            min_pages
            if slot.pages >= min_pages and slot.repeated_share >= CONSTANT_SHARE
            else MIN_PAGES
        )
        stats = slot if slot.pages >= min_count else self._whole_site
        return stats.texts[leaf.text] >= max(
            CONSTANT_SHARE * max(stats.pages, peer_count), min_count
        )

    def _rotates(self, leaf: Node) -> bool:
        """Return whether this text is one of a few that recur in its slot across articles, such as rotating ads."""
        slot = self._slot_of[leaf]
        return (
            len(slot.texts) > 1
            and slot.repeated_share >= CONSTANT_SHARE
            and not slot.varies(leaf.text)
        )

    def _weights(self, page: Node) -> dict[Node, float]:
        """Weight each node by its variable, non-link body text: the length on this page plus the site average.

        Including the average lets a short article outweigh a long ad next to it.
        """
        leaves_per_slot = Counter(self._slot_of[leaf] for leaf, _ in page.texts())
        weights = {}

        def compute_weight(node: Node) -> float:
            if node.text:
                slot = self._slot_of[node]
                avg_chars = (
                    slot.varying_chars / max(slot.pages, 1) / leaves_per_slot[slot]
                )
                weights[node] = node.chars * (
                    slot.varies(node.text) + avg_chars / len(node.text)
                )
            else:
                weights[node] = sum(map(compute_weight, node.children)) * (
                    node.tag != "h1"
                )
            return weights[node]

        compute_weight(page)
        return weights


def _is_container(node: Node) -> bool:
    """Return whether an element is a layout container. A text-only div with no class or id counts as a paragraph."""
    is_paragraph = (
        node.tag == "div"
        and not (node.classes or node.id)
        and all(child.text for child in node.children)
    )
    return node.tag in _CONTAINER_TAGS and not is_paragraph


def _find_article_nodes(node: Node) -> Iterator[Node]:
    for child in node.children:
        if child.article:
            yield child
        else:
            yield from _find_article_nodes(child)


def _embedded_text_nodes(node: Node) -> Iterator[Node]:
    for child in node.children:
        if child.tag in _EMBEDDED_BLOCK_TAGS:
            yield from (leaf for leaf, _ in child.texts())
        else:
            yield from _embedded_text_nodes(child)


def _contains_headline(node: Node, headlines: set[Node]) -> bool:
    return node in headlines or (
        node.headline
        and any(_contains_headline(child, headlines) for child in node.children)
    )
