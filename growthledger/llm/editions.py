"""Detect near-duplicate pages within a site: recrawled, republished or lightly edited versions of an article."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from growthledger.llm.dom import Node

# Blocks up to this length may be metadata such as a counter, date or byline. Longer ones may be a distinct article.
LINE_CHARS = 80


class Edition:
    """An article version: the text under a page's `nodes`, and a `title` of any headings known not to be site-wide."""

    def __init__(self, nodes: Sequence[Node], title: Sequence[str]):
        text_nodes = [pair for node in nodes for pair in node.texts()]
        self.title = title
        self.blocks = {leaf.text: leaf.chars for leaf, _ in text_nodes}
        self.paragraphs = {
            leaf.text for leaf, parent in text_nodes if parent.tag == "p"
        }

    @cached_property
    def _wording(self) -> np.ndarray:
        return np.sort(_bigram_hashes(self.blocks))

    def _has_wording(self, text: str) -> bool:
        bigrams = _bigram_hashes([text])
        is_shared = self._wording.searchsorted(
            bigrams, "right"
        ) > self._wording.searchsorted(bigrams)
        return 2 * np.count_nonzero(is_shared) > len(bigrams)

    def _repeats(self, other: "Edition") -> bool:
        """Return whether most of the text is also in `other` and the rest isn't a distinct article in a shared template."""
        new_blocks = {
            text: chars
            for text, chars in self.blocks.items()
            if text not in other.blocks
        }
        if self.title == other.title:
            new_blocks = {
                text: chars
                for text, chars in new_blocks.items()
                if not other._has_wording(text)
            }
            is_distinct_article = not self.title and any(
                chars > LINE_CHARS for chars in new_blocks.values()
            )
        else:
            body_texts = new_blocks.keys() - self.title
            is_distinct_article = any(
                new_blocks[text] > LINE_CHARS or text in self.paragraphs
                for text in body_texts
            )
        return not is_distinct_article and 2 * sum(new_blocks.values()) < sum(
            self.blocks.values()
        )

    def matches(self, other: "Edition") -> bool:
        """Return whether both are versions of one article. If they share a title, one may add any amount of text."""
        quantifier = any if self.title and self.title == other.title else all
        return quantifier(
            left._repeats(right) for left, right in [(self, other), (other, self)]
        )


def _bigram_hashes(texts: Iterable[str]) -> np.ndarray:
    """Hash each word bigram. Storing the bigrams themselves would use many times the memory of a long page."""
    return np.fromiter(
        (hash(bigram) for text in texts for bigram in pairwise(text.split())), np.int64
    )


def group_article_versions(versions: Sequence[Edition]) -> list[list[int]]:
    """Group version indices by article, comparing each version with the first and latest to share each of its blocks."""
    parents = list(range(len(versions)))
    first_seen = {}
    last_seen = {}

    def find_root(i: int) -> int:
        while parents[i] != i:
            parents[i] = parents[parents[i]]
            i = parents[i]
        return i

    for i, version in enumerate(versions):
        for candidate in {
            lookup[text]
            for lookup in (first_seen, last_seen)
            for text in version.blocks
            if text in lookup
        }:
            if find_root(candidate) != find_root(i) and version.matches(
                versions[candidate]
            ):
                parents[find_root(i)] = find_root(candidate)
        for text in version.blocks:
            first_seen.setdefault(text, i)
            last_seen[text] = i
    groups = defaultdict(list)
    for i in range(len(versions)):
        groups[find_root(i)].append(i)
    return list(groups.values())
