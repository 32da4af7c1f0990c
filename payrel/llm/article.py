"""Select a page's article blocks based on how many of the host's pages contain each block.

Page frequency is the primary signal: the least frequent blocks are treated as main content, and
more frequent ones are dropped. A repeated block is kept only as a quotation within the content or
as the shared text of near-duplicate pages. Markup identifies boilerplate that frequency cannot,
such as a reader's comment, but is overridden where it would remove the main content.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from payrel.llm.html_blocks import ARTICLE, FURNITURE, Element
from payrel.llm.repeats import RUN_TOKENS


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages for a template block."""

    pages: int
    share: float


UNMARKED_THRESHOLD = TemplateThreshold(pages=3, share=0.3)
# Inside an article element, a higher threshold is needed to tell templates from popular quotations.
MARKED_THRESHOLD = TemplateThreshold(pages=5, share=0.8)


@dataclass(frozen=True)
class PageStats:
    """Per-block word counts (``words``) and page frequencies (``pages``, out of ``host_pages``)."""

    words: Sequence[int]
    pages: Sequence[int]
    elements: Sequence[Element]
    host_pages: int

    def article(self) -> list[int]:
        """Return the indices of the blocks to keep."""
        blocks = self._beside_furniture()
        article_element = self._marked_article(blocks)
        if article_element:
            blocks = [block for block in blocks if block in article_element.blocks]
        if not blocks:
            return []
        min_freq = min(self.pages[block] for block in blocks)
        threshold = MARKED_THRESHOLD if article_element else UNMARKED_THRESHOLD
        freq_cutoff = max(
            threshold.pages, threshold.share * self.host_pages, 2 * min_freq
        )
        blocks = [block for block in blocks if self.pages[block] < freq_cutoff]
        if article_element:
            return blocks
        content_freqs = (min_freq, self._near_copies(blocks))
        return self._among(
            [block for block in blocks if self.pages[block] in content_freqs], blocks
        )

    def _beside_furniture(self) -> list[int]:
        """Return the blocks outside boilerplate (``FURNITURE``) elements.

        If these lack the main content, ignore boilerplate elements that wrap the article or page.
        """
        depths = self._depths(FURNITURE)
        prose_blocks = [
            block for block, n_words in enumerate(self.words) if n_words >= RUN_TOKENS
        ]
        min_freq = min((self.pages[block] for block in prose_blocks), default=0)
        has_content = any(
            self.pages[block] == min_freq and not depths[block]
            for block in prose_blocks
        )
        max_depths = (
            [0] * len(depths)
            if has_content
            else self._frames(depths, has_prose=bool(prose_blocks))
        )
        return [
            block for block, depth in enumerate(depths) if depth <= max_depths[block]
        ]

    def _frames(self, depths: list[int], has_prose: bool) -> list[int]:
        """Count, per block, the boilerplate wrappers of the outermost article or else the page."""
        articles = [element for element in self.elements if element.kind == ARTICLE]
        if not articles:
            wrapper_depth = self.elements.count(Element(0, len(depths), FURNITURE))
            return [wrapper_depth * has_prose] * len(depths)
        wrapper_depth = min(
            min(depths[start:end], default=0) for start, end, _ in articles
        )
        return [
            wrapper_depth if article_depth else 0
            for article_depth in self._depths(ARTICLE)
        ]

    def _depths(self, kind: int) -> list[int]:
        """Return each block's nesting depth within elements of the given kind."""
        deltas = [0] * (len(self.words) + 1)
        for element in self.elements:
            deltas[element.first] += element.kind == kind
            deltas[element.end] -= element.kind == kind
        return list(accumulate(deltas[:-1]))

    def _marked_article(self, blocks: list[int]) -> Element | None:
        """Return the innermost article element containing at least half of the words, if any.

        Word counts are weighted by inverse page frequency.
        """
        weights = [0.0] * len(self.words)
        for block in blocks:
            weights[block] = self.words[block] / self.pages[block]
        prefix_sums = [0.0, *accumulate(weights)]
        articles = (element for element in self.elements if element.kind == ARTICLE)
        return next(
            (
                e
                for e in articles
                if prefix_sums[e.end] - prefix_sums[e.first] >= prefix_sums[-1] / 2
            ),
            None,
        )

    def _near_copies(self, blocks: list[int]) -> int | None:
        """Return the page frequency of content shared with near-duplicate pages, if any.

        Several blocks must have that frequency, include prose, and contain over half of the words.
        """
        words_by_freq = Counter()
        blocks_by_freq = Counter(self.pages[block] for block in blocks)
        for block in blocks:
            words_by_freq[self.pages[block]] += self.words[block]
        ((freq, n_words),) = words_by_freq.most_common(1)
        has_prose = any(
            self.pages[b] == freq and self.words[b] >= RUN_TOKENS for b in blocks
        )
        return (
            freq
            if 2 * n_words > words_by_freq.total()
            and blocks_by_freq[freq] > 1
            and has_prose
            else None
        )

    def _among(self, content_blocks: list[int], blocks: list[int]) -> list[int]:
        """Return the blocks whose innermost element contains a content block.

        Elements spanning the whole page are ignored. A block with no enclosing element is kept if
        it lies within the range of ``content_blocks``.
        """
        keep_mask = [
            content_blocks[0] <= block <= content_blocks[-1]
            for block in range(len(self.words))
        ]
        for start, end, _ in reversed(self.elements):
            if end - start < len(keep_mask):
                has_content = bisect_left(content_blocks, start) < bisect_left(
                    content_blocks, end
                )
                keep_mask[start:end] = [has_content] * (end - start)
        return [block for block in blocks if keep_mask[block]]
