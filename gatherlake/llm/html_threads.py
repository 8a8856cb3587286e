"""Detect reader comments from the DOM structure when no class name identifies them.

A thread is a group of sibling containers that share a structure and each start with a byline. It is
classified as a comment section only with further evidence, since recipe steps can look similar.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

from gatherlake.llm.html_blocks import HEADINGS, Block, Element

_POST_CONTAINER_TAGS = frozenset("article div li section".split())
_MIN_POSTS = 3
_BYLINE_CHARS = 80
# Comment section headings in English, German, French and Spanish.
_DISCUSSION_TITLE = re.compile(
    r"(?:\d+ |reader |user |leave a )?"
    r"(?:comments?|reply|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?",
    re.IGNORECASE,
)


class Threads:
    """The threads detected in a page. ``posts`` holds the post containers of all threads."""

    def __init__(self, elements: Sequence[Element], blocks: Sequence[Block]):
        self._blocks = blocks
        self._spans = _block_spans(elements, blocks)
        self._boxes = [
            e for e in elements if e.tag in _POST_CONTAINER_TAGS and e in self._spans
        ]
        sibling_groups = defaultdict(list)
        for container in self._boxes:
            head = [blocks[index] for index in self._spans[container][:2]]
            if len(head) == 2 and _is_byline(head[0]) and head[1].is_plain:
                signature = [
                    (e.tag, e.style)
                    for e in (container, *(block.element for block in head))
                ]
                sibling_groups[(container.parent, *signature)].append(container)
        self._threads = [
            posts for posts in sibling_groups.values() if len(posts) >= _MIN_POSTS
        ]
        self.posts = {post for posts in self._threads for post in posts}

    def without_discussion(self) -> list[Block]:
        """Return the non-comment blocks. Comments with no preceding sentence count as main text."""
        depth_deltas = [0] * (len(self._blocks) + 1)
        for container in (
            *self._signed_posts(),
            *self._titled_boxes(),
            *self._nested_articles(),
        ):
            depth_deltas[self._spans[container].start] += 1
            depth_deltas[self._spans[container].stop] -= 1
        content_blocks, seen_sentence = [], False
        for block, comment_depth in zip(self._blocks, accumulate(depth_deltas)):
            if not (comment_depth and seen_sentence):
                content_blocks.append(block)
            seen_sentence = seen_sentence or not comment_depth and block.is_sentence
        return content_blocks

    def _signed_posts(self) -> Iterator[Element]:
        """Yield posts with linked bylines, unless a sentence follows them within their parent.

        If no sentence precedes them either, yield the parent instead to include their heading.
        """
        for posts in self._threads:
            parent_span = self._spans[posts[0].parent]
            preceding = self._blocks[parent_span.start : self._spans[posts[0]].start]
            following = self._blocks[self._spans[posts[-1]].stop : parent_span.stop]
            has_linked_bylines = all(
                self._blocks[self._spans[post].start].links for post in posts
            )
            if has_linked_bylines and not any(block.is_sentence for block in following):
                parent_has_prose = any(block.is_sentence for block in preceding)
                yield from posts if parent_has_prose else [posts[0].parent]

    def _titled_boxes(self) -> Iterator[Element]:
        """Yield containers that start with a heading like "5 comments".

        A direct child paragraph after the heading indicates an article section, which is skipped
        unless the heading contains a number.
        """
        for container in self._boxes:
            title, *rest = (self._blocks[index] for index in self._spans[container][:2])
            if (
                rest
                and title.element.tag in HEADINGS
                and _DISCUSSION_TITLE.fullmatch(title.text)
            ):
                is_body_section = (
                    rest[0].element.tag == "p" and rest[0].element.parent is container
                )
                if not is_body_section or any(map(str.isdigit, title.text)):
                    yield container

    def _nested_articles(self) -> Iterator[Element]:
        """Yield articles nested in an article with its own text, the HTML convention for comments.

        A single nested article after a single sentence is more likely the body after its summary.
        """
        sentence_counts = Counter(
            block.element.article for block in self._blocks if block.is_sentence
        )
        nested_articles = defaultdict(list)
        for container in self._boxes:
            if container.tag == "article" and container.parent.article:
                nested_articles[container.parent.article].append(container)
        for parent_article, children in nested_articles.items():
            if sentence_counts[parent_article] >= (2 if len(children) == 1 else 1):
                yield from children


def _block_spans(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> dict[Element, range]:
    """Map each element that contains text to the range of block indices in its subtree."""
    spans = {}

    def extend_span(element: Element, span: range) -> None:
        current = spans.get(element, span)
        spans[element] = range(
            min(current.start, span.start), max(current.stop, span.stop)
        )

    for index, block in enumerate(blocks):
        extend_span(block.element, range(index, index + 1))
    for element in reversed(elements[1:]):
        if element in spans:
            extend_span(element.parent, spans[element])
    return spans


def _is_byline(block: Block) -> bool:
    is_short_label = len(block.text) <= _BYLINE_CHARS and block.text[-1] not in ".!?"
    return is_short_label and block.element.tag not in HEADINGS
