"""Extract the main text of web pages by scoring the DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors
with decaying weights. An ancestor's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that continue it. Propagation stops at an article or a
thread post, so many teasers or comments cannot outscore the main article. Pages are independent, so
the job runs in a single pass without a shuffle.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from gatherlake.llm.html_blocks import HEADINGS, PROSE_TAGS, Block, Element, parse_page
from gatherlake.llm.html_threads import Threads
from gatherlake.llm.tasks import add_text_annotations

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_FACTOR, _CONTENT_BONUS = 1.5, 10
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10
_SIBLING_LINK_DENSITY = 1 / 3
_MENU_LINK_DENSITY = 0.75


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add each page's main text as ``text`` and its length in code points as ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace is collapsed, and blocks are joined with a
    single space in document order.

    All rows are preserved, including duplicates. Pages are never truncated, and malformed markup is
    parsed on a best-effort basis. A null or empty page, or one without an article, gets empty text.
    Score ties go to the first container. Existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract_batch(documents: list[str]) -> tuple[list[str], list[int]]:
        texts = [extract_page_text(document) for document in documents]
        return texts, [len(text) for text in texts]

    return add_text_annotations(
        pages, html_col, extract_batch, "text string, n_chars long"
    )


def extract_page_text(html: str) -> str:
    """Return the main text of a single page."""
    elements, all_blocks = parse_page(html)
    for wrappers in _find_page_wrappers(elements, all_blocks):
        if blocks := _remove_boilerplate(elements, all_blocks, wrappers):
            break
    else:
        return ""
    threads = Threads(elements, blocks)
    blocks = threads.without_discussion()
    page = _ScoredPage(elements, blocks, threads.posts)
    roots, selected = page.article_parts(), set()
    for element in elements:
        if (element in roots or element.parent in selected) and not page.is_menu(
            element
        ):
            selected.add(element)
    return " ".join(block.text for block in blocks if block.element in selected)


def _totals(
    elements: Sequence[Element], blocks: Sequence[Block], metric: Callable[[Block], int]
) -> dict[Element, int]:
    """Sum ``metric`` over all blocks in each element's subtree."""
    totals = dict.fromkeys(elements, 0)
    for block in blocks:
        totals[block.element] += metric(block)
    for element in reversed(elements[1:]):
        totals[element.parent] += totals[element]
    return totals


def _find_page_wrappers(
    elements: Sequence[Element], blocks: Sequence[Block]
) -> Iterator[set[Element]]:
    """Yield sets of likely page wrappers, to keep even if they are forms or named like boilerplate.

    The first set has the elements that contain most of the text plus a title or the article. The
    second, a fallback in case no text survives, has every element that contains likely content.
    """

    def find_with_ancestors(predicate: Callable[[Element], bool]) -> set[Element]:
        matches = set()
        for element in reversed(elements[1:]):
            if element in matches or predicate(element):
                matches |= {element, element.parent}
        return matches

    char_counts = _totals(elements, blocks, lambda block: len(block.text))
    landmarks = find_with_ancestors(
        lambda element: element.tag in ("article", "main", "h1")
    )
    yield {
        element
        for element in landmarks
        if 2 * char_counts[element] > char_counts[elements[0]]
    }
    yield find_with_ancestors(lambda element: element.seems_content)


def _remove_boilerplate(
    elements: Sequence[Element], blocks: Sequence[Block], wrappers: set[Element]
) -> list[Block]:
    """Drop blocks that the markup identifies as boilerplate, except an article's own headline."""
    dropped, article_headers = set(), set()
    for element in elements[1:]:
        is_boilerplate = (
            element.is_furniture or element.seems_furniture and element not in wrappers
        )
        if is_boilerplate or element.parent in dropped:
            dropped.add(element)
            is_header_root = (
                element.is_header and element.article and element.parent not in dropped
            )
            if (
                is_header_root
                or element.parent in article_headers
                and not is_boilerplate
            ):
                article_headers.add(element)
    dropped -= {element for element in article_headers if element.tag in HEADINGS}
    return [block for block in blocks if block.element not in dropped]


class _ScoredPage:
    def __init__(
        self, elements: Sequence[Element], blocks: Sequence[Block], posts: set[Element]
    ):
        self._posts = posts
        self._elements = elements
        self._chars = _totals(elements, blocks, lambda block: len(block.text))
        self._link_chars = _totals(elements, blocks, lambda block: block.link_chars)
        self._links = _totals(elements, blocks, lambda block: block.links)
        self._sentences = _totals(elements, blocks, lambda block: block.is_sentence)
        self._points = Counter()
        containers = {}
        for element in elements:
            inherits_container = _is_prose(element) and element not in posts
            containers[element] = (
                containers[element.parent] if inherits_container else element
            )
        for block in blocks:
            comma_count = sum(map(block.text.count, ",，、،"))
            score = 1 + comma_count + min(len(block.text) / 100, 3)
            ancestor = containers[block.element]
            for weight in _ANCESTOR_WEIGHTS:
                self._points[ancestor] += weight * score
                is_boundary = ancestor.tag == "article" or ancestor in posts
                if is_boundary or not (ancestor := containers.get(ancestor.parent)):
                    break

    def article_parts(self) -> set[Element]:
        """Return the highest-scoring container and the siblings that continue it."""
        best = max((e for e in self._elements if e in self._points), key=self._score)
        min_sibling_score = max(_SIBLING_POINTS, _SIBLING_SHARE * self._points[best])
        root = best.article or best
        # If a post has the highest score, treat its whole thread as the main text.
        root = root.parent if root in self._posts else root
        while root.parent and self._chars[root.parent] == self._chars[root]:
            root = root.parent

        def is_continuation(sibling: Element) -> bool:
            if self._link_density(sibling) > _SIBLING_LINK_DENSITY:
                return False
            has_same_markup = (sibling.tag, sibling.style) == (root.tag, root.style)
            if (
                has_same_markup
                and (root.style or root.tag == "section")
                and not best.article
            ):
                return True
            if _is_prose(sibling) and not best.article:
                is_text = sibling.tag in PROSE_TAGS and self._sentences[sibling] > 0
                return is_text or sibling.tag in HEADINGS
            # An explicit <article> tag also signals where the article ends.
            is_eligible = (
                not best.article or sibling.seems_content and sibling.tag != "article"
            )
            return is_eligible and self._points[sibling] >= min_sibling_score

        return {
            root,
            *(
                e
                for e in self._elements
                if e.parent is root.parent and is_continuation(e)
            ),
        }

    def is_menu(self, element: Element) -> bool:
        """Return whether an element is just a list of links or a wrapper around a single link."""
        if (
            element.tag == "div"
            and not element.is_divided
            and self._link_density(element) == 1
        ):
            return self._links[element] > 0
        if element.tag == "p" or self._links[element] < 2 or self._sentences[element]:
            return False
        return self._link_density(element) > _MENU_LINK_DENSITY

    def _score(self, element: Element) -> float:
        score = self._points[element]
        if element.seems_content:
            score = _CONTENT_FACTOR * score + _CONTENT_BONUS
        return score * (1 - self._link_density(element))

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)


def _is_prose(element: Element) -> bool:
    """Return whether an element is prose, including a ``div`` or cell with a single run of text."""
    is_text_only = (
        element.tag in ("div", "td")
        and not element.is_divided
        and not element.seems_content
    )
    return is_text_only or element.tag in PROSE_TAGS
