"""Extract the main text of web pages by removing each site's template.

Every element's subtree is hashed, Spark counts the hashes per host, and subtrees that appear on
many of a host's pages are removed. This catches menus, notices and footers regardless of their
tag or class names. Boilerplate that varies between pages, such as reader comments and rotating
ads, cannot be detected by frequency. It is removed afterwards, based on its markup or its
position outside the article container.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.page_tree import HEADINGS, TEXT_BLOCKS, Element, parse
from orderloom.llm.tasks import ensure_parallelism, make_text_udf, sanitize_text
from orderloom.operators.joins import lookup_join
from orderloom.operators.reuse import materialize

LINK_DENSITY_THRESHOLD = 0.8
# A later container continues the article if its prose is at least this fraction of the article's.
CONTINUATION_RATIO = 0.5

# Sentinel key that no subtree uses. It is emitted once per page to count each host's pages.
_PAGE = -1


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum number and fraction of a host's pages a subtree must appear on to count as template.

    Thresholds for article prose are much higher, because articles quote and copy one another.
    """

    pages: int = 3
    share: float = 0.05
    prose_pages: int = 5
    prose_share: float = 0.9


class Page:
    """A parsed page, with a markup-based guess at its article and boilerplate (``furniture``)."""

    def __init__(self, html: str):
        self.body = parse(html)
        self.elements = _collect_elements(self.body)
        self.parents = {
            child: parent
            for parent in (self.body, *self.elements)
            for child in parent.content
            if isinstance(child, Element)
        }
        self.titled = set()
        for element in reversed(self.elements):
            if element.tag == "h1" or element in self.titled:
                self.titled.add(self.parents[element])
        self.furniture = {
            element for element in self.elements if element.marks.furniture
        }
        self._unwrap()
        self.article = self._marked_article()
        if self.article:
            self.furniture -= self._lineage(self.article)
            self._keep_title()
            self._drop_responses()

    def _lineage(self, element: Element) -> set[Element]:
        ancestors = {element}
        while element := self.parents.get(element):
            ancestors.add(element)
        return ancestors

    def _unwrap(self) -> None:
        """Unmark full-page wrappers as boilerplate, e.g. forms or layouts named after a sidebar."""
        if any(element.tag == "p" for element in self.elements):
            wrappers = (e for e in self.furniture if e.chars == self.body.chars)
            self.furniture -= {
                element for element in wrappers if element.tag in ("div", "form")
            }

    def _marked_article(self) -> Element | None:
        """Return the largest non-boilerplate ``<article>``, falling back to the main element.

        Articles with a title take priority, since a reader comment can be longer than the article.
        """
        content = {
            self.body,
            *_collect_elements(self.body, self.furniture.__contains__),
        }
        articles = [
            e
            for e in self.elements
            if e.tag == "article" and self.parents[e] in content
        ]
        # An article's CSS classes often name its topics, so only use them if it has no title.
        candidates = [a for a in articles if a in self.titled] or [
            a for a in articles if a in content
        ]
        main_elements = [element for element in self.elements if element.marks.main]
        if not (
            candidates
            or main_elements
            or any(element.tag == "p" for element in content)
        ):
            candidates = [
                element for element in self.elements if element.tag == "article"
            ]
        return max(
            candidates or main_elements, key=lambda element: element.chars, default=None
        )

    def _keep_title(self) -> None:
        """Keep the headings in the article's header and discard the rest of the header."""
        for header in _collect_elements(self.article):
            if header.tag == "header" and header in self.furniture:
                descendants = _collect_elements(header)
                self.furniture -= {header, *descendants}
                header.content = [
                    element for element in descendants if element.tag in HEADINGS
                ]

    def _drop_responses(self) -> None:
        """Drop untitled nested articles (comments or teasers) if the outer one has paragraphs."""
        nested = {
            element
            for element in _collect_elements(self.article)
            if element.tag == "article"
        }
        if nested and any(
            e.tag == "p" for e in _collect_elements(self.article, nested.__contains__)
        ):
            self.furniture |= nested - self.titled

    def keys(self) -> dict[Element, int]:
        """Return each subtree's hash, with the lowest bit indicating whether it is prose.

        Prose covers the element with the most body text, its ancestors, and its text blocks.
        """
        root = self.article or self.body
        prose_container = max(
            [root, *_collect_elements(root, self.furniture.__contains__)],
            key=_count_prose_chars,
        )
        prose = self._lineage(prose_container)
        if self.article:
            prose.update(
                _collect_elements(root, lambda e: e.tag == "div" and e not in prose)
            )
        else:
            prose.update(
                _collect_elements(prose_container, lambda e: e.tag not in TEXT_BLOCKS)
            )
        return {
            element: element.digest & ~1 | (element in prose)
            for element in self.elements
        }

    def main_text(self, template_keys: Collection[int]) -> str:
        keys = self.keys()
        recurring = {element for element, key in keys.items() if key in template_keys}
        # If a host's pages are all duplicates, the whole article recurs; keep the prose in that case.
        recurring_non_prose = {
            element for element in recurring if not keys[element] & 1
        }
        return self._text_without(recurring) or self._text_without(recurring_non_prose)

    def _text_without(self, excluded: set[Element]) -> str:
        def should_drop(element: Element) -> bool:
            is_link_list = element.link_chars > LINK_DENSITY_THRESHOLD * element.chars
            is_article_text = self.article is not None and element.tag in TEXT_BLOCKS
            is_menu = (
                is_link_list and not is_article_text and element.tag not in HEADINGS
            )
            return is_menu or element in excluded or element in self.furniture

        root = self.article or self.body
        outside_article = (
            set() if root.tag == "article" else self._beside_story(root, should_drop)
        )
        blocks = root.walk(
            lambda element: element in outside_article or should_drop(element)
        )
        return "\n\n".join(block for block in blocks if isinstance(block, str))

    def _beside_story(
        self, root: Element, should_drop: Callable[[Element], bool]
    ) -> set[Element]:
        """Return containers outside the lowest common ancestor of the title and the longest text.

        An article may be split into sections, so a later container is kept if it has the same
        structure as the article's or contains enough prose. Without a title the article cannot be
        located, so all containers are kept.
        """
        remaining = [root, *_collect_elements(root, should_drop)]
        title = next((element for element in remaining if element.tag == "h1"), None)
        if title is None:
            return set()
        prose_container = max(remaining, key=_count_prose_chars)
        title_ancestors = self._lineage(title)
        prose_ancestors = self._lineage(prose_container)
        path = [element for element in remaining if element in prose_ancestors]
        min_chars = CONTINUATION_RATIO * _count_prose_chars(prose_container)
        outside_article = set()
        for depth, ancestor in enumerate(path[1:], 1):
            if ancestor not in title_ancestors:
                break
            siblings = _children(path[depth - 1])
            position = siblings.index(ancestor)
            outside_article.update(siblings[:position])
            outside_article.update(
                sibling
                for sibling in siblings[position + 1 :]
                if _count_prose_chars(sibling) < min_chars
                and not _matches_path_structure(sibling, path[depth:], should_drop)
            )
        return {
            element for element in outside_article if element.tag not in TEXT_BLOCKS
        }


def _collect_elements(
    root: Element, skip: Callable[[Element], bool] = lambda _: False
) -> list[Element]:
    return [node for node in root.walk(skip) if isinstance(node, Element)]


def _children(element: Element) -> list[Element]:
    return [node for node in element.content if isinstance(node, Element)]


def _matches_path_structure(
    container: Element, path: list[Element], should_drop: Callable[[Element], bool]
) -> bool:
    """Return whether ``container`` has text at the end of an element chain matching ``path``."""
    nodes = [container]
    for expected in path:
        matches = (
            node
            for node in nodes
            if isinstance(node, Element)
            and node.tag == expected.tag
            and (node.tag == "section" or node.marks.classes == expected.marks.classes)
        )
        nodes = [child for node in matches for child in node.content]
        if not nodes:
            return False
    paragraph_tags = TEXT_BLOCKS - HEADINGS
    return any(
        isinstance(n, str) or (n.tag in paragraph_tags and not should_drop(n))
        for n in nodes
    )


def _count_prose_chars(element: Element) -> int:
    return sum(
        len(node) if isinstance(node, str) else node.chars - node.link_chars
        for node in element.content
        if (
            element.tag not in TEXT_BLOCKS
            if isinstance(node, str)
            else node.tag in TEXT_BLOCKS
        )
    )


def extract_host(url_col: str) -> Column:
    """Extract a URL's lowercase host without user info, port or ``www.``; empty if it has none."""
    pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    return F.regexp_extract(F.lower(F.coalesce(url_col, F.lit(""))), pattern, 1)


def learn_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each ``host`` and its ``template`` subtree hashes, counted across all its pages.

    Counts are aggregated map-side and partitioned by subtree hash, so a large host does not cause
    skew. Template size is bounded by the host's average element count per page divided by the
    share threshold.
    """

    def extract_subtree_keys(html_batch: pa.Array) -> list[list[int]]:
        return [
            [_PAGE, *set(Page(html).keys().values())] for html in html_batch.to_pylist()
        ]

    keys = make_text_udf(pages.sparkSession, extract_subtree_keys, "array<bigint>")(
        sanitize_text("html")
    )
    pages_with_host = (
        ensure_parallelism(pages)
        .select(extract_host("url").alias("host"), "html")
        .filter("host != ''")
    )
    key_counts = (
        pages_with_host.select("host", F.explode_outer(keys).alias("key"))
        .groupBy("host", "key")
        .count()
    )
    key_counts = materialize(
        key_counts.filter(
            F.col("count") >= min(thresholds.pages, thresholds.prose_pages)
        )
    )

    page_counts = key_counts.filter(F.col("key") == _PAGE).select(
        "host", F.col("count").alias("pages")
    )
    min_count = F.when(
        F.col("key") % 2 == 1,
        F.greatest(
            F.lit(thresholds.prose_pages), thresholds.prose_share * F.col("pages")
        ),
    ).otherwise(F.greatest(F.lit(thresholds.pages), thresholds.share * F.col("pages")))
    subtrees = lookup_join(
        key_counts.filter(F.col("key") != _PAGE), page_counts, "host", "key"
    )
    recurring = subtrees.filter(F.col("count") >= min_count)
    return materialize(
        recurring.groupBy("host").agg(F.collect_list("key").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    separated by a blank line. ``templates`` may come from an earlier crawl; by default they are
    learned from ``pages``. Null HTML produces empty text, and a page without a host is cleaned
    using only its markup. Each input row produces one output row, and duplicate rows count as
    separate pages.
    """
    templates = learn_templates(pages) if templates is None else templates

    def extract_batch(html_batch: pa.Array, template_batch: pa.Array) -> list[str]:
        return [
            Page(html).main_text(
                set(template.values.to_numpy().tolist()) if template.is_valid else ()
            )
            for html, template in zip(html_batch.to_pylist(), template_batch)
        ]

    pages_with_host = ensure_parallelism(pages).select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    pages_with_template = lookup_join(
        pages_with_host, templates, "host", "page_id, url", "left"
    )
    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html"), "template"
    )
    return pages_with_template.select("page_id", "url", text.alias("text"))
