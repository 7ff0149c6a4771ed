"""Main text extraction from web pages by removing each site's boilerplate.

Element subtrees are hashed and counted per host, and those that recur on many of a host's pages form
its template. Elements marked up as menus, ads or similar are also removed, since they may differ
on every page. Only hashes are counted, with map-side aggregation, so a very large host causes no skew.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lower,
    regexp_extract,
    when,
    xxhash64,
)

from stowline.llm.batches import apply_text_udf
from stowline.llm.page_outline import TextBlock, Outline
from stowline.llm.rows import text_or_empty, unwrap_row, wrap_row
from stowline.operators.keyed import skew_join
from stowline.storage.workspace import materialize

_HOST_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum number of distinct ``pages``, and ``share`` of its host's pages, that a template subtree must appear on."""

    pages: int
    share: float

    def is_met(self) -> Column:
        return (col("pages") >= self.pages) & (
            col("pages") >= self.share * col("host_pages")
        )


AROUND_ARTICLE_THRESHOLD = TemplateThreshold(pages=3, share=0.5)
# Articles quote one another and share stock phrases, so the threshold for removing content inside one is higher.
WITHIN_ARTICLE_THRESHOLD = TemplateThreshold(pages=8, share=0.8)
# The layout of one section or language may appear on an arbitrarily small share of a large host's pages.
MIN_SECTION_PAGES = 100

# Minimum non-link characters for a block to count toward the content fingerprint, and to count as a paragraph.
_TELLING_PROSE, _PARAGRAPH_PROSE = 30, 120
# An untitled article is treated as a teaser if the surrounding prose is longer by more than this factor.
_TEASER_RATIO = 4
_NUMBER_PATTERN = re.compile(r"\d[\d.,:]*")


def learn_templates(
    pages: DataFrame,
    around: TemplateThreshold = AROUND_ARTICLE_THRESHOLD,
    within: TemplateThreshold = WITHIN_ARTICLE_THRESHOLD,
    min_section_pages: int = MIN_SECTION_PAGES,
) -> DataFrame:
    """Return each template subtree's ``host`` and ``digest``, and whether to remove it ``around`` and ``within`` articles.

    A subtree on at least ``min_section_pages`` pages that misses the ``around`` threshold is flagged ``sectional``.
    Pages that differ only in numbers, links and short lines are deduplicated first, so a copied article
    isn't mistaken for a template.
    """
    return _detect_templates(_parse_outlines(pages), around, within, min_section_pages)


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column to ``pages`` (url, html) with the non-boilerplate blocks, separated by blank lines.

    ``templates`` are learned from the pages unless provided. If a page marks up its article or main region,
    only that is kept, unless the article is just a teaser. Sectional boilerplate is trimmed only from the
    start and end of a page, and never if it is a paragraph or the page's only content.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null or empty HTML yields an empty string. No template applies to a page whose URL is null or has no host.
    """
    outlines = materialize(_parse_outlines(pages))
    if templates is None:
        templates = materialize(
            _detect_templates(
                outlines,
                AROUND_ARTICLE_THRESHOLD,
                WITHIN_ARTICLE_THRESHOLD,
                MIN_SECTION_PAGES,
            )
        )
    # Each host's digest lists are bounded by 1 / share times its average number of subtrees per page.
    digests_by_host = (
        templates.filter(col("around") | col("within"))
        .groupBy("host")
        .agg(
            *(
                collect_list(when(col(name), col("digest"))).alias(name)
                for name in ("around", "within")
            )
        )
    )
    # Sectional digests have no such bound, so collect them per page. Pages with article markup don't need them.
    page_digests = outlines.filter(~col("has_article")).select(
        "host", "page", explode("digests").alias("digest")
    )
    sectional_by_page = (
        skew_join(
            page_digests, templates.filter("sectional"), ["host", "digest"], "left_semi"
        )
        .groupBy("host", "page")
        .agg(collect_set("digest").alias("sectional"))
    )
    joined = skew_join(
        wrap_row(pages, host=_extract_host(), page=_page_hash()),
        materialize(digests_by_host),
        ["host"],
        "left",
    )
    joined = skew_join(joined, materialize(sectional_by_page), ["host", "page"], "left")

    def extract_batch(*columns: Sequence) -> list[str]:
        return list(map(_extract_page_text, *columns))

    digest_columns = map(col, ("around", "within", "sectional"))
    return unwrap_row(
        joined,
        text=apply_text_udf(
            extract_batch, "string", text_or_empty("row.html"), *digest_columns
        ),
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    summary_schema = (
        "struct<digests: array<bigint>, gist: binary, has_article: boolean>"
    )
    outline = apply_text_udf(_summarize_pages, summary_schema, text_or_empty("html"))
    outlines = pages.select(
        _extract_host().alias("host"),
        _page_hash().alias("page"),
        outline.alias("outline"),
    )
    return outlines.filter(col("host") != "").select("host", "page", "outline.*")


def _detect_templates(
    outlines: DataFrame,
    around: TemplateThreshold,
    within: TemplateThreshold,
    min_section_pages: int,
) -> DataFrame:
    distinct_pages = materialize(
        outlines.groupBy("gist", "host").agg(F.min("digests").alias("digests"))
    )
    grouped_digests = distinct_pages.select(
        "host", explode("digests").alias("digest")
    ).groupBy("host", "digest")
    min_pages = min(around.pages, within.pages, min_section_pages)
    frequent_digests = grouped_digests.agg(count("*").alias("pages")).filter(
        col("pages") >= min_pages
    )
    digest_stats = skew_join(
        frequent_digests,
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages")),
        ["host"],
    )
    return digest_stats.select(
        "host",
        "digest",
        around.is_met().alias("around"),
        within.is_met().alias("within"),
        (~around.is_met() & (col("pages") >= min_section_pages)).alias("sectional"),
    ).filter(col("around") | col("within") | col("sectional"))


def _extract_host() -> Column:
    return lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _page_hash() -> Column:
    return xxhash64(text_or_empty("html"))


def _summarize_pages(pages: Sequence[bytes]) -> list[tuple[list[int], bytes, bool]]:
    outlines = (Outline(html.decode(errors="replace")) for html in pages)
    return [
        (
            sorted({subtree.digest for subtree in outline.subtrees}),
            _content_fingerprint(outline.blocks),
            any(
                block.is_title and block.place.in_article and not block.place.doubted
                for block in outline.blocks
            ),
        )
        for outline in outlines
    ]


def _content_fingerprint(blocks: list[TextBlock]) -> bytes:
    """Hash a page's titles and longer blocks, ignoring numbers, so that near duplicates share a fingerprint."""
    significant_blocks = [
        block for block in blocks if block.prose >= _TELLING_PROSE or block.is_title
    ] or blocks
    return xxhash.xxh3_64_digest(
        _NUMBER_PATTERN.sub(
            "", "\n".join(block.text for block in significant_blocks)
        ).encode()
    )


def _extract_page_text(html: bytes, *lists: list[int] | None) -> str:
    outline = Outline(html.decode(errors="replace"))
    around_counts, within_counts, sectional_counts = (
        _count_covering_subtrees(outline, set(digests or ())) for digests in lists
    )
    candidates = [
        (
            block,
            sectional_counts[i]
            and not block.place.in_article
            and block.prose < _PARAGRAPH_PROSE,
        )
        for i, block in enumerate(outline.blocks)
        if not (
            within_counts
            if block.place.in_article and not block.place.doubted
            else around_counts
        )[i]
    ]
    content_indices = [
        i
        for i, (block, is_layout) in enumerate(candidates)
        if block.is_title or not is_layout
    ]
    trimmed = (
        candidates[content_indices[0] : content_indices[-1] + 1]
        if content_indices
        else candidates
    )
    return "\n\n".join(
        block.text for block in _select_main_region([block for block, _ in trimmed])
    )


def _count_covering_subtrees(outline: Outline, digests: set[int]) -> list[int]:
    """For each block, count the enclosing subtrees whose digest is in ``digests``."""
    deltas = [0] * (len(outline.blocks) + 1)
    for subtree in outline.subtrees:
        if subtree.digest in digests:
            deltas[subtree.first] += 1
            deltas[subtree.end] -= 1
    return list(accumulate(deltas))


def _select_main_region(blocks: list[TextBlock]) -> list[TextBlock]:
    """Select the articles, the main region or the whole page, based on markup and prose length."""
    trusted_blocks = [block for block in blocks if not block.place.doubted]
    main_blocks = [block for block in trusted_blocks if block.place.in_main]
    main_articles, trusted_articles, all_articles = (
        [block for block in scope if block.place.in_article]
        for scope in (main_blocks, trusted_blocks, blocks)
    )
    articles = main_articles or trusted_articles or all_articles
    region = main_blocks or trusted_blocks
    non_article_blocks = [block for block in region if not block.place.in_article]
    if main_articles or (trusted_articles and not main_blocks):
        is_main = _has_title(articles) or _TEASER_RATIO * _prose_length(
            articles
        ) >= _prose_length(non_article_blocks)
    else:
        is_main = _has_title(articles) >= _has_title(
            non_article_blocks
        ) and _prose_length(articles) >= _prose_length(non_article_blocks)
    return articles if articles and is_main else region


def _has_title(blocks: list[TextBlock]) -> bool:
    return any(block.is_title for block in blocks)


def _prose_length(blocks: list[TextBlock]) -> int:
    return sum(block.prose for block in blocks)
