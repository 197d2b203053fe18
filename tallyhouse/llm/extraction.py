"""Extract the main text of web pages by removing each site's template.

Every element's subtree is hashed twice: by text, and by structure, which stays the same when the
words of a menu or advert change. Spark counts how many of a host's pages contain each hash, and
``get_main_text`` removes the subtrees that occur frequently.

Pages are parsed twice to avoid storing the parsed form. Counting shuffles only the hashes; the pages
themselves are shuffled only if the templates are too large to broadcast.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    lower,
    regexp_extract,
    when,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.main_text import Template, get_main_text
from tallyhouse.llm.outline import Outline
from tallyhouse.llm.workers import with_python_columns
from tallyhouse.operators.lookups import Lookup, enrich
from tallyhouse.sources.workspace import materialize

# Sentinel added to every page's signatures, so its count equals the host's page count.
_ANY_PAGE = -1


class RecurrenceThreshold(NamedTuple):
    """The minimum count and fraction of a host's distinct pages that contain a template subtree."""

    pages: int
    share: float


def detect_site_templates(
    pages: DataFrame,
    unmarked: RecurrenceThreshold = RecurrenceThreshold(3, 0.3),
    in_articles: RecurrenceThreshold = RecurrenceThreshold(5, 0.8),
) -> DataFrame:
    """Return each ``host`` with its template signatures, ``unmarked`` and ``in_articles``.

    The stricter threshold applies to content marked up as an article, since articles may quote the
    same passage. Pages are deduplicated by main text. A host's signature count is at most twice its
    mean number of elements per page, divided by the threshold's ``share``.
    """
    valid_pages = pages.select(_extract_host(), "html").filter(
        "host != '' AND html IS NOT NULL"
    )
    schema = "content BIGINT, signatures ARRAY<BIGINT>"
    parsed = with_python_columns(
        valid_pages, ["html"], schema, lambda: _compute_page_signatures
    )
    distinct_pages = parsed.groupBy("host", "content").agg(
        F.min("signatures").alias("signatures")
    )
    signatures = distinct_pages.select("host", explode("signatures").alias("signature"))
    min_pages = min(unmarked.pages, in_articles.pages)
    counts = materialize(
        signatures.groupBy("host", "signature").count().filter(f"count >= {min_pages}")
    )
    totals = counts.filter(col("signature") == _ANY_PAGE).selectExpr(
        "host", "count AS pages"
    )

    def collect_recurring(threshold: RecurrenceThreshold) -> Column:
        meets_threshold = col("count") >= greatest(
            lit(threshold.pages), threshold.share * col("pages")
        )
        return collect_list(when(meets_threshold, col("signature")))

    counts_with_totals = enrich(
        counts.filter(col("signature") != _ANY_PAGE), Lookup(totals, ["host"])
    )
    return counts_with_totals.groupBy("host").agg(
        collect_recurring(unmarked).alias("unmarked"),
        collect_recurring(in_articles).alias("in_articles"),
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of every row, including duplicates.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined by newlines. Null or empty HTML yields an empty string, and long pages are not truncated.
    A page without a host has no template, and other columns are dropped. By default, ``templates``
    are learned from the input pages.
    """
    site_templates = (
        materialize(detect_site_templates(pages)) if templates is None else templates
    )
    html = coalesce("html", lit("")).alias("html")
    enriched = enrich(
        pages.select("page_id", "url", _extract_host(), html),
        Lookup(site_templates, ["host"]),
    )
    input_columns = ["html", "unmarked", "in_articles"]
    extracted = with_python_columns(
        enriched, input_columns, "text STRING", lambda: _extract_page_text
    )
    return extracted.select("page_id", "url", "text")


def _extract_host() -> Column:
    authority_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
    return lower(regexp_extract("url", authority_pattern, 1)).alias("host")


def _compute_page_signatures(html: str) -> tuple[int, list[int]]:
    page = Outline(html)
    signatures = {
        signature
        for element in page.elements
        for signature in (element.signature, element.shape)
    }
    return xxh3_64_intdigest(get_main_text(page)) >> 1, [_ANY_PAGE, *sorted(signatures)]


def _extract_page_text(
    html: str, unmarked: list[int] | None, in_articles: list[int] | None
) -> tuple[str]:
    template = (
        Template(set(unmarked), set(in_articles)) if unmarked or in_articles else None
    )
    return (get_main_text(Outline(html), template),)
