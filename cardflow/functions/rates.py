"""USD to VND rate extraction from fetched rate pages.

The rate is the inner text of the first ``span`` element whose class list
holds the token ``text-success``. Tag and attribute names may be in any
case and the attribute may be quoted with either quote. Inner tags, commas
and white space are removed and the rest is read as a decimal, so the
comma is always taken as the thousands mark ('24.500' reads as 24.5).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.schema import RATE_TYPE

# The first span whose class attribute holds the whole token text-success;
# group 1 is its inner markup up to the first closing span tag.
RATE_SPAN = (
    r"(?is)<span\b[^>]*\sclass\s*=\s*[\"'](?:[^\"']*\s)?text-success(?:\s[^\"']*)?[\"']"
    r"[^>]*>(.*?)</span>"
)


def rate_from_html(html: Column) -> Column:
    """The page's rate as DECIMAL(18,6), or null when no readable rate exists."""
    inner = F.regexp_extract(html, RATE_SPAN, 1)
    text = F.regexp_replace(F.regexp_replace(inner, r"<[^>]*>", ""), r"[,\s]", "")
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast(RATE_TYPE))


def page_rate(http_status: Column, html: Column) -> Column:
    """A fetch's rate: null unless the fetch succeeded with a page."""
    return F.when((http_status == 200) & html.isNotNull(), rate_from_html(html))
