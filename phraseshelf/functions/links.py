"""Link extraction from HTML pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_COMMENT = r"<!--(?:-?>|.*?(?:-->|\z))"
_SCRIPT = r"<(script|style)(?=[\s/>]).*?(?:</\1|\z)"
_OPENING_TAG = rf"<[a-z][^\s/>]*+(?:[\s/]|{_ATTRIBUTE})*+(?:>|\z)"

# Match comments, scripts and tags in full so that link-like text inside them is not extracted.
_MARKUP = rf"(?is){_COMMENT}|{_SCRIPT}|{_OPENING_TAG}"
_HREF = rf"(?is)\A<a(?=[\s/])(?:[\s/]|(?!href[\s/>=]){_ATTRIBUTE})*+href\s*+=\s*+({_VALUE}).*>\z"
_QUOTED_VALUE = r"""(?s)\A(["'])(.*)\1\z"""


def anchor_targets(html: Column) -> Column:
    """Extract the raw href value of every <a> element that has one."""
    tags = F.regexp_extract_all(html, F.lit(_MARKUP), 0)
    hrefs = F.array_remove(
        F.transform(tags, lambda tag: F.regexp_extract(tag, _HREF, 1)), ""
    )
    return F.transform(hrefs, lambda href: F.regexp_replace(href, _QUOTED_VALUE, "$2"))
