"""URL and HTML link helpers for repositories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import format_string, lit, replace

# Link template for the popularity page; the link text means "click me".
ANCHOR_FORMAT = '<a href="%s" target="_blank">點我</a>'

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def escape_html(text: Column) -> Column:
    for character, entity in _HTML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def html_link(url: Column) -> Column:
    """Build an HTML link, escaping the URL so its characters cannot break the markup."""
    return format_string(ANCHOR_FORMAT, escape_html(url))
