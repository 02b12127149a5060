"""Column expressions for extracting and rewriting links in article XML.

The XML is matched as text rather than parsed: dumps contain unclosed and empty elements, which
would cause a parser to reject the whole article.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tags that delimit a link target, and the regex for a complete target element.
_OPENING_TAG = "<target>"
_CLOSING_TAG = "</target>"
_TARGET_ELEMENT = "<target>.+?</target>"

# Group 1 captures the element and group 2 its label. If one tag is unclosed, so are all later tags
# on that line; consuming them in a single match keeps the search linear.
_LINK = f"({_TARGET_ELEMENT})(?:<label>([^<]+)</label>)?|{_OPENING_TAG}.*"


def link_targets(xml: Column | str) -> Column:
    """Extract the target text of every link, in order, without trimming or unescaping."""
    elements = F.array_remove(F.regexp_extract_all(xml, F.lit(_LINK), 1), "")
    return F.transform(elements, _strip_tags)


def extract_labelled_links(xml: Column | str) -> Column:
    """Extract ``(target, label)`` for every link with explicit anchor text."""
    targets = F.transform(F.regexp_extract_all(xml, F.lit(_LINK), 1), _strip_tags)
    labels = F.regexp_extract_all(xml, F.lit(_LINK), 2)
    links = F.arrays_zip(targets.alias("target"), labels.alias("label"))
    return F.filter(links, lambda link: link.label != "")


def replace_link_targets(xml: Column, replacements: Column) -> Column:
    """Rewrite link targets using the ``replacements`` map. The XML must not contain tabs."""
    # Odd-indexed segments are target elements, or empty if the tag is unclosed.
    delimited = F.regexp_replace(
        xml, f"({_TARGET_ELEMENT})|({_OPENING_TAG}.*)", "\t$1\t$2"
    )
    segments = F.split(delimited, "\t")

    def replace_segment(segment: Column, index: Column) -> Column:
        target = F.try_element_at(replacements, _strip_tags(segment))
        element = F.concat(F.lit(_OPENING_TAG), target, F.lit(_CLOSING_TAG))
        return F.coalesce(F.when((index % 2 == 1) & (segment != ""), element), segment)

    return F.array_join(F.transform(segments, replace_segment), "")


def has_redirect(xml: Column | str) -> Column:
    """Return whether the article is marked as a redirect."""
    return F.contains(xml, F.lit("<redirect>"))


def _strip_tags(element: Column) -> Column:
    """Remove all target tags, including inner ones.

    The match for an empty element extends to the next closing tag, so it can contain other tags.
    """
    return F.replace(F.replace(element, F.lit(_OPENING_TAG)), F.lit(_CLOSING_TAG))
