"""Classify HTML elements as content or boilerplate based on their tag, ARIA role and class names."""

import re
from collections.abc import Mapping

# Labels for block elements. LAYOUT is usually boilerplate, but such an element may also wrap the entire page.
MAIN = "main"
CONTENT = "content"
HEADER = "header"
LAYOUT = "layout"
BOILERPLATE = "boilerplate"

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist embed map object select svg template video".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr picture
    q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre".split()
)
PASSAGE_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol table ul".split()
)

_LABELS_BY_TAG = {
    "main": MAIN,
    "article": CONTENT,
    "header": HEADER,
    "form": LAYOUT,
    **dict.fromkeys("aside dialog footer menu nav".split(), BOILERPLATE),
}
_LABELS_BY_ROLE = {
    "main": MAIN,
    "article": CONTENT,
    **dict.fromkeys(
        "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split(),
        BOILERPLATE,
    ),
}

# Common keywords in class names and IDs, grouped by label. Earlier labels take precedence.
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_KEYWORDS_BY_LABEL = {
    BOILERPLATE: _AD_KEYWORDS.union(
        """breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus gdpr newsletter notice pager
        pagination popup related replies reply share sharing signup social subscribe""".split()
    ),
    HEADER: frozenset("header masthead topbar".split()),
    LAYOUT: frozenset(
        "banner foot footer menu modal nav navbar navigation side sidebar toolbar widget".split()
    ),
    CONTENT: frozenset("article content entry main post story".split()),
}

# Modifier names such as `has-sidebar` or `tag-cookies` describe the page, not the element.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:category|has|no|tag|with|without)[-_]|.*[-_](?:closed|enabled|open)$"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def classify_element(tag: str, attributes: Mapping[str, str]) -> str | None:
    """Return the label of a block element, or None if no rule matches."""
    semantic_label = _LABELS_BY_ROLE.get(
        attributes.get("role", "").lower()
    ) or _LABELS_BY_TAG.get(tag)
    if semantic_label in (MAIN, BOILERPLATE) or not attributes:
        return semantic_label
    # Ignore heading IDs, which are usually generated from the heading text.
    tokens = (
        _tokenize_attribute_values(attributes, "class")
        if tag in HEADING_TAGS
        else _tokenize_attribute_values(attributes, "class", "id")
    )
    keyword_label = next(
        (label for label, keywords in _KEYWORDS_BY_LABEL.items() if keywords & tokens),
        None,
    )
    if keyword_label == BOILERPLATE:
        return keyword_label
    if _is_invisible(attributes):
        return LAYOUT
    return (
        semantic_label
        if semantic_label in (HEADER, LAYOUT)
        else keyword_label or semantic_label
    )


def is_hidden_inline_element(tag: str, attributes: Mapping[str, str]) -> bool:
    """Return whether an inline element is a form control, an embedded object, invisible or an ad."""
    if tag in HIDDEN_TAGS:
        return True
    return bool(attributes) and (
        _is_invisible(attributes)
        or bool(_AD_KEYWORDS & _tokenize_attribute_values(attributes, "class"))
    )


def _is_invisible(attributes: Mapping[str, str]) -> bool:
    has_hidden_attribute = (
        "hidden" in attributes or attributes.get("aria-hidden") == "true"
    )
    return has_hidden_attribute or bool(
        _INVISIBLE_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _tokenize_attribute_values(attributes: Mapping[str, str], *keys: str) -> set[str]:
    names = (name for key in keys for name in attributes.get(key, "").split())
    return {
        token.lower()
        for name in names
        if not _MODIFIER_NAME_PATTERN.match(name)
        for token in _NAME_TOKEN_PATTERN.findall(name)
    }
