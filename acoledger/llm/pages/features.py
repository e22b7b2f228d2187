"""DOM node features: tags, attribute tokens, subtree density, depth and siblings.

Nodes are in document order, so each subtree is a contiguous range. Sums over subtrees and
ancestors therefore reduce to prefix sums, vectorized across many pages.
"""

import re
from typing import NamedTuple

import numpy as np

from acoledger.llm.pages.dom import TEXT, DomForest, parse_attributes

_TAG_GROUPS = {
    "text": TEXT,
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre",
    "list": "ul ol dl li dd dt",
    "table": "table thead tbody tr td th caption figure figcaption",
    "main": "article main",
    "header": "header",
    "chrome": "nav aside footer menu dialog",
    "form": "form fieldset button label",
}
# Keywords commonly used in class names and ids, grouped by page section.
KEYWORD_GROUPS = {
    "article": "article content post entry story main text body prose articlebody",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer foot copyright legal contentinfo colophon bottom",
    "sidebar": "sidebar side aside widget related recommended popular trending complementary rail",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay disclaimer paywall",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion",
    "form": "newsletter subscribe signup login search form",
    "byline": "byline meta share sharing social author",
    "comments": "comment comments reply replies responses discussion disqus feedback reviews",
}
_TAG_TO_GROUP = {
    tag: i for i, tags in enumerate(_TAG_GROUPS.values()) for tag in tags.split()
}
_KEYWORD_TO_BIT = {
    keyword: 1 << i
    for i, keywords in enumerate(KEYWORD_GROUPS.values())
    for keyword in keywords.split()
}
# Tokens that mark a name as a modifier rather than a role, as in "has-sidebar" or "tag-social".
_QUALIFIERS = frozenset("""has with without no is open closed enabled free
    category tag topic format status layout""".split())
_NAME_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_RE = re.compile(
    r"(?<![a-zA-Z0-9])[a-zA-Z]*+[0-9]++[a-zA-Z][a-zA-Z0-9]*+"
)
# A prose score is divided by _SIGN_WEIGHT for each boilerplate signal on its path from the root,
# and multiplied by _CLAIM_WEIGHT for each content marker, up to two.
_SIGN_WEIGHT, _CLAIM_WEIGHT = 20.0, 10.0


class _KeywordMasks(NamedTuple):
    """Bitmasks over ``KEYWORD_GROUPS``: ``called`` for plain names, ``mentioned`` for modifiers."""

    called: int = 0
    mentioned: int = 0
    has_article_name: bool = False


def _parse_keyword_masks(attributes: str) -> _KeywordMasks:
    """Match each name in ``_NAME_ATTRIBUTES`` against the keywords, ignoring generated hashes."""
    values = parse_attributes(attributes)
    role_mask = 0
    modifier_mask = 0
    has_article_name = False
    for name in _GENERATED_NAME_RE.sub(
        "", " ".join(values.get(key, "") for key in _NAME_ATTRIBUTES)
    ).split():
        tokens = {token.lower() for token in _NAME_TOKEN_RE.findall(name)}
        bits = sum({_KEYWORD_TO_BIT.get(token, 0) for token in tokens})
        if tokens & _QUALIFIERS:
            modifier_mask |= bits
        else:
            role_mask |= bits
            has_article_name |= bits == _KEYWORD_TO_BIT["article"]
    return _KeywordMasks(role_mask, modifier_mask, has_article_name)


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node. Features don't depend on other pages or on language."""
    parents, ends, roots = map(np.array, (forest.parents, forest.ends, forest.roots))
    nodes = np.arange(len(parents))
    page_ids = np.repeat(np.arange(len(roots)), ends[roots] - roots)
    page_roots = roots[page_ids]

    def prefix_sum(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        sums = prefix_sum(values)
        return sums[ends] - sums[:-1]

    def page_prefix_sum(values: np.ndarray) -> np.ndarray:
        sums = prefix_sum(values)
        return sums[:-1] - sums[page_roots]

    def path_sum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values - np.bincount(ends, values, len(nodes) + 1)[:-1])

    def children_sum(values: np.ndarray) -> np.ndarray:
        return np.bincount(parents, values * (nodes != page_roots), len(nodes))

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    tag_groups = np.array([_TAG_TO_GROUP.get(tag, -1) for tag in forest.tags])
    has_tag = {name: tag_groups == i for i, name in enumerate(_TAG_GROUPS)}
    keyword_masks = {
        attrs: _parse_keyword_masks(attrs) for attrs in set(forest.attributes)
    }
    role_masks, modifier_masks, has_article_name = np.array(
        [keyword_masks[attrs] for attrs in forest.attributes]
    ).T
    has_keyword = {
        name: role_masks >> i & 1 == 1 for i, name in enumerate(KEYWORD_GROUPS)
    }

    node_chars = np.array(list(map(len, forest.texts)))
    chars = subtree_sum(node_chars)
    blocks = subtree_sum(has_tag["text"])
    link_chars = subtree_sum(np.array(forest.link_chars))
    link_density = safe_ratio(link_chars, chars)
    titles = subtree_sum(has_tag["title"] & (link_density < 0.5))

    is_header = has_tag["header"] | has_keyword["header"]
    is_boilerplate = np.any(
        [
            has_tag["chrome"],
            has_tag["form"],
            *(
                has_keyword[name]
                for name in KEYWORD_GROUPS
                if name not in ("article", "header")
            ),
        ],
        axis=0,
    )
    has_content_marker = has_tag["main"] | (has_article_name == 1)
    is_content = (has_tag["main"] | has_keyword["article"]) & ~is_boilerplate
    is_prose = (
        has_tag["paragraph"]
        | has_tag["text"] & ~has_tag["paragraph"][parents]
        | (blocks == 1)
    )
    prose_chars = (chars - link_chars) * (is_prose & (blocks[parents] > 1))

    # A boilerplate keyword is not conclusive, as it may also appear on a wrapper of the article.
    # So boilerplate signals only down-weight the prose below them, and the top-scoring node and
    # its ancestors are exempt.
    is_strong_signal = has_tag["chrome"] | has_tag["form"] | has_keyword["comments"]
    signals = np.where(is_strong_signal, 2, is_boilerplate)
    penalty = path_sum(signals * (titles == 0))
    prose_weight = (
        _CLAIM_WEIGHT ** np.minimum(path_sum(has_content_marker), 2)
        * _SIGN_WEIGHT**-penalty
    )
    prose_score = children_sum(prose_chars * prose_weight)
    is_best = (prose_score > 0) & (
        prose_score == np.maximum.reduceat(prose_score, roots)[page_ids]
    )
    is_exempt = (subtree_sum(is_best) > 0) | (titles > 0)
    in_boilerplate = path_sum(is_boilerplate & ~is_exempt) > 0
    content_chars = children_sum(prose_chars * ~in_boilerplate)
    content_ratio = safe_ratio(
        content_chars, np.maximum.reduceat(content_chars, roots)[page_ids]
    )
    is_densest = content_ratio == 1

    next_sibling = np.where(ends < ends[parents], ends, nodes)
    prev_sibling = nodes.copy()
    prev_sibling[next_sibling[next_sibling != nodes]] = nodes[next_sibling != nodes]
    local_features = [
        chars,
        link_density,
        safe_ratio(chars, blocks),
        safe_ratio(chars, chars[page_roots]),
        content_ratio,
        titles,
        subtree_sum(has_tag["title"] | has_tag["heading"]),
        subtree_sum(is_densest),
    ]
    columns = [
        *has_tag.values(),
        *(
            has_tag[name][parents]
            for name in ("title", "heading", "paragraph", "list", "table")
        ),
        *(
            is_boilerplate,
            in_boilerplate,
            is_content,
            has_content_marker,
            signals,
            penalty,
        ),
        *map(
            path_sum,
            (
                signals * is_exempt,
                signals * ~is_exempt,
                (modifier_masks > 1) & ~is_exempt,
            ),
        ),
        *(path_sum(has_content_marker), subtree_sum(has_content_marker)),
        *map(path_sum, (is_strong_signal, has_tag["title"])),
        np.maximum.reduceat(is_best * prose_weight, roots)[page_ids],
        *map(
            path_sum,
            (
                is_header,
                is_content,
                has_tag["main"],
                has_tag["chrome"],
                has_keyword["comments"],
            ),
        ),
        path_sum(is_densest),
        path_sum(np.ones(len(nodes))),
        path_sum(subtree_sum(is_densest) == 0),
        subtree_sum(is_content & ~in_boilerplate),
        blocks,
        safe_ratio(chars, ends - nodes),
        safe_ratio(page_prefix_sum(node_chars), chars[page_roots]),
        page_prefix_sum(has_tag["title"]),
        children_sum(np.ones(len(nodes)))[parents],
        safe_ratio(chars, chars[parents]),
        *local_features,
        *(
            values[ancestor]
            for ancestor in (parents, parents[parents])
            for values in local_features
        ),
        *(
            values[sibling]
            for sibling in (prev_sibling, next_sibling)
            for values in local_features[:2]
        ),
    ]
    return np.array(columns, np.float32).T
