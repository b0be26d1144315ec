"""Match a page against its site's template and select the article from the remaining text."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from promptaudit.llm.html_tokens import (
    LAYOUT_TAGS,
    PARAGRAPH_CHARS,
    PROSE_TAGS,
    Element,
    Token,
)

# Weight multiplier for text in records that repeat on a page, such as comments and teasers.
RECORD_WEIGHT = 0.1

# Weight multiplier for the regions containing the headline and the text that follows it.
HEADLINE_WEIGHT = 4

# Minimum text length for a region instance without a heading, relative to the longest instance.
SIBLING_SHARE = 0.25


class TemplateToken(NamedTuple):
    """A template token at position `index` in an equivalence class of `size` tokens."""

    class_id: int
    index: int
    size: int
    is_record: bool
    # For a tag that opens a region, the region's average weighted content length across the site.
    weight: float


Template = Mapping[int, TemplateToken]


class TemplateMatch(NamedTuple):
    """A page's misordered or improperly nested classes, and weighted content length by region."""

    broken: set[int]
    weights: dict[int, float]


def match_template(tokens: Sequence[Token], template: Template) -> TemplateMatch:
    """Validate the order and nesting of template classes on a page and compute region weights.

    A class is ordered if the tokens of each occurrence appear in index order. It is properly nested
    if each occurrence ends before the enclosing class continues.
    """
    violations: set[int] = set()
    weights: dict[int, float] = defaultdict(float)
    # Stack of open classes, innermost last, each mapped to its most recent token.
    open_classes: dict[int, TemplateToken] = {}
    for token in tokens:
        template_token = template.get(token.role)
        if template_token is None:
            if token.is_running:
                in_record = any([outer.is_record for outer in open_classes.values()])
                weights[token.element.region] += (
                    len(token.text) * RECORD_WEIGHT**in_record
                )
            continue
        class_id, prev_idx = template_token.class_id, -1
        while class_id in open_classes:
            inner_id, inner = open_classes.popitem()
            if inner_id == class_id:
                prev_idx = inner.index
            else:
                violations.add(inner_id)
        if template_token.index != prev_idx + 1:
            violations.add(class_id)
        if template_token.index < template_token.size - 1:
            open_classes[class_id] = template_token
    return TemplateMatch(violations | open_classes.keys(), weights)


def extract_main_blocks(tokens: Sequence[Token], template: Template) -> list[str]:
    """Return the headline and non-template text blocks of the region with the most content.

    Template regions use site-wide weights, so a short article outranks a long ad. An `article`
    element with a headline takes precedence over all other regions.
    """
    weights = match_template(tokens, template).weights
    content_elements = [token.element for token in tokens if token.is_running]
    titled_regions = {
        elem.region
        for elem in content_elements
        if elem.name == "h1" and elem.in_article
    }
    if not weights or titled_regions and titled_regions.isdisjoint(weights):
        # An article shown on every page becomes part of the template, so retry without one.
        return extract_main_blocks(tokens, {}) if template else []
    body = [elem for elem in content_elements if elem.name == "h1" or not elem.in_lead]
    boosted_regions = {
        elem.region for pair in pairwise(body) if pair[0].name == "h1" for elem in pair
    }

    def score_region(region: int) -> tuple[bool, float]:
        weight = template[region].weight if region in template else weights[region]
        return region in titled_regions, weight * HEADLINE_WEIGHT ** (
            region in boosted_regions
        )

    region = max(weights, key=score_region)
    preceding_blocks: list[Token] = []
    instances: list[list[Token]] = [[]]
    in_region = region == 0
    body_started = False
    boundary_roles = {region, ~region}
    for token in tokens:
        if token.role in boundary_roles:
            in_region = token.role == region
            # Same-named elements form one instance. Unnamed ones may match only by structure.
            if not token.element.is_named:
                instances.append([])
        elif token.is_running and token.role not in template:
            if in_region:
                instances[-1].append(token)
                body_started = True
            elif not body_started:
                preceding_blocks.append(token)
    blocks = _drop_comments(_select_article_blocks(instances, region), template, region)
    intro_blocks = (
        [] if _has_headline(blocks) else _find_headline_and_lead(preceding_blocks)
    )
    return [
        block.text for block in intro_blocks + _drop_non_prose_blocks(blocks, region)
    ]


def _has_headline(blocks: list[Token]) -> bool:
    return any(block.element.name == "h1" for block in blocks)


def _find_headline_and_lead(preceding_blocks: list[Token]) -> list[Token]:
    """Find the headline and lead among the blocks that precede the article body."""
    headline_indices = [
        i for i, block in enumerate(preceding_blocks) if block.element.name == "h1"
    ]
    if not headline_indices:
        return [block for block in preceding_blocks[-1:] if block.element.name == "h2"]
    headline, *rest = preceding_blocks[headline_indices[-1] :]
    return [headline, *(block for block in rest if block.element.in_lead)]


def _select_article_blocks(instances: list[list[Token]], region: int) -> list[Token]:
    """Return blocks from the instances of a repeated region that likely belong to the article.

    Selection starts at the instance containing the headline. Only that instance is used if it is an
    `article`, or if it has the most text and is not a `section`.
    """
    direct_blocks = [
        [block for block in blocks if block.element.region == region]
        for blocks in instances
    ]
    sizes = [sum(len(block.text) for block in blocks) for blocks in direct_blocks]
    are_paragraphs = all(len(blocks) <= 1 for blocks in direct_blocks)
    min_size = 0 if are_paragraphs else SIBLING_SHARE * max(sizes)
    titled_indices = [
        i
        for i, blocks in enumerate(direct_blocks)
        if len(blocks) > 1 and _has_headline(blocks)
    ]
    start = titled_indices[0] if len(titled_indices) == 1 else 0
    if len(titled_indices) == 1:
        headline = next(
            block.element
            for block in direct_blocks[start]
            if block.element.name == "h1"
        )
        if (
            headline.in_article
            or sizes[start] == max(sizes)
            and headline.parent.name != "section"
        ):
            return instances[start]
    return [
        block
        for blocks, direct, size in zip(
            instances[start:], direct_blocks[start:], sizes[start:]
        )
        if size >= min_size
        or any(block.element.name in ("h1", "h2") for block in direct)
        for block in blocks
    ]


def _drop_comments(blocks: list[Token], template: Template, region: int) -> list[Token]:
    """Drop reader comments: template records that follow the article and start with a byline."""
    has_paragraph = False
    for i, (byline, block) in enumerate(pairwise(blocks)):
        has_paragraph = has_paragraph or byline.element.name == "p"
        is_byline = (
            byline.element.name in LAYOUT_TAGS and len(byline.text) < PARAGRAPH_CHARS
        )
        if has_paragraph and is_byline and block.element.name == "p":
            record_role = block.element.parent.role
            if (
                record_role != region
                and record_role in template
                and template[record_role].is_record
            ):
                in_record = [record_role in other.element.lineage() for other in blocks]
                return (
                    blocks[:i]
                    if all(in_record[i:]) and not any(in_record[:i])
                    else blocks
                )
    return blocks


def _drop_non_prose_blocks(blocks: list[Token], region: int) -> list[Token]:
    """Drop text directly inside named containers if the article is mostly paragraphs.

    In such articles, this text is typically a byline, an ad or similar boilerplate.
    """

    def is_named_container(element: Element) -> bool:
        return (
            element.is_named
            and element.name not in PROSE_TAGS
            and element.role != region
        )

    prose_blocks = [block for block in blocks if not is_named_container(block.element)]
    paragraph_chars = sum(
        len(block.text) for block in blocks if block.element.name == "p"
    )
    return (
        prose_blocks
        if 2 * paragraph_chars > sum(len(block.text) for block in blocks)
        else blocks
    )
