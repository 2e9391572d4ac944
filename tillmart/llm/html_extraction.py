"""Extract the main text of web pages from the slots of each host's template, excluding boilerplate slots.

The template removes content repeated across a site, regardless of its markup. Menus, adverts and reader comments can
vary between pages, so they also end up in slots. They are distinguished from the article by tags and names, by link
density and, only when no template matches the page, by being outside the element that contains most of the text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillmart.llm.batches import slice_texts
from tillmart.llm.documents import url_host, utf8
from tillmart.llm.html_outline import PAGE_START, Block, Outline
from tillmart.llm.html_templates import Slot, Template, infer_templates
from tillmart.operators.joins import lookup_join

MAX_LINK_SHARE = 0.5
MIN_CONTAINER_SHARE = 2 / 3

_CONTAINER_TAGS = ("center", "div", "section", "td")


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text``, and all ``slots`` with their text and ``is_main`` flag.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined with
    newlines in page order. ``templates`` is the output of ``infer_templates`` and is inferred from ``pages`` by default.
    A page is treated as a single slot if its host has no template or the template would leave no main text.

    Null or empty HTML produces empty text, and a null URL has no host. Duplicate rows and rows with null ids are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    pages_with_host = pages.select(
        "page_id", "url", url_host("url"), utf8("html")
    ).toDF("page_id", "url", "host", "html")
    slots_field = StructType.fromDDL(
        "slots array<struct<slot: string, text: string, is_main: boolean>>"
    )["slots"]
    schema = StructType(
        [pages_with_host.schema["page_id"], pages_with_host.schema["url"], slots_field]
    )
    slots_type = to_arrow_type(slots_field.dataType)

    def extract_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(batch.__getitem__, slice_texts(batch["html"])):
                raw_templates = chunk["template"].to_pylist()
                parsed_templates = {
                    raw_template: Template(raw_template)
                    for raw_template in set(raw_templates)
                }
                slot_rows = [
                    _build_slot_rows(
                        Outline(html.decode(errors="replace")),
                        parsed_templates[raw_template],
                    )
                    for html, raw_template in zip(
                        chunk["html"].to_pylist(), raw_templates, strict=True
                    )
                ]
                yield pa.record_batch(
                    [chunk["page_id"], chunk["url"], pa.array(slot_rows, slots_type)],
                    schema.names,
                )

    pages_with_template = lookup_join(
        pages_with_host,
        infer_templates(pages) if templates is None else templates,
        "host",
        "left",
    )
    main_text = array_join(
        F.filter("slots", lambda slot: slot["is_main"])["text"], "\n"
    )
    return pages_with_template.mapInArrow(extract_slots, schema).select(
        "page_id", "url", main_text.alias("text"), "slots"
    )


def _build_slot_rows(
    outline: Outline, template: Template
) -> list[tuple[str, str, bool]]:
    for candidate_template in (template, Template(None)):
        slots = candidate_template.slots(outline.tokens)
        slot_by_block = {
            block: slot for block in outline.blocks if (slot := slots[block.position])
        }
        # All pages share the start and end tokens, so those alone don't indicate a template match.
        if main_blocks := _select_main_blocks(
            outline, slot_by_block, templated=None in slots[1:-1]
        ):
            break
    return [
        (f"{class_id}.{gap}", block.text, block in main_blocks)
        for block, (class_id, gap) in slot_by_block.items()
    ]


def _select_main_blocks(
    outline: Outline, slot_by_block: dict[Block, Slot], templated: bool
) -> set[Block]:
    """Select the longest article element, falling back to the main element's prose, then to all non-template prose.

    If no template matched, site-wide text has not been removed, so the last fallback keeps only main container prose.
    """
    content_blocks = [
        block for block in slot_by_block if not block.element.is_furniture
    ]
    if article_blocks := [
        block for block in content_blocks if block.element.in_article
    ]:
        text_lengths: Counter = Counter()
        for block in article_blocks:
            text_lengths[block.element.region] += len(block.text)
        ((longest_region, _),) = text_lengths.most_common(1)
        return {
            block for block in article_blocks if block.element.region == longest_region
        }

    excess_link_chars: Counter = Counter()
    for block in content_blocks:
        excess_link_chars[
            slot_by_block[block], block.element.role
        ] += block.link_chars - MAX_LINK_SHARE * len(block.text)
    prose_blocks = [
        block
        for block in content_blocks
        if excess_link_chars[slot_by_block[block], block.element.role] <= 0
    ]
    if main_blocks := {
        block for block in prose_blocks if block.element.region is not None
    }:
        return main_blocks
    if templated:
        return set(prose_blocks)
    container_roles = _find_main_container(outline, prose_blocks)
    return {
        block
        for block in prose_blocks
        if block.element.role in container_roles or block.element.tag == "h1"
    }


def _find_main_container(outline: Outline, prose_blocks: list[Block]) -> set[int]:
    """Return the roles in the subtree of the deepest container that occurs once and contains most of the prose."""
    text_lengths: Counter = Counter()
    for block in prose_blocks:
        text_lengths[block.element.role] += len(block.text)
    for role, (_, parent) in reversed(outline.roles.items()):
        text_lengths[parent] += text_lengths[role]
    occurrences = Counter(outline.tokens)
    container_roles = {PAGE_START}
    for role, (tag, parent) in outline.roles.items():
        if (
            tag in _CONTAINER_TAGS
            and occurrences[role] == 1
            and text_lengths[role] >= MIN_CONTAINER_SHARE * text_lengths[PAGE_START]
        ):
            container_roles = {role}
        elif parent in container_roles:
            container_roles.add(role)
    return container_roles
