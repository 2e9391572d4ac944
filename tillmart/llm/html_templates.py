"""Infer each host's page template from token equivalence classes, based on Arasu and Garcia-Molina's ExAlg.

Tokens emitted by the same template fragment occur equally often on every page, so they share an occurrence vector.
Such a class is valid if its tokens have a consistent order and it is nested in a single gap between the tokens of
higher-priority classes. The nested valid classes form the template, and their gaps are its slots.

Occurrence vectors are never built explicitly. Each is represented by the sum of one page hash per occurrence, which
is partially aggregated before the shuffle, so even a host with a third of all pages causes no skew.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tillmart.llm.batches import map_text_batches
from tillmart.llm.documents import url_host
from tillmart.llm.html_outline import PAGE_START, Outline
from tillmart.operators.joins import lookup_join
from tillmart.scratch import materialize

MIN_PAGES = 5
MIN_SHARE = 0.5
MIN_AGREEMENT = 0.9

# A slot is (class id, number of that class's tokens before the gap). WHOLE_PAGE is the root slot, outside all classes.
Slot = tuple[int, int]
WHOLE_PAGE: Slot = (-1, 0)


class Placement(NamedTuple):
    """The token order and parent slot of an equivalence class."""

    tokens: tuple[int, ...]
    slot: Slot


class Template:
    """One host's equivalence classes, parsed from ``infer_templates`` JSON. Null yields an empty template."""

    def __init__(self, classes_json: str | None):
        self._expected = {
            entry["number"]: Placement(
                tuple(entry["tokens"]), (entry.get("parent"), entry.get("gap"))
            )
            for entry in json.loads(classes_json or "[]")
        }
        self._class_of = {
            token: class_id
            for class_id, placement in self._expected.items()
            for token in placement.tokens
        }

    def slots(self, tokens: Sequence[int]) -> list[Slot | None]:
        """Return the slot of each page token, or None for template tokens that match their expected placement."""
        placements, slots = self.arrange(tokens)
        matched_ids = {
            class_id
            for class_id, placement in placements.items()
            if placement == self._expected[class_id]
        }
        class_ids = map(self._class_of.get, tokens)
        return [
            None if class_id in matched_ids else slot
            for class_id, slot in zip(class_ids, slots, strict=True)
        ]

    def skeleton(self, tokens: Sequence[int]) -> tuple[int, ...]:
        """Return the page tokens that belong to an equivalence class."""
        return tuple(filter(self._class_of.__contains__, tokens))

    def arrange(self, tokens: Sequence[int]) -> tuple[dict[int, Placement], list[Slot]]:
        """Return the placements of a page's consistently ordered and nested classes, and the slot of each token."""
        tokens_by_class = defaultdict(list)
        for token in self.skeleton(tokens):
            tokens_by_class[self._class_of[token]].append(token)
        orders = {}
        for class_id, observed in tokens_by_class.items():
            size = len(self._expected[class_id].tokens)
            if len(set(observed[:size])) == size and observed == observed[:size] * (
                len(observed) // size
            ):
                orders[class_id] = tuple(observed[:size])
        while True:
            parent_slots, slots, invalid_ids = _assign_slots(tokens, orders)
            if not invalid_ids:
                return {
                    class_id: Placement(order, parent_slots[class_id])
                    for class_id, order in orders.items()
                }, slots
            orders = {
                class_id: order
                for class_id, order in orders.items()
                if class_id not in invalid_ids
            }


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return each ``host`` that has a ``template``: a JSON list of classes with their ordered tokens, parent and gap.

    A class must occur on at least ``min_pages`` pages and on more than ``min_share`` of its host's pages, which bounds
    the template size by the average tokens per page divided by ``min_share``. It must also include markup, since
    recurring text without its own markup is shared content. Pages are deduplicated by outline, and pages without a
    host are dropped.
    """
    tokens = map_text_batches(_extract_outline_tokens, "array<bigint>", "html")
    pages_with_host = pages.select(url_host("url").alias("host"), "html").filter(
        col("host") != ""
    )
    outlines = materialize(
        pages_with_host.select("host", tokens.alias("tokens")).distinct(), "outlines"
    )
    candidates = materialize(
        _find_candidate_classes(outlines, min_pages, min_share), "candidate-classes"
    )

    votes = lookup_join(outlines, candidates, "host").mapInArrow(
        _count_placement_votes,
        "host string, number bigint, tokens array<bigint>, parent bigint, gap bigint, share double",
    )
    vote_totals = votes.groupBy("host", "number", "tokens", "parent", "gap").agg(
        F.sum("share").alias("share")
    )
    classes = sort_array(collect_list(struct("number", "tokens", "parent", "gap")))
    templates = (
        vote_totals.filter(F.round("share", 9) >= MIN_AGREEMENT)
        .groupBy("host")
        .agg(to_json(classes))
    )
    return materialize(templates.toDF("host", "template"), "templates")


def _extract_outline_tokens(html_pages: list[bytes]) -> list[list[int]]:
    return [Outline(html.decode(errors="replace")).tokens for html in html_pages]


def _find_candidate_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's frequent equivalence classes as JSON, ranked by most pages, then fewest occurrences."""
    # Append each page's distinct tokens to its token list so that one aggregation counts both occurrences and pages.
    exploded = outlines.select(
        "host",
        xxhash64("tokens").cast("decimal(20,0)").alias("page"),
        F.size("tokens").alias("length"),
        concat("tokens", array_distinct("tokens")).alias("tokens"),
    ).select(
        "host", "page", "length", posexplode_outer("tokens").alias("index", "token")
    )
    is_occurrence = col("index") < col("length")
    token_stats = exploded.groupBy("host", "token").agg(
        F.sum(when(is_occurrence, col("page"))).alias("vector"),
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("pages"),
    )
    frequent_tokens = materialize(
        token_stats.filter(col("pages") >= min_pages), "recurring-tokens"
    )
    page_counts = frequent_tokens.filter(col("token") == PAGE_START).select(
        "host", col("pages").alias("host_pages")
    )
    sort_key = struct((-col("pages")).alias("rarity"), "occurrences", "tokens", "pages")
    ranked_classes = transform(
        sort_array(collect_list(sort_key)),
        lambda entry, rank: struct(
            rank.alias("number"),
            entry.tokens.alias("tokens"),
            entry.pages.alias("pages"),
        ),
    )
    return (
        lookup_join(frequent_tokens, page_counts, "host")
        .filter(col("pages") > min_share * col("host_pages"))
        .groupBy("host", "vector", "occurrences", "pages")
        .agg(sort_array(collect_list("token")).alias("tokens"))
        .filter(exists("tokens", lambda token: token % 2 == 0))
        .groupBy("host")
        .agg(to_json(ranked_classes).alias("classes"))
    )


def _count_placement_votes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the candidate class placements in each batch, with the fraction of the class's pages voting for each."""
    for batch in batches:
        indices_by_host = defaultdict(list)
        for index, host in enumerate(batch["host"].to_pylist()):
            indices_by_host[host].append(index)
        votes: Counter = Counter()
        for host, indices in indices_by_host.items():
            classes_json = batch["classes"][indices[0]].as_py()
            template = Template(classes_json)
            page_counts = [entry["pages"] for entry in json.loads(classes_json)]
            outlines = (
                batch["tokens"][index].values.to_numpy().tolist() for index in indices
            )
            for skeleton, count in Counter(map(template.skeleton, outlines)).items():
                for class_id, placement in template.arrange(skeleton)[0].items():
                    votes[(host, class_id, placement.tokens, *placement.slot)] += (
                        count / page_counts[class_id]
                    )
        if votes:
            columns = [*zip(*votes, strict=True), list(votes.values())]
            yield pa.record_batch(
                list(map(pa.array, columns)),
                ["host", "number", "tokens", "parent", "gap", "share"],
            )


def _assign_slots(
    tokens: Sequence[int], orders: dict[int, tuple[int, ...]]
) -> tuple[dict[int, Slot], list[Slot], set[int]]:
    """Return the parent slot of each ordered class, the slot of each page token, and the ids of invalid classes.

    When two classes overlap without nesting, the one with the higher id is invalid. If none overlap, classes that
    occur in more than one slot are invalid.
    """
    positions = {
        token: (class_id, index)
        for class_id, order in orders.items()
        for index, token in enumerate(order)
    }
    parent_slots = {}
    slots = []
    overlapping_ids = set()
    multi_slot_ids = set()
    stack = [WHOLE_PAGE]
    for token in tokens:
        slots.append(stack[-1])
        class_id, index = positions.get(token, (None, None))
        if class_id is None or class_id in overlapping_ids:
            continue
        if index == 0 and parent_slots.setdefault(class_id, stack[-1]) != stack[-1]:
            multi_slot_ids.add(class_id)
        if index > 0:
            while stack[-1][0] > class_id:
                overlapping_ids.add(stack.pop()[0])
            if stack[-1][0] < class_id:
                overlapping_ids.add(class_id)
                stack.remove((class_id, index))
                continue
            stack.pop()
        if index + 1 < len(orders[class_id]):
            stack.append((class_id, index + 1))
    return parent_slots, slots, overlapping_ids or multi_slot_ids
