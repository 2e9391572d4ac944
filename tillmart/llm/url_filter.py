"""Rule-based URL filtering with a character n-gram classifier as the fallback, built on DataFrame operations.

Two character-level variable-order Markov models are trained, one on accepted URLs and one on rejected URLs. Rare
n-grams are pruned, and Witten-Bell smoothing backs off a context's remaining probability mass to the next shorter
context. A URL's score is its mean log-likelihood ratio per character, which is calibrated to a probability by Platt
scaling on held-out URLs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    length,
    lit,
    log,
    pmod,
    sequence,
    sha2,
    sign,
    split,
    struct,
    substring,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from tillmart.frames import get_shuffle_partitions
from tillmart.llm.documents import ascii_lower, or_empty, url_host, url_path, utf8
from tillmart.operators.joins import HotKeys, lookup_join
from tillmart.scratch import materialize

ALLOW, BLOCK = "allow", "block"

MAX_ORDER = 4
MIN_NGRAM_COUNT = 2
NGRAMS_PER_ORDER = 200_000
CALIBRATION_FOLDS = 5

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_SCORE_DIGITS = 2


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """The two character n-gram models, stored as tables with one column per class, and their calibration parameters.

    A character's probability is the discounted probability of the n-gram ending in it (``grams``), plus the context's
    backoff weight (``contexts``) times the character's probability at the next lower order. ``small_orders`` holds the
    orders whose tables are known to be small enough to broadcast.
    """

    grams: DataFrame
    contexts: DataFrame
    max_order: int
    slope: float = 1.0
    intercept: float = 0.0
    small_orders: frozenset[int] = frozenset()

    def score(self, urls: DataFrame) -> DataFrame:
        """Return ``url_key``, ``score`` and ``p_allow`` for each distinct ``url``, assuming equal class priors."""
        characters = _explode_characters(urls, self.max_order)
        # Join only distinct histories to the per-order tables, so character rows are joined once at any model size.
        ratios = materialize(
            self._log_ratios(characters.select("history").distinct()), "history-ratios"
        )
        scores = (
            lookup_join(characters, ratios, "history")
            .groupBy("url_key")
            .agg(avg("ratio").alias("score"))
        )
        return scores.withColumn(
            "p_allow", 1 / (1 + exp(-(self.slope * col("score") + self.intercept)))
        )

    def _log_ratios(self, histories: DataFrame) -> DataFrame:
        """Compute the accepted-to-rejected log-likelihood ``ratio`` of the last character of each ``history``."""
        orders, join_keys = range(self.max_order + 1), {}
        for order in orders:
            join_keys[f"gram{order}"], join_keys[f"context{order}"] = (
                _extract_ngram_and_context(lit(order), self.max_order)
            )
        df = histories.withColumns(join_keys)
        hot_keys = HotKeys(df, *join_keys)
        likelihoods = dict.fromkeys(_CLASSES, lit(_UNSEEN_CHAR_PROBABILITY))
        for order in orders:
            ngram_probs = self.grams.filter(length("gram") == order + 1)
            backoffs = self.contexts.filter(length("context") == order)
            for key_col, table in (("gram", ngram_probs), ("context", backoffs)):
                key = f"{key_col}{order}"
                lookup = table.select(
                    col(key_col).alias(key),
                    *[col(name).alias(f"{key}_{name}") for name in _CLASSES],
                )
                if order in self.small_orders:
                    df = df.join(broadcast(lookup), key, "left")
                else:
                    df = lookup_join(df, lookup, key, "left", hot_keys)
            for name, lower_order_prob in likelihoods.items():
                prob = col(f"gram{order}_{name}")
                backoff = col(f"context{order}_{name}")
                likelihoods[name] = (
                    coalesce(prob, lit(0.0))
                    + coalesce(backoff, lit(1.0)) * lower_order_prob
                )
        return df.select(
            "history",
            log(likelihoods["accepted"] / likelihoods["rejected"]).alias("ratio"),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    min_p_allow: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict``, ``score`` and ``p_allow``.

    The longest matching rule applies, and block rules take precedence on ties. Unmatched URLs are scored and allowed
    if ``p_allow`` is at least ``min_p_allow``. If no model is given, one is fitted on the URLs that match a rule.

    A null URL is treated as an empty string, with an empty host and path. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    parsed = pages.select(
        "page_id",
        or_empty("url").alias("url"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    )
    urls = materialize(
        parsed.withColumn("fit", _match_longest_rule(rules)), "ruled-urls"
    )
    has_rule = col("fit").isNotNull()
    if model is None:
        model = fit_url_model(
            urls.filter(has_rule).select(
                "url", (col("fit.verdict") == ALLOW).alias("is_accepted")
            )
        )
    scored = lookup_join(
        urls.withColumn("url_key", _url_key()),
        model.score(urls.filter(~has_rule)),
        "url_key",
        "left",
    )
    model_verdict = when(col("p_allow") >= min_p_allow, ALLOW).otherwise(BLOCK)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "score", "p_allow"
    )


def fit_url_model(
    examples: DataFrame,
    max_order: int = MAX_ORDER,
    broadcast_limit: int = NGRAMS_PER_ORDER,
) -> UrlModel:
    """Fit a model on all ``url`` and ``is_accepted`` rows, holding out 20% of the distinct URLs for calibration.

    Every n-gram that occurs at least twice is kept, regardless of input size. Orders with at most ``broadcast_limit``
    n-grams are broadcast; larger ones are joined in full, with identical scores. Rows are deduplicated and null labels
    are dropped. If either class has no training examples, every ``p_allow`` is 0.5.
    """
    is_holdout = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    labelled = (
        examples.select(or_empty("url").alias("url"), "is_accepted").dropna().distinct()
    )
    labelled = materialize(labelled, "labelled-urls")
    training = labelled.filter(~is_holdout)
    (num_classes,) = training.agg(F.size(collect_set("is_accepted"))).first()
    ngrams, contexts = _apply_witten_bell_smoothing(_count_ngrams(training, max_order))
    # Every context has at least one n-gram, so an order's n-gram count bounds the size of both of its tables.
    order_sizes = ngrams.groupBy(length("gram") - 1).count().collect()
    broadcast_orders = frozenset(
        order for order, size in order_sizes if size <= broadcast_limit
    )
    model = UrlModel(ngrams, contexts, max_order, small_orders=broadcast_orders)
    if num_classes < len(_CLASSES):
        return replace(model, slope=0.0)

    calibration = labelled.filter(is_holdout)
    scored = calibration.withColumn("url_key", _url_key()).join(
        model.score(calibration), "url_key"
    )
    # Per-character scores are within a few dozen of zero, so the rounded histogram is safe to collect at any scale.
    histogram = scored.groupBy(F.round("score", _SCORE_DIGITS), "is_accepted").count()
    slope, intercept = _fit_platt_scaling(sorted(histogram.collect()))
    return replace(model, slope=slope, intercept=intercept)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    matches = [
        when(
            concat(lit("."), "host").endswith(ascii_lower(lit(f".{host}")))
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _url_key() -> Column:
    return unhex(sha2(utf8("url"), 256))


def _explode_characters(urls: DataFrame, max_order: int, *extra_cols: str) -> DataFrame:
    """Explode distinct URLs to one row per character and end marker, with ``history`` as the n-gram ending there.

    URLs are small but expensive to process, so the partition count is fixed rather than coalesced by size. The
    partition key is a hash of the URL, since Spark would optimise away a repartition by the URL itself as redundant.
    """
    partitioned = (
        urls.select("url", *extra_cols)
        .distinct()
        .repartition(get_shuffle_partitions(urls), xxhash64("url"))
    )
    padded = split(
        concat(lit(_START * max_order), ascii_lower(or_empty("url")), lit(_END)), ""
    )
    return (
        partitioned.select(
            *extra_cols, _url_key().alias("url_key"), padded.alias("padded")
        )
        .withColumn("start", explode(sequence(lit(1), F.size("padded") - max_order)))
        .select(
            *extra_cols,
            "url_key",
            array_join(F.slice("padded", "start", max_order + 1), "").alias("history"),
        )
    )


def _extract_ngram_and_context(order: Column, max_order: int) -> tuple[Column, Column]:
    """Return the last ``order + 1`` characters of ``history`` (the n-gram) and all but the last of them (context)."""
    start = max_order + 1 - order
    return substring("history", start, order + 1), substring("history", start, order)


def _count_ngrams(training: DataFrame, max_order: int) -> DataFrame:
    ngram, context = _extract_ngram_and_context(col("order"), max_order)
    is_accepted = col("is_accepted")
    counts = (
        _explode_characters(training, max_order, "is_accepted")
        .withColumn("order", explode(sequence(lit(0), lit(max_order))))
        .groupBy(ngram.alias("gram"), context.alias("context"))
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
        )
    )
    return materialize(counts, "gram-counts")


def _apply_witten_bell_smoothing(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the discounted probabilities of frequent n-grams and the backoff weights, which sum to 1 per context.

    The Witten-Bell denominator is a context's count plus its number of distinct next characters. All probability mass
    not assigned to frequent n-grams goes to the backoff weight.
    """
    is_frequent = col("accepted") + col("rejected") >= MIN_NGRAM_COUNT
    context_totals = (
        counts.groupBy("context")
        .agg(
            *[
                F.sum(col(name) + sign(name)).alias(f"{name}_weight")
                for name in _CLASSES
            ],
            *[
                F.sum(when(is_frequent, col(name))).alias(f"{name}_common")
                for name in _CLASSES
            ],
        )
        .dropna()
    )
    context_totals = materialize(context_totals, "context-weights")
    ngram_probs = [try_divide(name, f"{name}_weight").alias(name) for name in _CLASSES]
    backoffs = [
        (1 - try_divide(f"{name}_common", f"{name}_weight")).alias(name)
        for name in _CLASSES
    ]
    ngrams = lookup_join(counts.filter(is_frequent), context_totals, "context").select(
        "gram", *ngram_probs
    )
    return materialize(ngrams, "gram-shares"), context_totals.select(
        "context", *backoffs
    )


def _fit_platt_scaling(
    histogram: list[tuple[float, bool, int]], num_iterations: int = 50
) -> tuple[float, float]:
    """Fit the Platt slope and intercept to a per-class score histogram by Newton's method, with balanced class weights.

    If a class is missing or noise makes the slope negative, fall back to using the raw score as the log-odds.
    """
    totals = {
        label: sum(count for _, bin_label, count in histogram if bin_label == label)
        for label in (True, False)
    }
    if not all(totals.values()):
        return 1.0, 0.0
    # Smooth the targets away from 0 and 1 to keep the fit finite when the classes are perfectly separable.
    targets = {True: 1 - 1 / (totals[True] + 2), False: 1 / (totals[False] + 2)}
    slope = intercept = 0.0
    for _ in range(num_iterations):
        gradient, hessian = [0.0, 0.0], [1e-9, 0.0, 1e-9]
        for score, label, count in histogram:
            prob = (1 + math.tanh((slope * score + intercept) / 2)) / 2
            weight = count / totals[label]
            for power in range(2):
                gradient[power] += weight * (prob - targets[label]) * score**power
            for power in range(3):
                hessian[power] += weight * prob * (1 - prob) * score**power
        determinant = hessian[0] * hessian[2] - hessian[1] ** 2
        slope -= (hessian[0] * gradient[1] - hessian[1] * gradient[0]) / determinant
        intercept -= (hessian[2] * gradient[0] - hessian[1] * gradient[1]) / determinant
    return (slope, intercept) if slope >= 0 else (1.0, 0.0)
