"""Filter URLs by rules, falling back to a likelihood ratio of character language models when no rule matches.

One variable-order Markov model is trained on accepted URLs and another on rejected ones. A URL's score is the
per-character difference of its log-likelihoods under the two, calibrated to a probability on a holdout set.

Training and scoring use only DataFrame operations. The models are tables that grow with the training data, so they are
joined and never collected. Skew from common n-grams is handled by partial aggregates and joins that Spark can split.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    translate,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from plumehouse.llm.frames import restore_columns, alias_passthrough_columns
from plumehouse.operators.lookup import join_summary
from plumehouse.session import get_shuffle_partitions
from plumehouse.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
# Uniform prior probability of a character.
_UNIFORM_PROBABILITY = 1 / 256
# Log ratios are summed as integer multiples of this unit, so summation order can't change a verdict.
_FIXED_POINT_UNIT = 2.0**-30
_CALIBRATION_FOLDS = 5
_MIN_VARIANCE = 1e-4


def extract_host(url: Column) -> Column:
    """Return the host (after the first "://", up to "/", "?" or "#") with A-Z lowercased, or "" if there is none."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to "?" or "#"), or "" if there is none."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


@dataclass(frozen=True)
class UrlModels:
    """The two Markov models: ``counts`` per context and next character, and per-context totals in ``contexts``.

    Probabilities use Witten-Bell interpolation, starting from the empty context. The order is variable because each
    prediction stops at the longest context that meets the minimum count.
    """

    counts: DataFrame
    contexts: DataFrame
    max_order: int

    @classmethod
    def fit(
        cls, examples: DataFrame, max_order: int = 5, min_context_count: int = 3
    ) -> UrlModels:
        """Fit both models on ``url`` and the boolean label ``accepted``, ignoring rows where either is null."""
        ngram_counts = (
            _explode_ngrams(examples, "accepted", max_order)
            .groupBy("gram")
            .agg(
                count_if("accepted").alias("accepted"),
                count_if(~col("accepted")).alias("rejected"),
            )
        )
        by_suffix = _explode_contexts(ngram_counts, max_order).groupBy(
            "context", "character"
        )
        counts = materialize(
            by_suffix.agg(*[F.sum(label).alias(label) for label in _CLASSES])
        )
        contexts = counts.groupBy("context").agg(
            *[F.sum(label).alias(f"{label}_total") for label in _CLASSES],
            *[count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES],
        )
        frequent_contexts = contexts.filter(
            col("accepted_total") + col("rejected_total") >= min_context_count
        )
        return cls(counts, materialize(frequent_contexts), max_order)

    def log_ratios(self, urls: DataFrame) -> DataFrame:
        """Return each ``url``'s mean log-likelihood ratio (accepted over rejected), keyed by its unique ``url_id``."""
        ngrams = _explode_ngrams(urls, "url_id", self.max_order)
        scored = join_summary(
            ngrams,
            self._gram_ratios(ngrams.select("gram").distinct()),
            ["gram"],
            "left",
        )
        total = F.sum(coalesce("units", lit(0)))
        return scored.groupBy("url_id").agg(
            (total * _FIXED_POINT_UNIT / count("*")).alias("log_ratio")
        )

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        matched_contexts = _explode_contexts(ngrams, self.max_order).join(
            self.contexts, "context"
        )
        context_stats = matched_contexts.join(
            self.counts, ["context", "character"], "left"
        ).fillna(0, _CLASSES)
        stat_cols = [
            f"{label}{suffix}"
            for label in _CLASSES
            for suffix in ("", "_total", "_kinds")
        ]
        stats_by_order = sort_array(
            collect_list(struct(F.length("context").alias("order"), *stat_cols))
        )

        def smoothed_probability(label: str) -> Column:
            def interpolate(lower_order_prob: Column, stats: Column) -> Column:
                n_distinct = stats[f"{label}_kinds"]
                total = stats[f"{label}_total"]
                return coalesce(
                    try_divide(
                        stats[label] + n_distinct * lower_order_prob, total + n_distinct
                    ),
                    lower_order_prob,
                )

            return aggregate("ladder", lit(_UNIFORM_PROBABILITY), interpolate)

        units = F.round(
            log(smoothed_probability("accepted") / smoothed_probability("rejected"))
            / _FIXED_POINT_UNIT
        ).cast("long")
        return (
            context_stats.groupBy("gram")
            .agg(stats_by_order.alias("ladder"))
            .select("gram", units.alias("units"))
        )


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    examples: DataFrame | None = None,
    min_probability: float = 0.5,
    max_order: int = 5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``probability`` for each row's ``url``.

    ``rules`` maps prefixes such as "example.org/es/" to "allow" or "block". A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest matching rule applies; ties go to the longer host.

    The models are trained on the distinct URLs that match a rule and on ``examples`` (``url``, ``accepted``). A URL
    with conflicting labels counts as rejected. One fifth is held out for calibration. A URL that matches no rule is
    allowed if its acceptance ``probability`` is at least ``min_probability``. The probability is 0.5 unless both
    classes have training examples. Null URLs have null scores and are blocked, as are URLs without a host. Duplicate
    rows get identical results.
    """
    aliased, original_columns = alias_passthrough_columns(pages, "url")
    parsed = aliased.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    parsed = parsed.withColumn("decision", _match_rule(col("host"), col("path"), rules))
    labelled = parsed.select(
        "url", (col("decision.verdict") == ALLOW).alias("accepted")
    )
    if examples is not None:
        labelled = labelled.unionByName(examples.select("url", "accepted"))

    is_acceptable = (col("host") != "") & (col("probability") >= min_probability)
    return restore_columns(
        parsed.join(_score_urls(labelled, max_order), "url", "left"),
        original_columns,
        host=col("host"),
        path=col("path"),
        rule=col("decision.rule"),
        verdict=coalesce(
            "decision.verdict", when(is_acceptable, ALLOW).otherwise(BLOCK)
        ),
        log_ratio=col("log_ratio"),
        probability=col("probability"),
    )


def _match_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no rule matches."""
    candidates = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        domain, slash, path_prefix = rule.partition("/")
        if not slash or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule maps host/path to {ALLOW!r} or {BLOCK!r}, unlike {rule!r}: {rules[rule]!r}"
            )
        is_match = concat(lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(slash + path_prefix)
        candidates.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(
        *candidates, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _score_urls(labelled: DataFrame, max_order: int) -> DataFrame:
    """Return each distinct ``url`` with its ``log_ratio`` and calibrated ``probability``."""
    deduplicated = (
        labelled.filter("url IS NOT NULL")
        .groupBy("url")
        .agg(F.min("accepted").alias("accepted"))
    )
    is_holdout = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    urls = materialize(
        deduplicated.withColumns(
            {"url_id": monotonically_increasing_id(), "held_back": is_holdout}
        )
    )
    models = UrlModels.fit(
        urls.filter("accepted IS NOT NULL AND NOT held_back"), max_order
    )
    scored = materialize(urls.join(models.log_ratios(urls), "url_id"))
    slope, intercept = _fit_calibration(scored.filter("accepted IS NOT NULL"))
    probability = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
    return scored.select(
        "url", "log_ratio", F.round(probability, 9).alias("probability")
    )


def _fit_calibration(examples: DataFrame) -> tuple[float, float]:
    """Return the slope and intercept that map a log ratio to log odds.

    Assumes that each class's holdout ratios are normally distributed with a shared variance.
    """
    holdout_ratio = when(col("held_back"), col("log_ratio"))
    aggregates = [
        count_if(~col("held_back")),
        count(holdout_ratio),
        avg(holdout_ratio),
        var_pop(holdout_ratio),
    ]
    class_stats = (
        examples.groupBy("accepted")
        .agg(*aggregates)
        .toDF("accepted", "learned", "held", "mean", "variance")
    )
    trained_classes = sorted(class_stats.filter("learned > 0").collect())
    if len(trained_classes) < 2:
        return 0.0, 0.0
    rejected, accepted = trained_classes
    if not (rejected.held and accepted.held):
        return 1.0, 0.0
    pooled_variance = (
        accepted.held * accepted.variance + rejected.held * rejected.variance
    ) / (accepted.held + rejected.held)
    slope = max(accepted.mean - rejected.mean, 0.0) / max(
        pooled_variance, _MIN_VARIANCE
    )
    return (
        slope,
        math.log(accepted.held / rejected.held)
        - slope * (accepted.mean + rejected.mean) / 2,
    )


def _explode_ngrams(urls: DataFrame, passthrough_col: str, order: int) -> DataFrame:
    """Emit one ``gram`` for each ``url`` character and the end marker, including the ``order`` preceding characters."""
    padded = concat(lit(_START * order), "url", lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    partitioned = urls.repartition(get_shuffle_partitions(urls.sparkSession), "url")
    return partitioned.select(passthrough_col, explode(ngrams).alias("gram"))


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Emit one row per ``context`` of an n-gram's last ``character``, for lengths from zero to ``order``."""
    contexts = array(
        *[substring("gram", order + 1 - length, length) for length in range(order + 1)]
    )
    return ngrams.select(
        "*",
        explode(contexts).alias("context"),
        substring("gram", -1, 1).alias("character"),
    )
