"""Calibration of rule cutoffs with a statistical guarantee on the false rejection rate.

Implements Learn then Test with split fixed sequence testing (Angelopoulos et al., 2021). The design
split proposes how far to tighten each rule in each stratum. On the holdout, all rules are then
tightened together, each up to its proposal, with an exact binomial test at every step until one
fails. A fixed sequence needs no multiple testing correction; the error budget is split across
strata by weighted Bonferroni. Strata with too few labels for their own test are pooled into one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    size,
    when,
    zip_with,
)

from turnout.llm.workspace import materialize
from turnout.operators.skew import skew_safe_join

STEPS = 16

_CUTOFFS_SCHEMA = "test string, cutoffs map<string,double>, good_rows long, false_rejection_bound double"


@dataclass(frozen=True)
class Rule:
    """Rejects a row if the SQL expression ``measure`` lies on the ``lenient`` side of a cutoff.

    Candidate cutoffs are geometrically spaced from ``lenient`` to ``strict``; both must be positive.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> list[float]:
        """The candidate cutoff at each step, from lenient to strict."""
        return np.geomspace(self.lenient, self.strict, STEPS).tolist()

    def rejects(self, cutoff: Column) -> Column:
        """Return whether the row violates ``cutoff``; false if the cutoff or measure is null."""
        value = expr(self.measure)
        return (
            value > cutoff if self.lenient > self.strict else value < cutoff
        ).eqNullSafe(True)


@dataclass(frozen=True)
class ErrorShares:
    """Which strata are tested and at what significance level, based only on their sizes.

    Strata with at least ``least_rows`` good rows are tested individually; smaller ones share a test
    if ``pooled``. Each test gets the level it needs to pass with zero rejections, plus ``spare``,
    an equal share of the remaining error budget.
    """

    rate: float
    least_rows: int
    pooled: bool
    spare: float

    @classmethod
    def of(
        cls, strata_by_size: dict[int, int], rate: float, alpha: float, pool: bool
    ) -> "ErrorShares":
        """Allocate the error budget ``alpha``, largest strata first.

        ``strata_by_size`` maps a good-row count to the number of strata of that size.
        """
        min_rows, n_tests = max(strata_by_size, default=0) + 1, 0
        for n_rows, n_strata in sorted(strata_by_size.items(), reverse=True):
            required_alpha = n_strata * (1 - rate) ** n_rows
            if required_alpha > alpha:
                break
            min_rows, n_tests, alpha = (
                n_rows,
                n_tests + n_strata,
                alpha - required_alpha,
            )
        pool_size = sum(
            n_rows * n_strata
            for n_rows, n_strata in strata_by_size.items()
            if n_rows < min_rows
        )
        pooled = pool and (1 - rate) ** pool_size <= alpha
        if pooled:
            n_tests = n_tests + 1
            alpha = alpha - (1 - rate) ** pool_size
        return cls(rate, min_rows, pooled, alpha / max(n_tests, 1))

    def error(self, n_rows: int) -> float:
        """Return the significance level for a test on ``n_rows`` good rows."""
        return (1 - self.rate) ** n_rows + self.spare


def certify_cutoffs(
    design: DataFrame,
    holdout: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
    pool: bool = True,
) -> DataFrame:
    """Calibrate rule cutoffs for each ``stratum``.

    Each output row has ``pooled``, ``cutoffs`` by rule, ``good_rows`` and ``false_rejection_bound``.

    ``design`` and ``holdout`` need ``stratum``, the label ``good`` and the columns the rules use.
    With probability ``confidence``, the combined rules reject at most ``max_false_rejection`` of the
    good rows in every stratum simultaneously. For ``pooled`` strata, the guarantee and statistics
    apply to the pool as a whole, not to each stratum. Untestable strata are omitted: those with no
    good holdout rows, and small ones if ``pool`` is off or the pool itself is too small.
    """
    good_holdout = holdout.where("good")
    stratum_sizes = materialize(
        good_holdout.groupBy("stratum").agg(count("*").alias("rows")), "strata"
    )
    # Safe to collect: n labels produce fewer than sqrt(2n) distinct sizes.
    strata_by_size = dict(stratum_sizes.groupBy("rows").count().collect())
    error_budget = ErrorShares.of(
        strata_by_size, max_false_rejection, 1 - confidence, pool
    )
    is_small = col("rows") < error_budget.least_rows
    test_key = when(is_small, "pool").otherwise(concat(lit("own "), "stratum"))
    stratum_tests = stratum_sizes.where(~is_small | error_budget.pooled).select(
        "stratum", is_small.alias("pooled"), test_key.alias("test")
    )

    design_steps, holdout_steps = (
        skew_safe_join(_compute_rejection_steps(df, rules), stratum_tests, ["stratum"])
        for df in (design, good_holdout)
    )
    reachable_steps = zip_with(
        "steps", "stops", lambda step, stop: when(step <= stop, step)
    )
    first_rejection_step = coalesce(array_min(reachable_steps), lit(STEPS)).alias(
        "step"
    )
    holdout_with_stops = skew_safe_join(
        holdout_steps, _propose_cutoffs(design_steps, len(rules)), ["test"]
    )
    counts = holdout_with_stops.groupBy("test", "stops", first_rejection_step).count()

    def certify_group(pdf: pd.DataFrame) -> pd.DataFrame:
        *rejection_counts, total = map(
            int, np.bincount(pdf["step"], pdf["count"], STEPS + 1).cumsum()
        )
        alpha = error_budget.error(total)
        last_step = (
            sum(
                binomial_cdf(k, total, max_false_rejection) <= alpha
                for k in rejection_counts
            )
            - 1
        )
        steps = np.minimum(pdf["stops"][0], last_step)
        cutoffs = {
            rule.name: rule.ladder[step]
            for rule, step in zip(rules, steps)
            if step >= 0
        }
        bound = (
            clopper_pearson_upper_bound(rejection_counts[last_step], total, alpha)
            if cutoffs
            else 0.0
        )
        return pd.DataFrame([(pdf["test"][0], cutoffs, total, bound)])

    certified = materialize(
        counts.groupBy("test").applyInPandas(certify_group, _CUTOFFS_SCHEMA),
        "certified",
    )
    return materialize(
        skew_safe_join(stratum_tests, certified, ["test"]).drop("test"), "cutoffs"
    )


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the probability of at most ``k`` successes in ``n`` trials, by direct summation."""
    # Terms further than this from the mean are negligible at double precision.
    max_deviation = 40 * math.sqrt(n * p * (1 - p)) + 200
    if k >= min(n, n * p + max_deviation):
        return 1.0
    log_pmf = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    log_pmf += k * math.log(p) + (n - k) * math.log1p(-p)
    successes = np.arange(k, max(k - 2 * max_deviation, 0), -1)
    lower_log_pmfs = log_pmf + np.cumsum(
        np.log(successes / (n - successes + 1) * (1 - p) / p)
    )
    return min(math.exp(log_pmf) + float(np.exp(lower_log_pmfs).sum()), 1.0)


def clopper_pearson_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the rate at which at most ``k`` successes in ``n`` trials has probability ``alpha``."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if binomial_cdf(k, n, mid) > alpha else (low, mid)
    return high


def _compute_rejection_steps(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Replace each row's metrics with ``steps``, the first step at which each rule rejects it."""

    def find_first_rejection_step(rule: Rule) -> Column:
        cutoff_grid = array(*map(lit, rule.ladder))
        return size(F.filter(cutoff_grid, lambda cutoff: ~rule.rejects(cutoff)))

    return df.select(
        "stratum", "good", array(*map(find_first_rejection_step, rules)).alias("steps")
    )


def _propose_cutoffs(design: DataFrame, n_rules: int) -> DataFrame:
    """Return ``stops`` per ``test``: for each rule, the step maximizing bad minus good rows rejected.

    Ties resolve to the middle step, leaving a margin on both sides. A rule with no gain is disabled
    with a stop of -1, so a rule that does not suit a stratum cannot block the others from tightening.
    """

    def propose_stops(pdf: pd.DataFrame) -> pd.DataFrame:
        gains = np.zeros((n_rules, STEPS + 1), np.int64)
        gains[pdf["rule"], pdf["step"]] = pdf["gain"]
        stops = []
        for cumulative_gains in gains[:, :STEPS].cumsum(axis=1):
            best_steps = np.flatnonzero(cumulative_gains == cumulative_gains.max())
            stops.append(
                best_steps[len(best_steps) // 2] if cumulative_gains.max() > 0 else -1
            )
        return pd.DataFrame([(pdf["test"][0], stops)])

    rule_steps = design.select("*", posexplode("steps").alias("rule", "step"))
    gain = F.sum(when(col("good"), -1).otherwise(1)).alias("gain")
    gains_by_test = rule_steps.groupBy("test", "rule", "step").agg(gain).groupBy("test")
    return materialize(
        gains_by_test.applyInPandas(propose_stops, "test string, stops array<int>"),
        "proposals",
    )
