"""Thresholds for the three outlier rules. Each rule is scored independently; points are never summed."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MarkupRule:
    """Flag lines whose markup exceeds ``factor`` times the baseline, given at least ``min_peers`` peers."""

    min_peers: int = 10
    factor: float = 1.2
    points: int = 35

    def limit(self, baseline: Column) -> Column:
        """Return the highest markup that is not flagged."""
        return baseline * self.factor

    def fires(self, markup: Column, baseline: Column, peer_count: Column) -> Column:
        """Return whether the line is flagged. May be null if the baseline or peer count is null."""
        return (peer_count >= self.min_peers) & (markup > self.limit(baseline))


@dataclass(frozen=True)
class UpcodingRule:
    """Flag providers with at least ``min_volume`` office visits and over ``share`` at the top level."""

    min_volume: float = 50
    share: float = 0.5
    points: int = 30
    # Office-visit codes, ordered from lowest to highest level.
    visit_codes: tuple[str, ...] = ("99211", "99212", "99213", "99214", "99215")

    def fires(self, top_visits: Column, total_visits: Column) -> Column:
        return (total_visits >= self.min_volume) & (
            F.try_divide(top_visits, total_visits) > self.share
        )


@dataclass(frozen=True)
class VarianceRule:
    """Score lines whose allowed amount exceeds a positive peer mean, given at least ``min_peers`` peers."""

    min_peers: int = 20
    # Each tier is (minimum deviation as a fraction of the mean, points).
    tiers: tuple[tuple[float, int], ...] = ((0.40, 40), (0.25, 20))

    def score(self, allowed: Column, mean: Column, peer_count: Column) -> Column:
        """Return the points for the highest matching tier, or 0 if none applies."""
        deviation = F.try_divide(allowed - mean, mean)
        score = F.when((peer_count < self.min_peers) | (mean <= 0), 0)
        for threshold, points in sorted(self.tiers, reverse=True):
            score = score.when(deviation >= threshold, points)
        return score.otherwise(0)


MARKUP_RULE = MarkupRule()
UPCODING_RULE = UpcodingRule()
VARIANCE_RULE = VarianceRule()

# A flagged markup above this multiple of its baseline is escalated immediately.
ESCALATION_FACTOR = 1.4
