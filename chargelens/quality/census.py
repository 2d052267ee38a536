"""Peer group statistics that supply benchmarks and most health metrics from a single fact-provider join."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.numbers import percent, total
from chargelens.operators import peers
from chargelens.operators.star import with_procedures, with_providers
from chargelens.storage.scratch import materialize, materialize_if_large

_COUNT_COLUMNS = ("facts", "orphans", "variance_peers")


class PeerGroupStats(NamedTuple):
    """The peer key and ``markup`` of each fact (``lines``) and aggregates per peer key (``groups``)."""

    lines: DataFrame
    groups: DataFrame

    def eligible(self) -> DataFrame:
        """Return the lines eligible for markup scoring."""
        return self.lines.select(*c.PEER_KEY, c.MARKUP).dropna(
            subset=[c.SPECIALTY, c.MARKUP]
        )

    def benchmarks(self) -> DataFrame:
        """Return peer benchmarks, equivalent to `chargelens.operators.peers.benchmarks_from_star`."""
        return self.groups.where(
            F.isnotnull(c.SPECIALTY) & (F.col(c.PEER_COUNT) > 0)
        ).drop(*_COUNT_COLUMNS)

    def orphans(self) -> DataFrame:
        """Return one row with the count and percentage of facts that have no matching provider."""
        orphan_count = total("orphans")
        return self.groups.agg(
            orphan_count.alias("rows"),
            percent(orphan_count, total("facts")).alias("percent"),
        )

    def variance_rows(self, procedures: DataFrame) -> int:
        """Return the number of rows `chargelens.operators.scoring.compute_peer_variance` would produce."""
        eligible_groups = self.groups.where(
            F.isnotnull(c.SPECIALTY) & (F.col("variance_peers") > 0)
        )
        return (
            with_procedures(eligible_groups, procedures).agg(total("facts")).first()[0]
        )


def compute_peer_group_stats(facts: DataFrame, providers: DataFrame) -> PeerGroupStats:
    specialties = providers.select(
        c.NPI, c.SPECIALTY, F.lit(True).alias("has_provider")
    )
    amounts = {name: F.col(name) for name in (c.SUBMITTED, c.ALLOWED, c.PAYMENT)} | {
        c.MARKUP: peers.markup()
    }
    lines = materialize_if_large(
        with_providers(facts, specialties, "left").select(
            *c.PEER_KEY,
            "has_provider",
            peers.is_variance_peer().alias("is_variance_peer"),
            *(
                F.when(peers.is_priced(), amount).alias(name)
                for name, amount in amounts.items()
            ),
        )
    )
    counts = (
        F.count("*"),
        F.count_if(F.isnull("has_provider")),
        F.count_if("is_variance_peer"),
    )
    count_aggs = (count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS))
    return PeerGroupStats(
        lines,
        materialize(
            lines.groupBy(*c.PEER_KEY).agg(*peers.benchmark_aggregates(), *count_aggs)
        ),
    )
