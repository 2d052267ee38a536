"""Compare data releases and the methods used to derive benchmarks from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import explode_structs, make_struct, union_all
from chargelens.functions.cleaning import clean_text
from chargelens.functions.numbers import ratio_if_positive, total_if
from chargelens.operators import peers
from chargelens.operators.dimensions import build_providers
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.operators.scoring import score_markups
from chargelens.storage.scratch import materialize_if_large


def compare_releases(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report additions, removals and changes in volume and charges by provider and code."""
    releases = {"before": before, "after": after}
    lines = _union_releases(releases, [c.NPI, c.CODE, c.SERVICES, c.SUBMITTED])
    in_release = {tag: F.col("release") == tag for tag in releases}
    metrics = {
        **{f"lines_{tag}": F.count_if(in_release[tag]) for tag in releases},
        **{
            f"services_{tag}": total_if(in_release[tag], F.col(c.SERVICES))
            for tag in releases
        },
        **{
            f"submitted_{tag}": F.avg(F.when(in_release[tag], F.col(c.SUBMITTED)))
            for tag in releases
        },
    }
    presence = (
        F.when(F.col("lines_before") == 0, "added")
        .when(F.col("lines_after") == 0, "removed")
        .otherwise("both")
    )
    charge_factor = ratio_if_positive(
        F.col("submitted_after"), F.col("submitted_before")
    )
    return (
        lines.groupBy(c.NPI, c.CODE)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(
            c.NPI,
            c.CODE,
            presence.alias("presence"),
            *metrics,
            charge_factor.alias("charge_factor"),
        )
    )


def provider_history(releases: Sequence[DataFrame]) -> DataFrame:
    """Build an SCD Type 2 provider history from ``releases``, which are numbered from 1.

    A new version starts when any attribute differs from the provider's previous record. Absence
    from a release neither opens nor closes a version. Leading and trailing whitespace is ignored.
    """
    columns = [c.NPI, *c.PROVIDER_ATTRIBUTES]
    lines = _union_releases(dict(enumerate(releases, start=1)), columns)
    cleaned = lines.withColumns({name: clean_text(name) for name in columns})
    providers_by_release = build_providers(
        cleaned.where(F.isnotnull(c.NPI)), within=["release"]
    )
    npi_window = Window.partitionBy(c.NPI).orderBy("release")
    attributes = F.struct(*c.PROVIDER_ATTRIBUTES)
    next_version = F.lead("release").over(npi_window)
    return (
        providers_by_release.withColumn(
            "unchanged", attributes.eqNullSafe(F.lag(attributes).over(npi_window))
        )
        .where(~F.col("unchanged"))
        .select(
            c.NPI,
            F.col("release").alias("from_release"),
            *c.PROVIDER_ATTRIBUTES,
            next_version.alias("to_release"),
            next_version.isNull().alias("is_current"),
        )
    )


def find_repeat_outliers(
    releases: Mapping[str, DataFrame], min_releases: int = 2
) -> DataFrame:
    """Find providers flagged for markup on the same code in at least ``min_releases`` releases.

    Each release must include the specialty column and is scored against its own peer groups.
    """
    lines = _union_releases(releases, [c.NPI, *c.PEER_KEY, c.SUBMITTED, c.ALLOWED])
    eligible = materialize_if_large(
        peers.eligible_lines(lines).drop(c.SUBMITTED, c.ALLOWED)
    )
    release_flags = {
        f"in_{name}": F.bool_or(F.col("release") == name) for name in releases
    }
    return (
        score_markups(eligible, within=["release"])
        .where(c.FLAGGED)
        .groupBy(c.NPI, c.CODE)
        .agg(
            *(flag.alias(name) for name, flag in release_flags.items()),
            sum(flag.cast("int") for flag in release_flags.values()).alias(
                "releases_flagged"
            ),
            F.max(c.MARKUP).alias("max_markup"),
        )
        .where(F.col("releases_flagged") >= min_releases)
    )


def measure_benchmark_staleness(
    eligible: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """Compare the stored baseline with the current mean markup for every peer group in either input."""
    stored = benchmarks.select(
        *c.PEER_KEY,
        F.lit(True).alias("is_stored"),
        F.col(c.BASELINE).alias("stored_ratio"),
        F.col(c.PEER_COUNT).alias("stored_count"),
    )
    fresh = eligible.groupBy(*c.PEER_KEY).agg(
        F.avg(c.MARKUP).alias("fresh_ratio"), F.count("*").alias("lines")
    )
    presence = (
        F.when(F.isnull("is_stored"), "fresh_only")
        .when(F.isnull("lines"), "stored_only")
        .otherwise("both")
    )
    return stored.join(fresh, list(c.PEER_KEY), "full").select(
        *c.PEER_KEY,
        presence.alias("presence"),
        "stored_ratio",
        "stored_count",
        "fresh_ratio",
        F.coalesce("lines", F.lit(0)).alias("fresh_count"),
        F.try_divide("fresh_ratio", "stored_ratio").alias("drift_factor"),
    )


def compare_benchmark_definitions(lines: DataFrame) -> DataFrame:
    """Find peer groups whose membership differs between line-level and provider-level specialty.

    A load computes benchmarks from each line's specialty; a refresh uses the provider dimension.
    """
    providers = build_providers(lines).select(c.NPI, F.col(c.SPECIALTY).alias("star"))
    priced_lines = peers.filter_priced_lines(lines).select(
        c.NPI, F.col(c.SPECIALTY).alias("line"), c.CODE, c.MARKUP
    )
    markup_totals = (
        lookup_join_aggregate(priced_lines, providers, [c.NPI])
        .groupBy("line", "star", c.CODE)
        .agg(F.count("*").alias("lines"), F.sum(c.MARKUP).alias("markups"))
        .withColumn("moved", ~F.col("line").eqNullSafe(F.col("star")))
    )
    groupings = ("line", "star")

    def build_aggregates(grouping: str) -> list[Column]:
        in_grouping = F.col("basis") == grouping
        count = total_if(in_grouping, F.col("lines"))
        mean = F.try_divide(total_if(in_grouping, F.col("markups")), count)
        return [count.alias(f"{grouping}_count"), mean.alias(f"{grouping}_markup")]

    return (
        markup_totals.select(
            "*",
            explode_structs(
                make_struct(basis=name, specialty=F.col(name)) for name in groupings
            ),
        )
        .where(F.isnotnull("specialty"))
        .groupBy(F.col("specialty").alias(c.SPECIALTY), c.CODE)
        .agg(
            *build_aggregates("line"),
            *build_aggregates("star"),
            total_if(F.col("moved"), F.col("lines")).alias("moved_lines"),
        )
        .where(F.col("moved_lines") > 0)
    )


def _union_releases(
    releases: Mapping[str | int, DataFrame], columns: Sequence[str]
) -> DataFrame:
    return union_all(
        lines.select(F.lit(tag).alias("release"), *columns)
        for tag, lines in releases.items()
    )
