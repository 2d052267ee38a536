"""Relationships among providers and procedures: shared addresses, billing similarity and co-billing."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.cleaning import clean_text
from chargelens.operators.graphs import connected_components
from chargelens.operators.joins import lookup_join, lookup_join_aggregate
from chargelens.operators.profiles import collect_code_sets
from chargelens.operators.similarity import find_similar_sets
from chargelens.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)

_MATRIX_CELLS = 1 << 24
_PAIR_COLUMNS = (
    "code_a string, code_b string, providers_a long, providers_b long, together long"
)


def find_address_networks(lines: DataFrame) -> DataFrame:
    """Group providers into networks connected by shared addresses, directly or transitively.

    ``lines`` must be cleaned and include the street column. A network's ID is its minimum NPI.
    """
    addresses = materialize_if_large(
        lines.select(c.NPI, F.upper(clean_text(c.STREET)).alias("street"), c.ZIP)
        .dropna()
        .distinct()
    )
    # Represent each address by its minimum NPI (the anchor). Connecting each provider's anchors
    # produces a much smaller graph than connecting all providers at an address.
    anchors = addresses.groupBy("street", c.ZIP).agg(F.min(c.NPI).alias("anchor"))
    npi_anchors = materialize(
        lookup_join_aggregate(addresses, anchors, ["street", c.ZIP]).select(
            c.NPI, "anchor"
        )
    )
    providers = materialize_if_large(
        npi_anchors.groupBy(c.NPI).agg(
            F.min("anchor").alias("node"), F.count("*").alias("addresses")
        )
    )
    edges = lookup_join(npi_anchors, providers.where(F.col("addresses") > 1), [c.NPI])
    components = connected_components(
        edges.select("node", F.col("anchor").alias("target"))
    )

    members = materialize_if_large(
        lookup_join(providers, components, ["node"], "left").select(
            c.NPI, "addresses", F.coalesce("component", "node").alias("component")
        )
    )
    networks = members.groupBy("component").agg(
        F.min(c.NPI).alias("network_id"), F.count("*").alias("network_size")
    )
    return lookup_join_aggregate(members, networks, ["component"]).drop("component")


def find_similar_providers(
    facts: DataFrame, min_codes: int = 15, threshold: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all provider pairs whose code sets meet the Jaccard similarity ``threshold``.

    Providers with fewer than ``min_codes`` distinct codes are excluded.
    """
    code_sets = collect_code_sets(facts).where(F.size("codes") >= min_codes)
    pairs = find_similar_sets(code_sets.toDF("id", "items"), threshold)
    return pairs.toDF("npi_a", "npi_b", "shared_codes", "similarity")


def find_frequent_code_pairs(
    facts: DataFrame, min_providers: int = 5, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find code pairs co-billed by at least ``min_providers`` providers and ``min_share`` of all providers.

    Each code in a frequent pair must meet the minimum support on its own (Apriori pruning). This
    bounds the candidate codes by the mean codes per provider divided by ``min_share``, regardless
    of provider count. Tasks count pairs by matrix multiplication to avoid exploding each provider's
    pairs into rows.
    """
    code_sets, metrics = materialize_with_metrics(
        collect_code_sets(facts).select("codes"), all=F.count("*")
    )
    min_support = max(min_providers, math.ceil(metrics["all"] * min_share))
    code_counts = (
        code_sets.select(F.explode("codes").alias("code")).groupBy("code").count()
    )
    frequent_codes = (
        code_counts.where(F.col("count") >= min_support)
        .toArrow()
        .sort_by("code")
        .combine_chunks()
    )

    pair_support = F.col("providers_both")
    confidence = pair_support / F.col("providers_a")
    return (
        code_sets.mapInArrow(
            partial(_count_pairs, common=frequent_codes), _PAIR_COLUMNS
        )
        .groupBy("code_a", "code_b", "providers_a", "providers_b")
        .agg(F.sum("together").alias("providers_both"))
        .where(pair_support >= min_support)
        .select(
            "code_a",
            "code_b",
            "providers_both",
            "providers_a",
            "providers_b",
            confidence.alias("confidence_a_to_b"),
            (confidence * metrics["all"] / F.col("providers_b")).alias("lift"),
        )
    )


def _count_pairs(
    batches: Iterable[pa.RecordBatch], common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield partial co-occurrence counts for ``common`` codes, capping each matrix at `_MATRIX_CELLS`."""
    chunk_size = max(1, _MATRIX_CELLS // max(1, len(common)))
    chunks = (
        batch["codes"][i : i + chunk_size]
        for batch in batches
        for i in range(0, len(batch), chunk_size)
    )
    for code_sets in chunks:
        code_indices = pc.index_in(code_sets.flatten(), common["code"])
        provider_indices = pc.list_parent_indices(code_sets).filter(
            code_indices.is_valid()
        )
        incidence = np.zeros((len(code_sets), len(common)), np.float32)
        incidence[provider_indices.to_numpy(), code_indices.drop_null().to_numpy()] = 1
        for start in range(0, len(common), chunk_size):
            cooccurrence = np.triu(
                incidence[:, start : start + chunk_size].T @ incidence, start + 1
            )
            rows, columns = cooccurrence.nonzero()
            codes_a = common.take(rows + start)
            codes_b = common.take(columns)
            counts = {
                "code_a": codes_a["code"],
                "code_b": codes_b["code"],
                "providers_a": codes_a["count"],
                "providers_b": codes_b["count"],
                "together": cooccurrence[rows, columns].astype(np.int64),
            }
            yield from pa.table(counts).to_batches()
