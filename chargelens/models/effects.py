"""Estimate each provider's markup, controlling for its procedure mix.

Log markup is fitted as a mean plus a provider effect plus a procedure effect, using ridge regression.
Given the procedure effects, each provider effect has a closed-form solution. Substituting it leaves a
linear system in the procedure effects alone, which is solved by the conjugate gradient method. The solver
is matrix-free: each matrix-vector product is one pass over the (provider, code) aggregates. Vectors are
stored as DataFrames, and only their dot products are collected to the driver.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.functions.numbers import total
from chargelens.operators.joins import lookup_join
from chargelens.operators.profiles import with_log_markup
from chargelens.storage.scratch import materialize, materialize_with_metrics

_SOLVER_COLUMNS = (
    "code_lines",
    "diagonal",
    "row_sum",
    "effect",
    "residual",
    "direction",
)


def fit_markup_effects(
    facts: DataFrame, penalty: float = 5.0, tolerance: float = 5e-4
) -> DataFrame:
    """Fit one ``markup_factor`` per provider and per procedure.

    Each effect is guaranteed to be within ``tolerance`` of the exact solution.
    """
    # Persist sorted by provider so the passes below only shuffle per-code aggregates.
    provider_code_totals = (
        with_log_markup(facts)
        .groupBy(c.NPI, c.CODE)
        .agg(F.count("*").alias("lines"), F.sum("log_markup").alias("observed"))
        .withColumn(
            "weight", 1 / (F.sum("lines").over(Window.partitionBy(c.NPI)) + penalty)
        )
        .persist()
    )
    try:
        global_mean = (
            provider_code_totals.agg(F.sum("observed") / F.sum("lines")).first()[0]
            or 0.0
        )
        centered_markup = F.col("observed") - F.col("lines") * global_mean
        procedure_effects = _solve_procedure_effects(
            provider_code_totals, centered_markup, penalty, tolerance
        )

        residual = centered_markup - F.col("lines") * F.col("effect")
        provider_effects = (
            lookup_join(provider_code_totals, procedure_effects, [c.CODE])
            .groupBy(c.NPI)
            .agg(
                F.sum("lines").alias("lines"),
                F.sum(residual * F.col("weight")).alias("effect"),
            )
        )
        return materialize(
            _to_markup_factors(
                provider_effects, "provider", c.NPI, "lines"
            ).unionByName(
                _to_markup_factors(procedure_effects, "procedure", c.CODE, "code_lines")
            )
        )
    finally:
        provider_code_totals.unpersist()


def _solve_procedure_effects(
    provider_code_totals: DataFrame,
    centered_markup: Column,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    lines, weight = F.col("lines"), F.col("weight")
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("diagonal")
    state = materialize(
        provider_code_totals.withColumn(
            "part", _residual_after_provider_effect(centered_markup)
        )
        .groupBy(c.CODE)
        .agg(
            F.sum(lines).alias("code_lines"),
            (penalty + F.sum(lines * (1 - lines * weight))).alias("diagonal"),
            (penalty + F.sum(lines * weight * penalty)).alias("row_sum"),
            F.sum("part").alias("residual"),
        )
        .withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    )
    while True:
        state_with_product = (
            lookup_join(provider_code_totals, state, [c.CODE])
            .withColumn("part", _residual_after_provider_effect(lines * direction))
            .groupBy(c.CODE, *_SOLVER_COLUMNS)
            .agg((direction * penalty + F.sum("part")).alias("product"))
        )
        state, metrics = materialize_with_metrics(
            state_with_product,
            # The inverse matrix has no negative entries, so this bounds the error of every effect.
            error=F.max(F.abs(residual) / F.col("row_sum")),
            curvature=total(direction * product),
            rr=total(residual * residual / diagonal),
            rp=total(residual * product / diagonal),
            pp=total(product * product / diagonal),
        )
        if not (metrics["error"] or 0) > tolerance:
            return state
        step_size = metrics["rr"] / metrics["curvature"]
        momentum = (
            1
            + step_size
            * (step_size * metrics["pp"] - 2 * metrics["rp"])
            / metrics["rr"]
        )
        next_residual = residual - product * step_size
        state = state.withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": next_residual,
                "direction": next_residual / diagonal + direction * momentum,
            }
        )


def _residual_after_provider_effect(amount: Column) -> Column:
    """Return the residual of a (provider, code) ``amount`` after subtracting the fitted provider effect."""
    provider_effect = F.sum(amount).over(Window.partitionBy(c.NPI)) * F.col("weight")
    return amount - F.col("lines") * provider_effect


def _to_markup_factors(
    effects: DataFrame, kind: str, key_col: str, lines_col: str
) -> DataFrame:
    return effects.select(
        F.lit(kind).alias("effect_kind"),
        F.col(key_col).alias("effect_key"),
        F.col(lines_col).alias("lines"),
        F.exp("effect").alias("markup_factor"),
    )
