"""Per-provider billing profiles used as input to searches and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.peers import markup

FEATURES = ("log_services", "log_codes", "log_markup", "log_allowed")


def collect_code_sets(facts: DataFrame) -> DataFrame:
    """Collect each NPI's distinct ``codes``. Set size is bounded by the code list, not the row count."""
    return facts.groupBy(c.NPI).agg(F.collect_set(c.CODE).alias("codes"))


def with_log_markup(facts: DataFrame) -> DataFrame:
    """Filter to facts with positive submitted and allowed amounts and add ``log_markup``."""
    valid_facts = facts.where((F.col(c.SUBMITTED) > 0) & (F.col(c.ALLOWED) > 0))
    return valid_facts.withColumn("log_markup", F.ln(markup()))


def build_billing_features(facts: DataFrame) -> DataFrame:
    """Compute the log of each NPI's total services, distinct code count, mean markup and mean allowed amount.

    Only facts with a positive submitted amount, allowed amount and service count are included.
    """
    all_positive = (
        (F.col(c.SUBMITTED) > 0) & (F.col(c.ALLOWED) > 0) & (F.col(c.SERVICES) > 0)
    )
    aggregates = (
        F.sum(c.SERVICES),
        F.size(F.collect_set(c.CODE)),
        F.avg(markup()),
        F.avg(c.ALLOWED),
    )
    return (
        facts.where(all_positive)
        .groupBy(c.NPI)
        .agg(
            *(
                F.ln(aggregate).alias(name)
                for name, aggregate in zip(FEATURES, aggregates)
            )
        )
    )
