"""Ranked anomalies with their memo names and one-line summaries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.operators.ranking import GROUP_ROWS, POSITION, with_position
from chargelens.operators.scoring import anomaly_sort_order
from chargelens.reports.context import display_values, render_template
from chargelens.scope import Scope

UNKNOWN_SCOPE_TAG = "STATE-UNK"

_SUMMARY_TEMPLATE = (
    "{rank}/{total} [{tier}] {name} (NPI {npi}, {specialty}), code {code}: {submitted} submitted "
    "on {allowed} allowed is {markup}, against {baseline} over {peers} peer lines"
)


def memo_name(scope: Scope | None, run_time: datetime) -> Column:
    """Like 'FL-GA-2026-03-04-305PM-01': scope, date, twelve-hour time and ``position``."""
    tag = scope.joined("-") if scope else UNKNOWN_SCOPE_TAG
    time_str = f"{run_time.hour % 12 or 12}{run_time.minute:02d}{'AM' if run_time.hour < 12 else 'PM'}"
    rank = F.col(POSITION).cast("string")
    padded_rank = F.lpad(rank, F.greatest(F.length(rank), F.lit(2)), "0")
    return F.concat(F.lit(f"{tag}-{run_time:%Y-%m-%d}-{time_str}-"), padded_rank)


def summary() -> Column:
    """Build a one-line anomaly summary. Requires the ``position`` and ``group_rows`` columns."""
    rank_values = {
        "rank": F.col(POSITION).cast("string"),
        "total": F.col(GROUP_ROWS).cast("string"),
    }
    return render_template(_SUMMARY_TEMPLATE, display_values() | rank_values)


def build_worklist(
    anomalies_df: DataFrame, scope: Scope | None, run_time: datetime
) -> DataFrame:
    """Rank all anomalies by descending markup and add their memo names and summaries."""
    return with_position(anomalies_df, anomaly_sort_order()).select(
        c.FACT_ID,
        F.col(POSITION).alias("anomaly_rank"),
        F.col(GROUP_ROWS).alias("anomaly_total"),
        c.SHOWN_MARKUP,
        memo_name(scope, run_time).alias("memo_name"),
        summary().alias("summary"),
    )
