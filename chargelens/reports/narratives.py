"""Generate an explanatory narrative for each anomaly and record its provenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import make_struct
from chargelens.functions.formatting import NOT_AVAILABLE
from chargelens.operators.joins import lookup_join_aggregate
from chargelens.reports.context import context_columns, display_values, render_template
from chargelens.reports.drafts import CallLimits, NarrativeModel, with_drafts

PROVENANCE_COLUMNS = (
    "narrative_source",
    "ai_requested",
    "ai_attempted",
    "ai_success",
    "model",
)

_NARRATIVE_TEMPLATE = (
    "For procedure {code}, NPI {npi} charged {markup} the allowed amount, whereas the {peers} "
    "comparable lines in the specialty {specialty} average {baseline}. The markup rule awards "
    "{points} points for this, which is risk tier {tier}. Next step: obtain the billing records "
    "for this code and establish why the charge departs from its peers."
)


def with_template_narrative(anomalies: DataFrame) -> DataFrame:
    """Add a templated ``narrative``, its provenance columns and a ``narrative_note`` describing the method."""
    return anomalies.withColumns(
        {
            "narrative": render_template(_NARRATIVE_TEMPLATE, display_values()),
            "narrative_source": F.lit("benchmark"),
            "ai_requested": F.lit(False),
            "ai_attempted": F.lit(False),
            "ai_success": F.lit(False),
            "model": F.lit(NOT_AVAILABLE),
            "narrative_note": F.lit("Filled in from the benchmark figures."),
        }
    )


def with_model_narrative(
    anomalies: DataFrame,
    model: NarrativeModel | None,
    limits: CallLimits = CallLimits(),
    drafts_folder: str | None = None,
) -> DataFrame:
    """Like `with_template_narrative`, but try ``model`` first; see `with_drafts` for details.

    Falls back to the template for each failed draft, or for all rows if no model is configured.
    """
    if model is None:
        overrides = {
            "ai_requested": F.lit(True),
            "narrative_note": F.lit("No model is configured."),
        }
        return with_template_narrative(anomalies).withColumns(overrides)
    drafted = with_drafts(
        anomalies, F.to_json(F.struct(*context_columns())), model, limits, drafts_folder
    )
    return _with_draft_or_template(drafted, model.name, attempted=F.lit(True))


def with_recorded_narrative(
    anomalies: DataFrame, replies: DataFrame, model_name: str
) -> DataFrame:
    """Like `with_model_narrative`, but replay recorded ``replies`` without making external calls.

    Uses the model's latest reply for each provider and code. A reply with an error is a failure, even
    if it includes partial text. Anomalies with no recorded reply are marked as not attempted.
    """
    text = F.nullif(F.btrim("reply_text", F.lit(" \t\r\n")), F.lit(""))
    draft = make_struct(
        text=F.when(F.isnull("error_message"), text), failure=F.col("error_message")
    )
    latest_replies = (
        replies.where(F.col("model") == model_name)
        .groupBy(c.NPI, c.CODE)
        .agg(F.max_by(draft, "reply_id").alias("draft"))
    )
    drafted = lookup_join_aggregate(anomalies, latest_replies, [c.NPI, c.CODE], "left")
    return _with_draft_or_template(drafted, model_name, attempted=F.isnotnull("draft"))


def _with_draft_or_template(
    drafted: DataFrame, model_name: str, attempted: Column
) -> DataFrame:
    succeeded = F.isnotnull("draft.text")
    failure_reason = F.coalesce("draft.failure", F.lit("its reply was empty"))
    note = (
        F.when(succeeded, "Drafted by a model; check before use.")
        .when(attempted, F.concat(F.lit("The model gave no draft: "), failure_reason))
        .otherwise("The model was not asked.")
    )
    overrides = {
        "narrative": F.coalesce("draft.text", "narrative"),
        "narrative_source": F.when(succeeded, "ai").otherwise("benchmark"),
        "ai_requested": F.lit(True),
        "ai_attempted": attempted,
        "ai_success": succeeded,
        "model": F.when(attempted, model_name).otherwise(NOT_AVAILABLE),
        "narrative_note": note,
    }
    return with_template_narrative(drafted).withColumns(overrides).drop("draft")
