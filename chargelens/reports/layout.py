"""Audit memo content as renderer-independent column expressions that produce Latin-1 text."""

from datetime import datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import explode_structs, make_struct
from chargelens.functions.formatting import to_latin1, shown
from chargelens.reports.context import display_values
from chargelens.rules import ESCALATION_FACTOR, MARKUP_RULE
from chargelens.session import built_once

TITLE = "Billing audit memo"

_SECTION_HEADINGS = {
    "provider": "Who billed what",
    "metrics": "Charges against peers",
    "risk": "Risk",
    "narrative": "Narrative",
    "actions": "What to do",
}
_RECOMMENDED_ACTIONS = {
    "1. Records": "Ask the provider for the records behind the charges for this code.",
    "2. Prices": "Set the charges against the fee schedule and the coverage rules in force.",
    "3. Escalation": (
        f"Pass the case on at once if the markup is over {ESCALATION_FACTOR - 1:.0%} "
        "above the baseline."
    ),
    "4. Follow-up": "Put the provider on the list for the next record audit.",
}


class MemoEntry(NamedTuple):
    section: str
    label: str
    value: Column


def memo_fields(anomalies: DataFrame) -> DataFrame:
    """Return the ten identity, metric and risk fields of each anomaly's memo, one per row."""
    fields = (
        make_struct(field_no=number, section=section, label=label, field_value=value)
        for number, (section, label, value) in enumerate(
            _key_entries(display_values()), start=1
        )
    )
    return anomalies.select(c.FACT_ID, explode_structs(fields))


@built_once
def memo_sections() -> Column:
    """Build the array of memo sections, each a heading with (label, value) rows. Requires narrative columns."""
    sections = []
    for section, entries in groupby(_all_entries(), key=lambda entry: entry.section):
        rows = F.array(
            *(make_struct(label=entry.label, value=entry.value) for entry in entries)
        )
        sections.append(make_struct(heading=_SECTION_HEADINGS[section], rows=rows))
    return F.array(*sections)


def format_date_line(run_time: datetime) -> str:
    return f"Date: {run_time:%B %d, %Y}"


def memo_text(name: Column, sections: Column, run_time: datetime) -> Column:
    """Render the output of `memo_sections` as plain text."""

    def format_section(section: Column) -> Column:
        rows = F.transform(
            section["rows"], lambda row: F.concat_ws(": ", row["label"], row["value"])
        )
        return F.concat_ws("\n  ", section["heading"], rows)

    header = F.concat(
        F.lit(f"{TITLE} "), name, F.lit(f"\n{format_date_line(run_time)}")
    )
    return F.concat(
        F.concat_ws("\n\n", header, F.transform(sections, format_section)), F.lit("\n")
    )


def _key_entries(values: dict[str, Column]) -> list[MemoEntry]:
    peer_lines = F.concat(F.format_number(c.GROUP_SIZE, 0), F.lit(" service lines"))
    points = F.concat(values["points"], F.lit(f" / {MARKUP_RULE.points}"))
    return [
        MemoEntry("provider", "NPI", to_latin1(values["npi"])),
        MemoEntry("provider", "Name", to_latin1(values["name"])),
        MemoEntry("provider", "Specialty", to_latin1(values["specialty"])),
        MemoEntry("provider", "Procedure", to_latin1(values["code"])),
        MemoEntry("metrics", "Submitted per service", values["submitted"]),
        MemoEntry("metrics", "Allowed per service", values["allowed"]),
        MemoEntry("metrics", "Markup", values["markup"]),
        MemoEntry("metrics", "Markup of peers", values["baseline"]),
        MemoEntry("metrics", "Peers", shown(peer_lines)),
        MemoEntry("risk", "Markup points", points),
    ]


def _all_entries() -> list[MemoEntry]:
    def format_yes_no(name: str) -> Column:
        return F.when(F.col(name), "yes").otherwise("no")

    values = display_values()
    return [
        *_key_entries(values),
        MemoEntry("risk", "Tier", values["tier"]),
        MemoEntry("narrative", "Finding", to_latin1("narrative")),
        MemoEntry("narrative", "Source", F.col("narrative_source")),
        MemoEntry("narrative", "Model requested", format_yes_no("ai_requested")),
        MemoEntry("narrative", "Model called", format_yes_no("ai_attempted")),
        MemoEntry("narrative", "Model answered", format_yes_no("ai_success")),
        MemoEntry("narrative", "Model", to_latin1("model")),
        MemoEntry("narrative", "Note", to_latin1("narrative_note")),
        *(
            MemoEntry("actions", label, F.lit(action))
            for label, action in _RECOMMENDED_ACTIONS.items()
        ),
    ]
