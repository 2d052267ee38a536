import pytest

from chargelens import columns as c
from chargelens.errors import InvalidScope
from chargelens.operators import standardize
from chargelens.quality.profiling import profile_text_columns
from chargelens.schema import STANDARD_FIELDS, build_schema
from chargelens.scope import Scope
from tests.builders import make_raw_line, make_raw_table, table


def test_scope_ignores_case_order_whitespace_and_duplicates():
    assert Scope.of("ga, FL,, fl ") == Scope.of("FL,GA") == Scope(("FL", "GA"))


@pytest.mark.parametrize("text", ["", " , ", "FLA", "F1", "FL GA", "FL,../x"])
def test_malformed_scope_is_rejected(text):
    with pytest.raises(InvalidScope):
        Scope.of(text)


def test_standardize_uses_highest_priority_column_even_when_blank(spark):
    raw = table(
        spark,
        [("1", " ", "A", "B", "x")],
        "a string, b string, c string, d string, e string",
    )
    headers = ("Rndrg_Npi", "RNDRNG_NPI", "hcpcs_cd", "HCPCS_CD", "odd.`name")
    lines = standardize.standardize(raw.toDF(*headers))
    assert lines.dtypes == [
        (f.name, f.dataType.simpleString()) for f in build_schema(*STANDARD_FIELDS)
    ]
    assert lines.first().asDict() == dict.fromkeys(STANDARD_FIELDS) | {c.CODE: "B"}


def test_loadable_lines_are_in_scope_and_have_required_keys(spark):
    raw = make_raw_table(
        spark,
        make_raw_line(state=" fl ", code="g0001"),
        make_raw_line(state="NC"),
        *(make_raw_line(**{key: " "}) for key in ("npi", "code", "zip", "state")),
    )
    loadable = standardize.get_loadable_lines(raw, "FL").select(c.STATE, c.ZIP, c.CODE)
    assert loadable.collect() == [("FL", "00501", "g0001")]
    assert standardize.get_loadable_lines(raw).count() == 2


def test_rejected_rows_preserve_source_columns_and_list_all_reasons(spark):
    invalid_line = make_raw_line(
        npi=None, state=" ", beneficiaries="12.0", payment="$5", street="1 Elm St"
    )
    valid_line = make_raw_line(state="ZZ", services=None, allowed="-3")
    rejected = standardize.rejected_lines(
        make_raw_table(spark, invalid_line, invalid_line, valid_line)
    ).collect()
    reasons = ["missing_npi", "missing_state", "bad_beneficiaries", "bad_payment"]
    assert [row.reasons for row in rejected] == [reasons, reasons]
    assert invalid_line.items() <= rejected[0].asDict().items()


def test_legacy_columns_are_renamed_without_collisions(spark):
    names = [
        "Rndrng_Npi",
        "Rndrng_Prvdr_Crdntl",
        "Rndrng_Prvdr_Crdntls",
        "rndrng_prvdr_type",
    ]
    legacy = table(spark, [], ", ".join(f"{name} string" for name in names))
    assert standardize.rename_legacy_columns(legacy).columns == [
        "Rndrg_Npi",
        "Rndrg_Prvdr_Crdntl",
        "Rndrng_Prvdr_Crdntls",
        "rndrng_prvdr_type",
    ]


def test_profile_handles_ties_and_empty_columns(spark):
    rows = [
        ("b", None, 1),
        (" b", " ", 2),
        ("a😀", "", 3),
        ("a😀 ", None, 4),
        (None, None, 5),
    ]
    profile = profile_text_columns(
        table(spark, rows, "tied string, unfilled string, number int")
    )
    assert sorted(profile.collect()) == [
        ("tied", 1, 0, 4, 2, 2, 2, "a😀", 2),
        ("unfilled", 3, 2, 0, 0, 0, None, None, 0),
    ]
    assert profile_text_columns(table(spark, [], "x string")).collect() == [
        ("x", 0, 0, 0, 0, 0, None, None, 0)
    ]
