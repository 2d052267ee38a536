import io
import json
import re
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from chargelens import columns as c
from chargelens.frames import create_status_df
from chargelens.operators.ranking import POSITION
from chargelens.operators.scoring import find_markup_anomalies
from chargelens.plans import reporting
from chargelens.reports import context, hosted_model, layout, narratives, worklist
from chargelens.reports.memos import write_memos
from chargelens.schema import PROVIDERS, TABLE_SCHEMAS
from chargelens.scope import ALL_STATES, Scope
from chargelens.storage.scratch import materialize
from tests.builders import make_fact, make_fact_table, table

RUN_TIME = datetime(2026, 3, 4, 15, 5)
LONG_NAME = "O’Łee (\\) " + "Clinic " * 900 + "End"


@pytest.fixture(scope="module")
def anomalies(spark):
    """Return two anomalies among 1,200 peers: one name is long with special characters, the other blank."""
    facts = [
        make_fact(npi="7", submitted=123_450),
        make_fact(npi="8", submitted=950),
    ] + [make_fact()] * 1198
    rows = [("1", "A", "B", None, "Women’s"), ("7", LONG_NAME, None, None, "Women’s")]
    providers_df = table(
        spark, [*rows, ("8", " ", None, None, "Women’s")], TABLE_SCHEMAS[PROVIDERS]
    )
    return materialize(
        find_markup_anomalies(make_fact_table(spark, facts), providers_df)
    )


@pytest.mark.parametrize(
    ("scope", "run_time", "rank", "name"),
    [
        (
            Scope.of("FL,GA"),
            datetime(2026, 3, 4, 0, 5),
            100,
            "FL-GA-2026-03-04-1205AM-100",
        ),
        (None, RUN_TIME, 1, "STATE-UNK-2026-03-04-305PM-01"),
        (ALL_STATES, datetime(2026, 12, 31, 12, 0), 10, "ALL-2026-12-31-1200PM-10"),
    ],
)
def test_memo_names(spark, scope, run_time, rank, name):
    ranked_df = spark.range(1).select(F.lit(rank).alias(POSITION))
    assert ranked_df.select(worklist.memo_name(scope, run_time)).first()[0] == name


def test_memo_fields_are_formatted(anomalies):
    fields = (
        layout.memo_fields(anomalies)
        .where(F.col(c.FACT_ID) == 2)
        .orderBy("field_no")
        .collect()
    )
    assert [row.field_value for row in fields] == [
        "8",
        "N/A",
        "Women's",
        "99213",
        "$950.00",
        "$100.00",
        "9.50x",
        "3.03x",
        "1,200 service lines",
        "35 / 35",
    ]
    assert len({row.label for row in fields}) == 10


def test_risk_tier_depends_on_markup_points(spark):
    points_df = table(spark, [(0,), (20,), (34,), (35,)], f"{c.MARKUP_POINTS} int")
    tiers = [row[0] for row in points_df.select(context.risk_tier()).collect()]
    assert tiers == ["LOW", "MEDIUM", "MEDIUM", "HIGH"]


def test_summaries_and_narratives_include_anomaly_details(anomalies):
    details = ["NPI 7", "Women’s", "99213", "1234.50x", "3.03x", "1200", "HIGH"]
    summary = (
        worklist.build_worklist(anomalies, None, RUN_TIME)
        .where("anomaly_rank = 1")
        .first()
        .summary
    )
    for substring in [*details, "1/2", LONG_NAME, "$123,450.00", "$100.00"]:
        assert substring in summary
    row = (
        narratives.with_template_narrative(anomalies)
        .where(F.col(c.FACT_ID) == 1)
        .first()
    )
    for substring in [*details, "35 points", "Next step"]:
        assert substring in row.narrative


def test_text_memos_are_written_with_expected_names_and_content(
    anomalies, tmp_path, caplog
):
    with caplog.at_level("INFO", "chargelens"):
        memos = write_memos(
            anomalies, tmp_path, Scope.of("FL"), run_time=RUN_TIME
        ).collect()
    file_contents = {
        path.name: path.read_text("latin-1") for path in tmp_path.iterdir()
    }
    assert file_contents == {f"{memo.memo_name}.txt": memo.memo_text for memo in memos}
    first_memo = file_contents["FL-2026-03-04-305PM-01.txt"]
    for substring in [
        "March 04, 2026",
        "O'?ee",
        "End",
        "$123,450.00",
        "1234.50x",
        "35 / 35",
        "4. ",
    ]:
        assert substring in first_memo
    assert "Source: benchmark" in first_memo
    assert "1/2 [HIGH]" in caplog.text and "2/2 [HIGH]" in caplog.text


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_in_memory_anomalies_get_unique_ranks_and_files(
    spark, anomalies, configure, tmp_path, adaptive
):
    configure("spark.sql.adaptive.enabled", adaptive)
    base_row = anomalies.first()
    in_memory_df = create_status_df(
        spark, [(i, *base_row[1:]) for i in range(8)], anomalies.schema.toDDL()
    )
    memos_df = write_memos(in_memory_df, tmp_path, None)
    assert sorted(memo.memo_rank for memo in memos_df.collect()) == list(range(1, 9))
    assert len(list(tmp_path.iterdir())) == 8


def test_writes_no_memos_without_anomalies(anomalies, tmp_path, caplog):
    assert write_memos(anomalies.where("fact_id < 0"), tmp_path, None).count() == 0
    assert not list(tmp_path.iterdir())
    assert "No memos" in caplog.text


def test_pdf_memo_is_well_formed_and_fits_one_page(anomalies, tmp_path):
    memo = write_memos(anomalies, tmp_path, None, limit=1, file_format="pdf").first()
    (path,) = tmp_path.iterdir()
    pdf_bytes = path.read_bytes()
    assert (path.name, len(pdf_bytes)) == (memo.file_name, memo.file_bytes)
    assert pdf_bytes.startswith(b"%PDF-") and b"/Count 1" in pdf_bytes

    xref_offset = int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", pdf_bytes)[1])
    assert pdf_bytes[xref_offset:].startswith(b"xref")
    for object_number, offset in enumerate(
        re.findall(rb"(\d{10}) 00000 n", pdf_bytes), start=1
    ):
        assert pdf_bytes[int(offset) :].startswith(b"%d 0 obj" % object_number)
    length, content_stream = re.search(
        rb"/Length (\d+) >>\nstream\n(.*)\nendstream", pdf_bytes, re.S
    ).groups()
    assert int(length) == len(content_stream)

    pattern = r"BT /(\w+) (\S+) Tf (\S+) (\S+) Td \(((?:\\.|[^\\()])*)\) Tj ET"
    text_objects = re.findall(pattern, content_stream.decode("latin-1"))
    assert len(text_objects) == content_stream.count(b" Tj ET")
    for font, size, x, y, text in text_objects:
        assert 30 < float(y) < 760
        assert font != "Fixed" or float(x) + 0.6 * float(size) * len(text) < 600
    page_text = " ".join(text for *_, text in text_objects)
    assert page_text.count("Clinic") == 900
    assert all(
        substring in page_text for substring in [layout.TITLE, "35 / 35", "Page 1 of 1"]
    )


def test_falls_back_to_template_when_model_fails(anomalies):
    # Fake model that succeeds for only one provider.
    def fake_model(context_json: str) -> str:
        npi = json.loads(context_json)["provider"]["npi"]
        if npi == "8":
            raise TimeoutError("no answer")
        return f" Draft on {npi}. "

    fake_model.name = "made-up"
    model_row, fallback_row = (
        narratives.with_model_narrative(anomalies, fake_model).orderBy(c.NPI).collect()
    )
    assert model_row.narrative == "Draft on 7."
    assert [model_row[name] for name in narratives.PROVENANCE_COLUMNS] == [
        "ai",
        True,
        True,
        True,
        "made-up",
    ]
    assert (
        "NPI 8" in fallback_row.narrative
        and "TimeoutError" in fallback_row.narrative_note
    )
    provenance = [fallback_row[name] for name in narratives.PROVENANCE_COLUMNS]
    assert provenance == ["benchmark", True, True, False, "made-up"]


def test_model_configured_in_environment_is_not_called_by_default(
    spark, data_dir, monkeypatch
):
    # The URL and API key are dummy values.
    for suffix, value in {
        "URL": "file:///nowhere",
        "NAME": "m",
        "KEY": "not-a-key",
    }.items():
        monkeypatch.setenv(f"CHARGELENS_MODEL_{suffix}", value)
    narratives_df = reporting.model_narratives(spark, data_dir)
    provenance = (
        narratives_df.select(*narratives.PROVENANCE_COLUMNS).distinct().collect()
    )
    assert provenance == [("benchmark", True, False, False, "N/A")]


def test_hosted_model_uses_chat_completions_api(monkeypatch):
    # The URL, API key and response are dummy values; no request is sent.
    for suffix, value in {
        "URL": "https://model.example/chat",
        "NAME": "m",
        "KEY": "not-a-key",
    }.items():
        monkeypatch.setenv(f"CHARGELENS_MODEL_{suffix}", value)
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(
            json.dumps({"choices": [{"message": {"content": "A draft."}}]})
        )

    monkeypatch.setattr(hosted_model.request, "urlopen", fake_urlopen)
    model = hosted_model.HostedModel.from_environment()
    assert model("{}") == "A draft."
    assert requests[0].get_header("Authorization") == "Bearer not-a-key"
    assert json.loads(requests[0].data)["messages"][-1] == {
        "role": "user",
        "content": "{}",
    }
    assert "not-a-key" not in repr(model)


def test_hosted_model_can_be_called_from_spark_tasks(anomalies, tmp_path):
    # A file with a canned response stubs the endpoint; the API key is a dummy value.
    response_path = tmp_path / "reply.json"
    response_path.write_text(
        json.dumps({"choices": [{"message": {"content": "A draft — in “quotes”."}}]})
    )
    model = hosted_model.HostedModel(response_path.as_uri(), "made-up", "not-a-key")
    narrate = partial(narratives.with_model_narrative, model=model)
    for memo in write_memos(
        anomalies, tmp_path / "memos", None, narrate=narrate
    ).collect():
        assert 'Finding: A draft - in "quotes".' in memo.memo_text
        assert "Source: ai" in memo.memo_text and "Model: made-up" in memo.memo_text
    assert len(list((tmp_path / "memos").iterdir())) == 2
