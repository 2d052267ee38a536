import random

import pytest

from chargelens.llm import queries, queries_sql
from chargelens.llm.quality import Threshold, assess_quality, drop_low_quality
from tests.builders import write_parquet
from tests.comparing import assert_matches_sql
from tests.llm.builders import documents, prose

LINES = [f"the {prose(seed, 9)}" for seed in range(10)]
HIGH_QUALITY_TEXT = "\n".join(LINES)


def test_counts_match_sql_on_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "𝐀# ", "\n", "\r\n", "\t", "\x0b", "\xa0", "a\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)]
    texts += [None, "", "a " * 8, "a " * 9, "x y\n" * 3000]
    write_parquet(
        tmp_path / "documents.parquet", enumerate(texts), "doc_id long, text string"
    )
    counts_df = queries.quality_verdicts(spark, str(tmp_path)).drop(
        "kept", "failed_rules"
    )
    assert_matches_sql(counts_df, queries_sql.TEXT_COUNTS, str(tmp_path))


def test_each_rule_flags_only_its_own_violation(spark):
    failing_texts = {
        "n_words": LINES[0],
        "mean_word_length": f"{HIGH_QUALITY_TEXT} {'x' * 1000}",
        "symbols_per_word": HIGH_QUALITY_TEXT + " ####" * 3,
        "capital_share": HIGH_QUALITY_TEXT.upper(),
        "stop_word_share": HIGH_QUALITY_TEXT.replace("the ", ""),
        "repeat_word_share": f"{HIGH_QUALITY_TEXT} {' '.join(LINES[:3])}",
        "duplicate_line_share": "\nMenu\nHome\n".join(LINES),
        "bullet_line_share": "\n".join(f"• {line}" for line in LINES),
        "ellipsis_line_share": "...\n".join(LINES),
    }
    docs = documents(spark, [HIGH_QUALITY_TEXT, *failing_texts.values()])
    assert [row.failed for row in sorted(assess_quality(docs).collect())] == [
        [],
        *([rule] for rule in failing_texts),
    ]
    assert drop_low_quality(docs).collect() == [(0, HIGH_QUALITY_TEXT)]


def test_custom_thresholds_are_inclusive_and_validated(spark):
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"])
    filtered_df = drop_low_quality(docs, [Threshold("n_words", 2, 3)])
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]
    assert drop_low_quality(docs, []).count() == 4
    with pytest.raises(ValueError, match="beauty"):
        drop_low_quality(docs, [Threshold("beauty", 1)])
