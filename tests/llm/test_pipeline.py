import pytest

import corpus_pipeline
from starloom.llm import documents as decisions
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    make_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic corpus with one case for each filtering stage to remove.
BENCHMARK_ITEM = generate_text(999, 30)
CLEAN_DOCS = [(100 + n, generate_text(100 + n, 60)) for n in range(60)]
TOXIC_DOCS = [(200 + n, f"{generate_text(200 + n, 60)} idiot") for n in range(12)]
COPY = (99, CLEAN_DOCS[0][1].upper())
NEAR_COPY = (301, CLEAN_DOCS[1][1].replace(" ", "\n"))
LEAK = (302, f"See: {BENCHMARK_ITEM}.")
CORPUS = [*CLEAN_DOCS, *TOXIC_DOCS, COPY, NEAR_COPY, LEAK]
EXTRA_DOCS = [(None, None), (4, "One Two"), (None, "one two"), (None, BENCHMARK_ITEM)]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in CLEAN_DOCS + TOXIC_DOCS]
    make_documents_df(spark, CORPUS).write.parquet(str(path / "documents.parquet"))
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(path / "labels.parquet")
    )
    make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_pipeline_packs_only_clean_documents(spark, corpus_dir):
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, corpus_dir), "doc_id"
    ) == [(doc_id,) for doc_id, _ in CLEAN_DOCS]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("toxicity", [(4, TOXIC_DOCS[0][1])]),
        ("exact_dedup", [(1, None), *EXTRA_DOCS]),
        ("simhash_near_dedup", [(2, ""), (3, " \t\r\n"), *EXTRA_DOCS]),
        ("decontamination", [(4, BENCHMARK_ITEM), (None, BENCHMARK_ITEM)]),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(
    spark, corpus_dir, stage, dropped
):
    rows = [
        *EDGE_CASE_DOCS,
        (4, TOXIC_DOCS[0][1]),
        (4, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    filtered_df = STAGES[stage](spark, docs_df, corpus_dir)
    for row in dropped:
        rows.remove(row)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df) == [
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in sort_rows(rows)
    ]


@pytest.mark.parametrize("stage", STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, stage):
    assert (
        collect_sorted_rows(
            STAGES[stage](
                spark,
                with_conflicting_columns(make_documents_df(spark, [])),
                corpus_dir,
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "exceeded",
    [[], ["BROADCAST_DECISIONS"], ["BROADCAST_DECISIONS", "FILTERED_DECISIONS"]],
    ids=["broadcast", "filtered", "shuffled"],
)
def test_applies_keep_decisions_with_each_join_strategy(
    spark, monkeypatch, as_if_large, exceeded
):
    for threshold_name in exceeded:
        monkeypatch.setattr(decisions, threshold_name, 0)
    rows = [
        (0, "a", True),
        (None, "a", False),
        (1, "b", False),
        (1, "c", True),
        (2, "d", True),
        (2, "d", False),
    ]
    decisions_df = make_df(
        spark, "doc_id bigint, text string, kept boolean", rows
    ).select("*", decisions.text_hash())
    docs_df = make_documents_df(spark, [*(row[:2] for row in rows), (3, "undecided")])
    assert collect_sorted_rows(
        decisions.apply_keep_decisions(docs_df, decisions_df)
    ) == [(0, "a"), (1, "c"), (2, "d"), (3, "undecided")]


def count_shuffled_texts(plan):
    children = plan.children()
    child_count = sum(
        count_shuffled_texts(children.apply(i)) for i in range(children.size())
    )
    shuffles_text = plan.nodeName() == "Exchange" and "text" in list(
        plan.schema().fieldNames()
    )
    return child_count + (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )


def test_prefilter_at_capacity_reduces_shuffle_without_losing_rows(
    spark, monkeypatch, conf, as_if_large
):
    num_dropped = 32 * decisions.FILTERED_DECISIONS // decisions.FILTER_WORDS
    num_rows = 5000
    monkeypatch.setattr(decisions, "BROADCAST_DECISIONS", 0)
    monkeypatch.setattr(decisions, "FILTER_WORDS", 32)
    conf("spark.sql.adaptive.enabled", "false")
    rows = [(i, generate_text(i, 3)) for i in range(num_rows)]
    decision_rows = [
        *((*row, row[0] >= num_dropped) for row in rows),
        (*rows[-1], False),
    ]
    decisions_df = make_df(
        spark, "doc_id bigint, text string, kept boolean", decision_rows
    ).select("*", decisions.text_hash())

    filtered_df = decisions.apply_keep_decisions(
        with_conflicting_columns(make_documents_df(spark, [*rows, rows[-1]])),
        decisions_df,
    )
    assert collect_sorted_rows(filtered_df) == [
        (*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows[num_dropped:]
    ]
    plan = filtered_df._jdf.queryExecution().executedPlan()
    assert (
        num_dropped < count_shuffled_texts(plan) < 0.6 * num_rows
        and "SortMergeJoin" not in plan.toString()
    )
