import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.samples import make_df, listed
from tillworks.runtime import store


def write_corpus(output_dir, rows, labels, items):
    tables = {
        "documents": documents(rows),
        "labels": make_df(labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(items, "item_id bigint, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture
def dropped(monkeypatch):
    """Record the ids dropped by each filter stage. Populated when the pipeline runs."""
    dropped_by_stage = {}

    def instrument_stage(name, stage):
        def run(spark, docs, sf_dir):
            filtered = store(stage(spark, docs, sf_dir))
            assert filtered.schema == docs.schema and filtered.exceptAll(docs).isEmpty()
            dropped_by_stage[name] = {
                row.doc_id for row in docs.exceptAll(filtered).collect()
            }
            return filtered

        return name, run

    *filter_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*(instrument_stage(*stage) for stage in filter_stages), last_stage],
    )
    return dropped_by_stage


def test_each_stage_drops_only_expected_documents(spark, tmp_path, dropped):
    rng = random.Random(11)
    clean = [random_text(rng, 120) for _ in range(200)]
    item = random_text(rng, 20)
    # "zug" is a placeholder for a toxic word.
    toxic = [" zug ".join(random_text(rng, 40) for _ in range(3)) for _ in range(30)]
    injected = [
        clean[0].replace(" ", "\n"),
        f"{clean[1]} and more",
        f"{random_text(rng, 300)} {item}",
    ]
    rows = [*enumerate(clean + toxic + injected), *EDGE_CASE_ROWS]
    labels = [(n, int(n >= 200)) for n in range(225)] + [(None, None)]
    sf_dir = write_corpus(tmp_path, rows, labels, [(1, item), (2, None)])
    encoded = corpus_pipeline.run(spark, sf_dir)
    assert dropped == {
        "toxicity": set(range(200, 230)),
        "exact_dedup": {230, -8, -6, None},
        "ngram_jaccard_join": {231},
        "benchmark_decontamination": {232},
    }
    assert listed(encoded.groupBy("round_trip").count()) == [
        (True, 200 + len(EDGE_CASE_ROWS) - 3)
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert listed(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], []))) == []
