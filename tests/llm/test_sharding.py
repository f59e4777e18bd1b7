import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, random_text
from tests.samples import make_df, listed, collect_sorted
from tillworks.llm import sharding
from tillworks.llm.sharding import LabelPropagationConfig, shard_documents, write_shards


def shard_and_validate(rows, n_shards, slack=0.01, links=None, **options):
    """Shard the rows, validate sizes, balance and slots, and return a doc_id-to-shard mapping."""
    actual = shard_documents(
        documents(rows), n_shards, links, LabelPropagationConfig(slack, **options)
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_rows
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert {row.shard for row in actual} <= set(range(n_shards))
    max_shard_size = sum(row.size for row in actual) / n_shards * (1 + slack) + max(
        row.size for row in actual
    )
    for shard in range(n_shards):
        shard_rows = [row for row in actual if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) <= max_shard_size
    return {row.doc_id: row.shard for row in actual}


def test_duplicate_texts_are_assigned_to_same_shard():
    rng = random.Random(5)
    texts = [random_text(rng, rng.randint(5, 60)) for _ in range(700)]
    rows = list(enumerate(texts + rng.choices(texts[:80], k=200)))
    shard_by_id = shard_and_validate(rows, 6)
    assert len({(text, shard_by_id[doc_id]) for doc_id, text in rows}) == len(texts)


@pytest.mark.usefixtures("cluster_like")
def test_oversized_group_fills_one_shard_and_overflows(monkeypatch):
    monkeypatch.setattr(sharding, "_EDGES_PER_SALT", 20)
    shard_by_id = shard_and_validate(
        [(n, f"{n * (n % 3 > 0):04}") for n in range(900)], 6
    )
    assert max(Counter(shard_by_id[n] for n in range(0, 900, 3)).values()) >= 148
    assert min(Counter(shard_by_id.values()).values()) >= 148


def test_edge_cut_for_explicit_links_beats_random_assignment():
    rng, ids = random.Random(6), list(range(600))
    rng.shuffle(ids)
    links = [
        tuple(rng.sample(ids[n : n + 6], 2))
        for n in range(0, 300, 6)
        for _ in range(12)
    ]
    links_df = make_df(
        [*links, (1, 1), (None, 2), (3, 7777)], "source bigint, target bigint"
    )
    shard_by_id = shard_and_validate(
        [(n, f"{n:04}") for n in ids], 4, links=links_df, max_rounds=4
    )
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in links) < 0.25 * len(links)


def test_edge_case_rows_are_assigned_slots():
    shard_and_validate(EDGE_CASE_ROWS, 24)


def test_empty_input_returns_no_slots():
    assert listed(shard_documents(documents([]), 3)) == []


@pytest.mark.usefixtures("cluster_like")
def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [
        (n, random_text(random.Random(n % 40), 900)) for n in range(120)
    ] + EDGE_CASE_ROWS
    docs = documents(rows)
    output_dir = tmp_path / "shards"
    write_shards(docs, 3, str(output_dir))

    written = spark.read.parquet(str(output_dir))
    data_cols = docs.drop("shard").columns
    assert collect_sorted(written, *data_cols) == collect_sorted(docs, *data_cols)
    assignment_cols = "doc_id", "shard", "slot"
    assert collect_sorted(written, *assignment_cols) == collect_sorted(
        shard_documents(docs, 3), *assignment_cols
    )
    for shard in range(3):
        files = sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots and slots == list(range(len(slots)))


def test_empty_input_writes_no_shards_and_existing_path_raises(tmp_path):
    docs = documents([]).select("doc_id", "text")
    output_dir = tmp_path / "shards"
    write_shards(docs, 3, str(output_dir))
    assert not list(output_dir.glob("shard=*"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, 3, str(output_dir))
