"""Tests that shards are balanced, have contiguous slots and are stratified by source."""

from collections import Counter

from tests.llm.corpora import collect_by_id, documents
from tillwise.llm.sharding import assign_stratified_shards, write_shards

SOURCES = (
    ["hot"] * 700
    + ["b"] * 301
    + [None] * 90
    + [""] * 16
    + [f"rare{n}" for n in range(96)]
)


def _create_corpus_df(spark):
    return documents(spark, [None] * len(SOURCES), source=SOURCES, shard=SOURCES)


def test_shards_are_balanced_and_stratified_by_source(spark):
    rows = assign_stratified_shards(_create_corpus_df(spark)).collect()
    shards = [[row for row in rows if row.shard == shard_id] for shard_id in range(16)]
    assert sorted(row.row.doc_id for row in rows) == list(range(len(SOURCES)))
    assert {len(shard) for shard in shards} == {75, 76}
    for shard in shards:
        assert sorted(row.slot for row in shard) == list(range(len(shard)))
        counts = Counter(row.row.source for row in shard)
        assert all(
            abs(counts[source] - total / 16) <= 2
            for source, total in Counter(SOURCES).items()
        )


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    def collect_assignments(corpus_df, seed):
        return collect_by_id(
            assign_stratified_shards(corpus_df, seed=seed),
            "shard",
            "slot",
            key="row.doc_id",
        )

    baseline = collect_assignments(_create_corpus_df(spark), 0)
    assert baseline == collect_assignments(
        _create_corpus_df(spark).repartition(7, "source"), 0
    )
    assert baseline != collect_assignments(_create_corpus_df(spark), 1)


def test_duplicate_rows_are_written_to_distinct_slots(spark, tmp_path):
    corpus_df = documents(spark, ["same"] * 5, [None, None, 1, 1, 1], source=["a"] * 5)
    write_shards(
        assign_stratified_shards(corpus_df, shards=2), str(tmp_path / "shards")
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards")).select("shard", "slot").collect()
    )
    assert sorted(written_rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
