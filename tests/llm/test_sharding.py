import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows
from tests.support import assert_same_rows, session_settings, collect_sorted_tuples
from trendloom.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    extend_tree,
    plan_moves,
    shard_for_key,
    write_shards,
)

N_IDS = 40_000


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(N_IDS).toDF("doc_id")


def test_shard_sizes_match_weights_and_slots_are_contiguous(ids):
    weights = {7: 1.0, 3: 3.0, 11: 0.0, 0: 2.0, 5: 4.0}
    locations = [
        ("north", "a"),
        ("north", "a"),
        ("north", "b"),
        ("south", "a"),
        ("south", "c"),
    ]
    tree = [
        Shard(*location, *shard)
        for location, shard in zip(locations, weights.items(), strict=True)
    ]
    for shard, slots in assign_shards(ids, tree).toPandas().groupby("shard").slot:
        assert len(slots) == pytest.approx(N_IDS * weights[shard] / 10, rel=0.05)
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize(
    "grown",
    [
        build_uniform_tree(9),
        extend_tree(build_uniform_tree(5), Shard("region-0", "rack-1", 5)),
    ],
)
def test_adding_region_or_generation_moves_rows_only_to_new_shard(ids, grown):
    *old_tree, new_shard = grown
    moves = plan_moves(ids, old_tree, grown).toPandas()
    assert set(moves.new_shard) == {new_shard.number} and set(moves.old_shard) == set(
        range(len(old_tree))
    )
    assert len(moves) == pytest.approx(N_IDS / len(grown), rel=0.05)


def test_rows_move_only_to_subtrees_with_increased_weight(ids):
    tree = build_uniform_tree(12)
    moves = plan_moves(ids, tree, [tree[0]._replace(weight=2.0), *tree[1:]])
    shard_pairs = collect_sorted_tuples(
        moves.select("old_shard", "new_shard").distinct()
    )
    for old, new in shard_pairs:
        split_depth = next(
            depth for depth in (1, 2, 3) if tree[old][:depth] != tree[new][:depth]
        )
        assert tree[new][:split_depth] == tree[0][:split_depth]
    assert shard_pairs and plan_moves(ids, tree, tree[::-1]).isEmpty()


def test_slots_are_independent_of_partitioning(spark, ids):
    expected = collect_sorted_tuples(assign_shards(ids, build_uniform_tree(3)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert (
            collect_sorted_tuples(
                assign_shards(ids.repartition(5), build_uniform_tree(3))
            )
            == expected
        )


@pytest.mark.parametrize(
    "rows",
    [make_document_rows(EDGE_CASE_TEXTS) + make_document_rows(EDGE_CASE_TEXTS[:4]), []],
)
def test_edge_case_and_duplicate_rows_get_unique_slots(documents, rows):
    placements = collect_sorted_tuples(
        assign_shards(documents(rows), build_uniform_tree(4))
    )
    assert sorted(row[0] for row in placements) == sorted(row[0] for row in rows)
    assert len({row[1:] for row in placements}) == len(rows)
    assert len({row[:2] for row in placements}) == len({row[0] for row in rows})


def test_written_shards_contain_complete_documents(spark, documents, tmp_path):
    docs = documents(make_document_rows(EDGE_CASE_TEXTS))
    write_shards(docs, build_uniform_tree(4), f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written.select("document.*"), docs.dropna(subset="doc_id"))
    placements = written.select("document.doc_id", "shard", "slot")
    assert_same_rows(placements, assign_shards(docs, build_uniform_tree(4)))


@pytest.mark.parametrize(
    "tree", [[], build_uniform_tree(2) * 2, [Shard("a", "b", 0, -1.0)]]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), tree)
