from collections import Counter

from variantgraph.llm import virtual_slots as vs


def test_positions_and_balance(spark):
    rows = [(i, "é" * (i % 90)) for i in range(2000)] + [(5, "é" * 5), (None, None), (None, "x")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, shard string")
    found = vs.shard_positions(docs, 6, slots=512).collect()
    assert len(found) == len(rows)
    size, places = Counter(), {}
    for r in found:
        size[r["shard"]] += r["size"]
        places.setdefault(r["shard"], []).append(r["position"])
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 6
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sum(size.values()) == sum(len((t or "").encode()) + 8 for _, t in rows)
    assert vs.shard_positions(docs.limit(0), 6).count() == 0


def test_added_documents_leave_others_in_their_shards(spark, tmp_path):
    folder = str(tmp_path / "maps")
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('x', int(id % 90)) AS text")
    first, second = (
        {r["doc_id"]: r["shard"] for r in vs.shard_documents(d, 6, slots=512, folder=folder).collect()}
        for d in (docs.where("doc_id < 5000"), docs)
    )
    assert sum(second[i] != shard for i, shard in first.items()) < 500
    assert vs.load_map(spark, folder)[0] == 2
    found = {r["doc_id"]: r["shard"] for r in vs.shard_positions(docs, 6, slots=512, folder=folder).collect()}
    assert found == second and vs.load_map(spark, folder)[0] == 2  # nothing moved, so no new version


def test_new_version_moves_few_slots(spark, tmp_path):
    sizes = [100 + 37 * i % 60 for i in range(512)]
    first = vs.place_slots(sizes, 8)
    vs.save_map(spark, first, str(tmp_path / "map"), 1)
    version, loaded = vs.load_map(spark, str(tmp_path / "map"))
    assert (version, loaded) == (1, first)
    grown = vs.rebalance(loaded, sizes, 9)
    moved = [s for s in grown if grown[s] != first[s]]
    assert len(moved) < 512 / 7 and sum(grown[s] == 8 for s in moved) > 0.8 * len(moved)
    filled = Counter()
    for slot, shard in grown.items():
        filled[shard] += sizes[slot]
    assert max(filled.values()) - min(filled.values()) < 0.05 * sum(sizes) / 9
    vs.save_map(spark, grown, str(tmp_path / "map"), 2)
    assert vs.load_map(spark, str(tmp_path / "map")) == (2, grown)
    assert vs.load_map(spark, str(tmp_path / "map"), 1) == (1, first)


def test_numbers_of_slots_and_shards_change_both_ways(spark, tmp_path):
    folder = str(tmp_path / "maps")
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('x', int(id % 90)) AS text")
    for shards, slots in [(6, 512), (6, 2048), (9, 2048), (4, 2048), (4, 256)]:
        size = Counter()
        for r in vs.shard_positions(docs, shards, slots=slots, folder=folder).collect():
            size[r["shard"]] += r["size"]
        assert sum(size.values()) == 3000 * 8 + sum(i % 90 for i in range(3000))
        assert set(size) == set(range(shards)) and max(size.values()) < 1.1 * min(size.values())


def test_version_cut_short_is_passed_over(spark, tmp_path):
    folder = tmp_path / "maps"
    (folder / "version=1" / "_temporary").mkdir(parents=True)
    sizes = [5] * 64
    first = vs.next_map(spark, str(folder), sizes, 4)
    assert vs.load_map(spark, str(folder)) == (2, first)
    (folder / "version=3").mkdir()
    second = vs.next_map(spark, str(folder), sizes, 5)
    assert vs.load_map(spark, str(folder)) == (4, second) and second != first
