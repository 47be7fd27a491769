"""Shards are balanced, gapless and steady."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from feedloom.llm.sharding import CELL_BITS, assign_shards, document_shards, plan_cells


@pytest.mark.parametrize("n", [0, 1, 5, 1003])
def test_balanced_and_gapless(spark, n):
    rows = spark.createDataFrame([(i, "x", -1) for i in range(n)], "id long, cell string, slot int")
    found = assign_shards(rows, "id", 7)
    assert found.columns == ["id", "cell", "shard", "slot"]
    slots = defaultdict(list)
    for r in found.collect():
        slots[r["shard"]].append(r["slot"])
    sizes = [len(slots[s]) for s in range(7)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_null_and_repeated_keys_are_all_placed(spark):
    rows = spark.createDataFrame([(None,)] * 5 + [(1,)] * 20 + [(2,)], "id long")
    found = assign_shards(rows, "id", 4).collect()
    assert len(found) == 26 and len({(r["shard"], r["slot"]) for r in found}) == 26


def _homes(shards: int, slack: float) -> dict[tuple[int, int], int]:
    counts = {cell: 1 + cell % 3 for cell in range(4096)}
    return {(cell, rank): shard for cell, start, end, shard, _ in plan_cells(counts, shards, slack=slack) for rank in range(start, end)}


def test_slack_bounds_the_load_and_keeps_most_keys_in_place():
    before, after = _homes(16, 0.25), _homes(17, 0.25)
    load = defaultdict(int)
    for shard in before.values():
        load[shard] += 1
    assert max(load.values()) <= 1.25 * len(before) / 16 + 1
    moved = sum(before[key] != after[key] for key in before)
    assert moved < 0.2 * len(before)  # a fresh deal would move 94 %


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_equals_placing_keys_one_by_one_on_the_ring(slack):
    rng, shards, virtual_nodes = random.Random(3), 5, 8
    keys = sorted(rng.choice([7, rng.randrange(1 << CELL_BITS)]) for _ in range(3000))  # half of them in one cell
    digest = lambda shard, v: hashlib.sha256(f"{shard}/{v}".encode()).digest()
    ring = sorted((int.from_bytes(digest(s, v)[:8], "big") % (1 << CELL_BITS), digest(s, v), s)
                  for s in range(shards) for v in range(virtual_nodes))
    room = Counter({s: int((1 + slack) * len(keys) / shards) for s in range(shards)})
    want = []
    for cell in keys:
        clockwise = [s for place, _, s in ring if place >= cell] + [s for place, _, s in ring if place < cell]
        shard = next(s for s in clockwise if room[s])
        room[shard] -= 1
        want.append((cell, shard))
    plan = plan_cells(Counter(keys), shards, virtual_nodes, slack)
    assert [(cell, shard) for cell, start, end, shard, _ in plan for _ in range(start, end)] == want


def test_documents_with_their_sizes_and_checksums(spark, tmp_path):
    texts = ["plain", "zwölf", "", None, "plain"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_shards(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        assert (found[i]["size"], found[i]["text_crc32"], found[i]["law"]) == (len(data) + 1, zlib.crc32(data), "rows")
    assert len({r["shard"] for r in found.values()}) == 5
