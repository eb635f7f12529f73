"""Similar documents, repeated passages and benchmark items against brute force, odd rows included."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tripzones.llm.decontamination import find_benchmark_items
from tripzones.llm.hash_filter import hash_filter
from tripzones.llm.jaccard_join import jaccard_groups
from tripzones.llm.repeated_passages import _anchors, _occurring_again, _packed, _sorted_runs, remove_repeated_passages


def _texts(seed=1):
    """Made-up texts: near copies, shared passages, repeated rows, empty, null, short and long ones."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = [pick.choice(words) for _ in range(120)]
    rows = [(i, " ".join(pick.choice(words) for _ in range(80))) for i in range(20)]
    for i in range(20, 60):
        own = list(base)
        for _ in range(pick.randrange(8)):
            own[pick.randrange(len(own))] = pick.choice(words)
        rows.append((i, " ".join(own)))
    passage = " ".join(pick.choice(words) for _ in range(40))
    rows += [(i, f"{i} {passage} été{i}") for i in range(60, 70)]
    rows += [(70, None), (71, ""), (72, " \n "), (73, "One two"), (74, "one TWO"), (75, "a" * 1000), (None, "of no id"), (76, " ".join(base * 30))]
    return [*rows, rows[25], rows[25]]


def _shingles(text):
    low = (text or "").translate({i: i + 32 for i in range(65, 91)}).split()
    return {tuple(low[i : i + 5]) for i in range(max(1, len(low) - 4))} if low else set()


def test_groups_are_those_of_all_pairs(docs):
    rows = _texts()
    sets = [_shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if x == old else x for x in group]
    least = {g: min((rows[i][0] for i, x in enumerate(group) if x == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((rows[i][0], len(sets[i]), least[g]) for i, g in enumerate(group)), key=str)
    got = jaccard_groups(docs(rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want


@pytest.mark.parametrize("most_together", [10_000, 5])
def test_passages_are_removed_where_they_occur_again(docs, most_together):
    rows = _texts(2)
    seen, want = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        want[i] = bytes(x for x, y in zip(data, gone, strict=True) if not y)
    got = remove_repeated_passages(docs(rows), most_together=most_together).select("row.doc_id", "kept", "n_bytes", "n_removed", "row.spans").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.kept == want[r.doc_id] and r.n_removed == r.n_bytes - len(r.kept) and r.spans == "y"


@pytest.mark.parametrize("repeated", [False, True])
def test_one_doc_id_in_many_rows(docs, repeated):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(7, "alike" + passage if repeated else f"{i * i}:{passage}:{i}") for i in range(1500)]
    removed = sorted(r.n_removed for r in remove_repeated_passages(docs(rows)).collect())
    # Repeated rows take nothing from each other; of different texts, one keeps the passage.
    assert len(removed) == 1500 and removed[0] == 0
    assert removed[-1] == 0 if repeated else removed[1] >= len(passage)


def test_many_tasks_share_the_pieces_of_a_frequent_passage(spark):
    pick = random.Random(4)
    word = lambda n: "".join(pick.choices("abcdefghij", k=n))
    passage = word(60)
    texts = pa.record_batch({"row_key": pa.array(range(400)), "text": [word(80) + passage + word(80) for _ in range(400)]})
    anchors = pa.Table.from_batches(_anchors(iter([texts]), 100)).sort_by("gram")
    again = pa.Table.from_batches(_occurring_again(iter(anchors.to_batches(max_chunksize=50)), most=100))
    cells = again.group_by("row_key").aggregate([("cell", "list")]).sort_by("row_key")
    own = texts.take(cells["row_key"].combine_chunks())
    rows = pa.record_batch({"doc_id": own["row_key"], "text_key": own["row_key"], "text": own["text"], "cells": cells["cell_list"].combine_chunks()})
    sizes = Counter()
    often = hash_filter(spark.createDataFrame([(x,) for x in again["often"].drop_null().unique().to_pylist()], "often long"), "often")
    for run in _sorted_runs(iter([rows]), 100, 16, often):
        for row in run.to_pylist():
            sizes[row["part"]] += len(row["before"] or ())
    assert len(sizes) == 16 and max(sizes.values()) < 2 * sum(sizes.values()) / 16


def test_runs_travel_compressed():
    text = " ".join(random.Random(5).choices(["words", "that", "come", "again"], k=2000))
    rows = pa.record_batch({"doc_id": [1], "text_key": [1], "text": [text], "cells": [[place << 16 for place in range(0, 5000, 100)]]})
    packed = pa.Table.from_batches(_packed(_sorted_runs(iter([rows]), 100, 1, None)))
    assert 5000 < sum(packed["size"].to_pylist()) > 2 * sum(map(len, packed["run"].to_pylist()))


def test_benchmark_items_are_found_word_for_word(spark, docs):
    item = " ".join(f"item{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (4, ""), (5, item.upper())], "item_id long, text string")
    rows = [(1, f"before {item}, after"), (2, " ".join(item.split()[:12])), (3, "a Tiny; item " * 2), (4, None), (5, "clean"), (5, "clean")]
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_benchmark_items(docs(rows), benchmark).collect())
    assert got == [
        (1, 22, 20, ["1", "5"], True), (2, 12, 0, [], False), (3, 6, 4, ["2"], True), (4, 0, 0, [], False), (5, 1, 0, [], False), (5, 1, 0, [], False),
    ]


def test_empty_tables_stay_empty(spark, docs):
    none = docs([]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert jaccard_groups(none).count() == remove_repeated_passages(none).count() == find_benchmark_items(none, benchmark).count() == 0
