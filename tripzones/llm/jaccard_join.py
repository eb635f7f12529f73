"""Exact similarity join of documents on their word shingles, and the groups that its links form.

Two documents link when their sets of shingles have a Jaccard similarity of `percent` / 100 or more.
Each set is ordered with the corpus's common shingles last, and only its first few shingles (its
prefix) are indexed: sets that link must share one of those. The index lists are worked through in
two steps, so that a group of thousands of near copies never has all its pairs made:

1. Each list has one set as its pivot. Every set is compared with the pivot that it shares most lists
   with. The links found join most groups of near copies already.
2. Other pairs of a list are compared only if they are still in different groups. Lists are
   cut into blocks by set size, and blocks that can't match are skipped, as are pairs whose position
   in the list leaves too few shingles to share. What a pair's sets have in common with their pivot
   bounds their own similarity (Jaccard distance obeys the triangle inequality), so answers already
   computed for a similar set rule out most other pairs without looking at them.

Documents with equal sets are one node throughout. Shingles and sets are held as 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm.components import connected_components
from tripzones.llm.hash_filter import hash_filter, may_contain
from tripzones.llm.storage import stored
from tripzones.llm.textbytes import (
    LOWER, NOT_BLANK, running_hash, shingle_hash, span_hash, text_chunks, word_spans,
)

#: Most shingles that are ranked by how common they are; the others are ordered by hash.
RANKED_SHINGLES = 1_000_000
_BLOCK_BYTES = 1 << 24


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link similar documents and return each document's group.

    `docs` needs doc_id (long) and text; other columns are ignored. Returns one row per row of `docs`:
    doc_id, row_key (a hash of doc_id and text), n_shingles, component_id (the smallest doc_id reachable
    by links) and is_first (true for one document, by doc_id and row_key, of each group; fully repeated
    rows are all marked).

    A text with fewer than `words` words is one shingle. Documents without words, empty and null texts
    have no shingles and link with nothing: each is a group of its own. Null doc_ids sort last.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, words))
    sets = stored(
        docs.mapInArrow(
            partial(_prefixes, words=words, percent=percent, common=common),
            "doc_id long, row_key long, n_shingles long, node long, prefix array<long>, profile array<smallint>",
        ),
        "shingle-prefixes",
    )
    indexed = sets.where("prefix is not null")
    nodes = stored(indexed.groupBy("node").agg(F.min(F.struct("row_key", "profile")).alias("x")).select("node", "x.*"), "nodes")
    postings = (
        indexed.select("node", F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "shingle"))
        .repartition("shingle")
        .sortWithinPartitions("shingle", "place", "node")
        .mapInArrow(_with_pivot, "shingle long, node long, size long, place long, pivot long, pivot_size long, pivot_place long")
    )
    postings = stored(postings, "shared-shingles")

    near_pivot = stored(
        postings.where(_can_link("size", "place", "pivot_size", "pivot_place", percent)).groupBy("node", "pivot").count(), "pivot-pairs"
    )
    nearest = near_pivot.groupBy("node").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("pivot"))
    compared = _compare(nearest.select(F.col("pivot").alias("a"), F.col("node").alias("b")), nodes, docs, words, percent)
    links = compared.where(_links(percent)).select("a", "b")
    groups = connected_components(links)
    others = _apart(near_pivot.select(F.col("pivot").alias("a"), F.col("node").alias("b")), groups).join(compared, ["a", "b"], "left_anti")
    rest = others.union(_pairs_between_groups(postings, nodes, groups, compared, percent))
    rest = _compare(rest, nodes, docs, words, percent).where(_links(percent)).select("a", "b")
    if not rest.isEmpty():
        groups = connected_components(links.union(rest))
    return _label(sets, groups)


def _links(percent: int):
    return F.expr(f"100 * shared >= {percent} * (a_size + b_size - shared)")


def _can_link(size: str, place: str, other_size: str, other_place: str, percent: int):
    """Sizes are close enough, and after their first common shingle both sets have enough left to share."""
    return F.expr(
        f"100 * least({size}, {other_size}) >= {percent} * greatest({size}, {other_size}) and "
        f"{100 + percent} * least({size} - {place}, {other_size} - {other_place}) >= {percent} * ({size} + {other_size})"
    )


def _hashed_shingles(batch: pa.RecordBatch, words: int, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, shingle hashes of a run of documents, and a (start, end) row for each document's."""
    for first, _, data, offsets in text_chunks(batch, size=size):
        data = LOWER[data]
        starts, ends, begins = word_spans(data, offsets, NOT_BLANK)
        hashes = span_hash(running_hash(data), starts, ends)
        shingles, count = shingle_hash(hashes, words), np.diff(begins)
        short = np.flatnonzero((count > 0) & (count < words))
        alone = [shingle_hash(hashes[begins[i] : begins[i + 1]], int(count[i])) for i in short]
        spans = np.stack([begins[:-1], begins[:-1] + np.maximum(count - words + 1, 0)], 1)
        spans[short, 0] = len(shingles) + np.arange(len(short))
        spans[short, 1] = spans[short, 0] + 1
        yield first, np.concatenate([shingles, *alone]), spans


def _common_shingles(docs: DataFrame, words: int, least: int = 4) -> np.ndarray:
    """Shingles that occur again and again within single tasks, rarest first: at most RANKED_SHINGLES.

    The order decides only how short the index lists are. Any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, shingles, _ in _hashed_shingles(batch, words, 1 << 20):
                held.append(shingles)
                size += len(shingles)
                if size * 8 > _BLOCK_BYTES:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"shingle": shingles[n >= least].view(np.int64), "n": n[n >= least]})

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(RANKED_SHINGLES).select("shingle").toArrow()
    return top["shingle"].to_numpy()[::-1].view(np.uint64).copy()


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, common) -> Iterator[pa.RecordBatch]:
    """Each document's set size, set hash and prefix; the prefix only where a task first meets a set."""
    ranked = common.value
    order = np.argsort(ranked)
    sorted_common = ranked[order]
    met: set[int] = set()
    for batch in batches:
        sizes, nodes, prefixes, profiles = [], [], [], []
        for _, shingles, spans in _hashed_shingles(batch, words, 1 << 20):
            keys = shingles >> np.uint64(1)
            if len(sorted_common):
                at = np.minimum(np.searchsorted(sorted_common, shingles), len(sorted_common) - 1)
                known = sorted_common[at] == shingles
                keys[known] = order[at[known]].astype(np.uint64) | np.uint64(1 << 63)
            for start, end in spans.tolist():
                own, at = np.unique(keys[start:end], return_index=True)
                sizes.append(len(own))
                own = shingles[start:end][at]
                node = int(own.sum(keepdims=True).view(np.int64)[0]) if len(own) else None
                nodes.append(node)
                new = node is not None and node not in met
                if new:
                    met.add(node)
                prefixes.append(own[: len(own) - (percent * len(own) + 99) // 100 + 1].view(np.int64) if new else None)
                profiles.append(_profile(own) if new else None)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
            "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())), "profile": pa.array(profiles, pa.list_(pa.int16())),
        })


def _profile(shingles: np.ndarray) -> np.ndarray | None:
    """How many shingles begin with each byte; None if a count is too large for the column."""
    count = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=256)
    return count.astype(np.int16) if count.max() < 1 << 15 else None


def _with_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle, place and node, each list's sets beyond its first, beside that first one.

    Lists are read as a stream; only the last one's first set is carried from batch to batch.
    """
    pivot = last = None
    for batch in batches:
        shingle, node, size, place = (batch.column(c).to_numpy() for c in ("shingle", "node", "size", "place"))
        if not len(shingle):
            continue
        if pivot is not None:
            shingle, node, size, place = (np.concatenate([[p], x]) for p, x in zip(pivot, (shingle, node, size, place), strict=True))
        new = np.concatenate([[True], shingle[1:] != shingle[:-1]])
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        again = np.concatenate([[True], (node[1:] == node[:-1]) & ~new[1:]])
        again[0] = True
        keep = np.flatnonzero(~new & ~again & (node != node[first]))
        if last is not None and len(keep) and (shingle[keep[0]], node[keep[0]]) == last:
            keep = keep[1:]
        head = first[-1]
        pivot = (shingle[head], node[head], size[head], place[head])
        last = (shingle[-1], node[-1])
        yield pa.record_batch({
            "shingle": shingle[keep], "node": node[keep], "size": size[keep], "place": place[keep].astype(np.int64),
            "pivot": node[first[keep]], "pivot_size": size[first[keep]], "pivot_place": place[first[keep]].astype(np.int64),
        })


def _compare(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For each distinct pair a, b that may link: both set sizes and how many shingles they share.

    A set's profile counts its shingles by the first byte of their hashes. Two sets can't share more
    than the lesser count in each place, which rules out most pairs before any full set is built.
    """
    one, two = (nodes.select(F.col("node").alias(c), F.col("profile").alias(f"{c}_profile")) for c in "ab")
    likely = pairs.distinct().join(one, "a").join(two, "b").where(
        "a_profile is null or b_profile is null or "
        f"{100 + percent}L * aggregate(zip_with(a_profile, b_profile, (x, y) -> least(x, y)), 0L, (s, x) -> s + x) >= "
        f"{percent}L * (aggregate(a_profile, 0L, (s, x) -> s + x) + aggregate(b_profile, 0L, (s, x) -> s + x))"
    )
    likely = stored(likely.select("a", "b"), "likely-pairs")
    if likely.isEmpty():
        return likely.select("a", "b", *(F.lit(0).cast("long").alias(c) for c in ("a_size", "b_size", "shared")))
    members = stored(_full_sets(docs, nodes, likely, words), "shingle-sets")
    one, two = (members.select(F.col("node").alias(c), F.col("members").alias(f"{c}_members")) for c in "ab")
    return stored(
        likely.join(one, "a").join(two, "b").select(
            "a", "b", F.size("a_members").cast("long").alias("a_size"), F.size("b_members").cast("long").alias("b_size"),
            F.size(F.array_intersect("a_members", "b_members")).cast("long").alias("shared"),
        ),
        "compared-pairs",
    )


def _full_sets(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """node and members of every set in `pairs`, each built from one document that has it."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node")
    wanted = nodes.join(wanted, "node").select("node", "row_key")
    bits = docs.sparkSession.sparkContext.broadcast(hash_filter(wanted, "row_key"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(bits.value, batch.column("row_key").to_numpy().view(np.uint64))))
            members = [np.unique(shingles[a:b]).view(np.int64) for _, shingles, spans in _hashed_shingles(batch, words, 1 << 20) for a, b in spans.tolist()]
            yield pa.record_batch({"row_key": batch.column("row_key"), "members": pa.array(members, pa.list_(pa.int64()))})

    built = docs.select("row_key", "text").mapInArrow(build, "row_key long, members array<long>")
    return built.join(wanted, "row_key").groupBy("node").agg(F.first("members").alias("members"))


def _apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs a, b that are in different groups."""
    one, two = (groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in "ab")
    apart = F.coalesce("a_group", "a") != F.coalesce("b_group", "b")
    return pairs.join(one, "a", "left").join(two, "b", "left").where(apart).select("a", "b")


def _parities(profile: str) -> list:
    """Four numbers whose 256 bits tell whether each count of a profile is odd."""
    return [F.expr(f"aggregate(slice({profile}, {64 * i + 1}, 64), 0L, (s, x) -> shiftleft(s, 1) | (x & 1))").alias(f"odd{i}") for i in range(4)]


def _pairs_between_groups(postings: DataFrame, nodes: DataFrame, groups: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """Pairs of a list's sets, neither its pivot, that may link and are in different groups so far.

    A shingle that only one of two sets has changes one parity of their profiles. So the sets differ in at
    least as many shingles as parities, which rules out many pairs of sets that are alike but don't link.
    """
    distance = (1 - F.try_divide("shared", F.col("a_size") + F.col("b_size") - F.col("shared"))).alias("distance")
    known = compared.select(F.col("a").alias("pivot"), F.col("b").alias("node"), distance)
    rows = (
        postings.join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
        .withColumn("block", F.floor(F.log("size") / F.log(F.lit(100 / percent)) + 1e-9))
    )
    open_lists = rows.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    rows = rows.join(open_lists.select("shingle"), "shingle").join(known, ["pivot", "node"], "left").select(
        "shingle", "node", "size", "place", "component", "block", "distance"
    ).join(nodes.select("node", *_parities("profile")), "node")
    unlike = " + ".join(f"bit_count(s.odd{i} ^ l.odd{i})" for i in range(4))
    smaller = rows.withColumn("block", F.explode(F.array("block", F.col("block") + 1)))
    return (
        smaller.alias("s").join(rows.alias("l"), ["shingle", "block"])
        .where("s.component <> l.component and (s.size < l.size or s.size = l.size and s.node < l.node)")
        .where(_can_link("s.size", "s.place", "l.size", "l.place", percent))
        .where(f"coalesce(abs(s.distance - l.distance), 0) <= {1 - percent / 100} + 1e-9")
        .where(f"coalesce({unlike}, 0) * {100 + percent}L <= {100 - percent}L * (s.size + l.size)")
        .select(F.least("s.node", "l.node").alias("a"), F.greatest("s.node", "l.node").alias("b"))
    )


def _label(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Turn groups of nodes into the smallest document of each group, and give it to every document."""
    rank = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key")
    nodes = sets.where("node is not null").groupBy("node").agg(F.min(rank).alias("first"))
    nodes = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    firsts = nodes.groupBy("component").agg(F.min("first").alias("first"))
    nodes = nodes.select("node", "component").join(firsts, "component").select("node", "first")
    own = F.coalesce("first", rank)
    return sets.join(nodes, "node", "left").select(
        "doc_id", "row_key", "n_shingles", own["doc_id"].alias("component_id"), (own == rank).alias("is_first")
    )
