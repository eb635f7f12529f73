"""Phrases whose words stand together more often than chance, from a weighted graph of overlapping word stretches.

The graph is a de Bruijn graph: a stretch of the greatest length counted (five words) is an edge between the two
shorter stretches it overlaps. Only edges are counted. How often a shorter stretch occurs is the flow through its
node: all edges that begin with it, and those that a piece of text ended before they had their full length.

Only phrases that occur `least` times matter, and every part of such a phrase occurs as often. So words are counted
first, then pairs of frequent words, and edges only follow frequent pairs. This leaves out nothing that counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripzones.llm.hash_filter import hash_filter, may_contain
from tripzones.llm.storage import stored
from tripzones.llm.textbytes import LOWER, mix, running_hash, span_hash, text_chunks, word_spans

LONGEST = 5
#: Pairs of words are counted by 32 bits of their hash, in 1,024 blocks.
_BLOCK_SHIFT = np.uint32(22)
#: Distinct pairs that a task holds before it passes them on (12 bytes each).
_MOST_PAIRS = 4_000_000
#: Marks that end a piece of text: .,;:!? and line breaks. Words are anything else but spaces and tabs.
_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_WORD = ~_ENDS_PIECE & ~np.isin(np.arange(256), [9, 32])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For runs of documents: text bytes, word starts and ends, first row, row and hash of each word, and whether the next one follows it in its piece."""
    for batch in batches:
        languages = batch.column("lang_key").to_numpy().view(np.uint64)
        for first, _, data, offsets in text_chunks(batch, size=1 << 21):
            data = LOWER[data]
            starts, ends, firsts = word_spans(data, offsets, _WORD)
            rows = first + np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
            hashes = mix(span_hash(running_hash(data), starts, ends) ^ languages[rows])
            pieces = np.cumsum(_ENDS_PIECE[data])[starts]
            follows = np.append((pieces[1:] == pieces[:-1]) & (rows[1:] == rows[:-1]), False)[: len(starts)]
            yield batch, data, starts, ends, rows, hashes, follows


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, starts, ends, rows, hashes, _ in _words(batches):
        keys, place, n = np.unique(hashes, return_index=True, return_counts=True)
        sizes = ends[place] - starts[place]
        places = np.append(0, np.cumsum(sizes))
        text = data[np.arange(places[-1]) + np.repeat(starts[place] - places[:-1], sizes)]
        words = pa.Array.from_buffers(pa.large_string(), len(keys), [None, pa.py_buffer(places), pa.py_buffer(text)])
        yield pa.record_batch({"lang": batch.column("lang").take(pa.array(rows[place])), "key": keys.view(np.int64), "word": words.cast(pa.string()), "n": n})


def _pair_hash(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + hashes[1:])


def _summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[firsts], np.add.reduceat(n[order], firsts) if len(firsts) else n


def _pair_blocks(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Sorted keys (32 bits) and their counts, packed into a row for each block of keys."""
    blocks, firsts = np.unique(keys >> _BLOCK_SHIFT, return_index=True)
    places = pa.py_buffer((np.append(firsts, len(keys)) * 4).astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(blocks), [None, places, pa.py_buffer(x.astype(np.uint32))]) for x in (keys, n)]
    return pa.record_batch([pa.array(blocks.astype(np.int32)), *packed], names=["block", "keys", "n"])


def _frequent_keys(blocks: pa.Table, least: int) -> np.ndarray:
    """Keys that occur `least` times or more in all rows of a block."""
    keys, n = (np.frombuffer(b"".join(blocks[c].to_pylist()), np.uint32) for c in ("keys", "n"))
    keys, n = _summed(keys, n.astype(np.int64))
    return keys[n >= least]


def _edges(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(w0 .. w4, n): stretches of up to five words, followed from each word as far as all pairs in them are frequent."""
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(hash_filter(words.where(F.col("n") >= least), "key"))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for *_, hashes, follows in _words(batches):
            known = may_contain(frequent.value, hashes)
            new = (_pair_hash(hashes)[follows[:-1] & known[:-1] & known[1:]] >> np.uint64(32)).astype(np.uint32)
            new, own = np.unique(new, return_counts=True)
            keys, n = _summed(np.append(keys, new), np.append(n, own))
            if len(keys) > _MOST_PAIRS:
                yield _pair_blocks(keys, n)
                keys, n = keys[:0], n[:0]
        yield _pair_blocks(keys, n)

    def add_pairs(blocks: pa.Table) -> pa.Table:
        return pa.table({"pair": (_frequent_keys(blocks, least).astype(np.uint64) << np.uint64(32)).view(np.int64)})

    # The filter needs no more than the first bits of a pair's hash. Pairs that share them only let more edges through.
    pairs = docs.mapInArrow(count_pairs, "block int, keys binary, n binary").groupBy("block").applyInArrow(add_pairs, "pair long")
    together = context.broadcast(hash_filter(pairs, "pair"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, hashes, follows in _words(batches):
            follows[:-1] &= may_contain(together.value, _pair_hash(hashes))
            begins = np.flatnonzero(follows)
            edges = np.zeros((LONGEST, len(begins)), np.uint64)
            edges[0] = total = hashes[begins]
            on = np.arange(len(begins))
            for i in range(1, LONGEST):
                on = on[follows[begins[on] + i - 1]]
                edges[i, on] = hashes[begins[on] + i]
                total = mix(total * np.uint64(5) + edges[i])
            _, place, n = np.unique(total, return_index=True, return_counts=True)
            yield pa.record_batch({f"w{i}": edges[i, place].view(np.int64) for i in range(LONGEST)} | {"n": n})

    names = [f"w{i}" for i in range(LONGEST)]
    found = docs.mapInArrow(follow, ", ".join(f"{name} long" for name in names) + ", n long")
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def _phrase_counts(edges: DataFrame, least: int) -> DataFrame:
    """(phrase, a): the flow through every stretch of two words or more, where it is `least` or more."""
    words = F.array_remove(F.array(*(f"w{i}" for i in range(LONGEST))), 0)
    stretches = edges.select(words.alias("words"), "n").select(F.explode(F.sequence(F.lit(2), F.size("words"))).alias("k"), "words", "n")
    flow = stretches.groupBy(F.slice("words", F.lit(1), F.col("k")).alias("phrase")).agg(F.sum("n").alias("a"))
    return flow.where(F.col("a") >= least)


def mine_phrases(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The `most` best phrases of each language in `docs` (text, lang): lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line breaks; no phrase crosses pieces. A
    phrase has two to five words and occurs a >= `least` times. It is cut in two where its parts (l and r
    occurrences) explain it best among the language's n words: score is floor(1000 * a * n / (l * r)), the lowest
    of all cuts, the earliest if some are equal. A phrase that only occurs inside one longer phrase is left out:
    in the graph, both lie on a path without branches. Ranks go by score, then a, then phrase in byte order.

    Null texts count as empty, a null lang as "und". Repeated rows count as often as they occur. An empty table,
    or one without frequent phrases, gives an empty table.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("lang_key", F.xxhash64("lang"))
    words = docs.mapInArrow(_word_counts, "lang string, key long, word string, n long").groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))
    words = stored(words, "word-counts")
    phrases = stored(_phrase_counts(_edges(docs, words, least), least), "phrase-counts")

    # On a path without branches, a phrase occurs exactly as often as one that is a word longer.
    longer = phrases.where(F.size("phrase") > 2)
    inner = F.explode(F.array(F.slice("phrase", F.lit(1), F.size("phrase") - 1), F.slice("phrase", F.lit(2), F.size("phrase") - 1)))
    open_ended = phrases.join(longer.select(inner.alias("phrase"), "a"), ["phrase", "a"], "left_anti")

    parts = phrases.select(F.col("phrase").alias("part"), F.col("a").alias("f")).union(words.where(F.col("n") >= least).select(F.array("key"), "n"))
    cuts = open_ended.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    sides = cuts.select("phrase", "a", "k", F.posexplode(F.array(F.slice("phrase", F.lit(1), F.col("k")), F.slice("phrase", F.col("k") + 1, F.size("phrase")))).alias("side", "part"))
    counted = sides.join(parts, "part").groupBy("phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r")
    )
    texts = words.where(F.col("n") >= least).select("lang", "key", "word")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counted = counted.join(texts.select(F.col("key").alias("first"), "lang"), F.get("phrase", F.lit(0)) == F.col("first")).join(totals, "lang")
    # The products may pass 64 bits; decimals hold them exactly.
    score = F.expr("(1000bd * a) * cast(n as decimal(18, 0)) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = counted.withColumn("score", score).groupBy("lang", "n", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # Texts are looked up for the best phrases only, and for those as good as the last of them.
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most).drop("rank")
    spelled = (
        best.select("*", F.posexplode("phrase").alias("i", "key")).join(texts.drop("lang"), "key")
        .groupBy(*best.columns).agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
    )
    named = spelled.withColumn("phrase", F.concat_ws(" ", "words.word"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
