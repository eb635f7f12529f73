"""Finds benchmark items inside documents with a prefix-filtered set join.

An item's windows are its runs of `window` consecutive words (the whole item, if it is shorter). A
window lies in a document only if all its word shingles do, so one shingle is enough to find it by:
the one that is rarest in the corpus. Only document words at such a shingle are joined with the
windows; a window's length and the shingle's place in it must fit the document, and then all words
are compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm.hash_filter import hash_filter, may_contain
from tripzones.llm.storage import stored
from tripzones.llm.textbytes import ALPHANUMERIC, LOWER, running_hash, shingle_hash, span_hash, text_chunks, word_spans

_SHINGLE = 3


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5) -> DataFrame:
    """Report, for each row of `docs`, how many of its words lie in windows of benchmark items.

    `docs` needs doc_id (long) and text, `benchmark` item_id and text; other columns are ignored.
    Words are runs of digits, letters a-z (A-Z are lower-cased) and characters beyond ASCII. Returns
    doc_id, text_key (hash of the text), n_words, n_hit, items (ids as sorted strings) and
    contaminated: `min_percent` of the words or more, and at least one, are hit.

    Null and empty texts have no words: such documents are clean, and such items occur nowhere. Items
    without an id still count towards n_hit. An empty benchmark leaves all documents clean.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    windows = stored(benchmark.select("item_id", "text").mapInArrow(_item_windows(window), "item_id string, words array<string>, shingles array<long>"), "item-windows")
    distinct = windows.dropDuplicates(["words"]).select(F.xxhash64("words").alias("window"), "words", "shingles")
    shingles = distinct.select("window", "words", F.posexplode("shingles").alias("offset", "shingle"))

    lengths = sorted({min(_SHINGLE, x.n) for x in windows.select(F.least(F.size("words"), F.lit(_SHINGLE)).alias("n")).distinct().collect()})
    used = docs.sparkSession.sparkContext.broadcast(hash_filter(shingles, "shingle"))
    counts = texts.select("text").mapInArrow(_counted(used, lengths), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct(F.coalesce("n", F.lit(0)), "shingle", "offset"))
    prefixes = stored(
        shingles.join(counts, "shingle", "left").groupBy("window").agg(rarest.alias("rarest"), F.first("words").alias("window_words"))
        .select("window", "window_words", "rarest.*"),
        "window-prefixes",
    )

    joined = docs.sparkSession.sparkContext.broadcast(hash_filter(prefixes, "shingle"))
    found = stored(
        texts.mapInArrow(
            _candidates(joined, lengths, window),
            "doc_id long, text_key long, n_words long, places array<struct<shingle:long,place:long,lead:long,around:array<string>>>",
        ),
        "candidate-places",
    )
    start = F.col("place") - F.col("offset")
    size = F.size("window_words")
    hits = (
        found.where("size(places) > 0").select("doc_id", "text_key", "n_words", F.inline("places"))
        .join(prefixes, "shingle")
        .where((start >= 0) & (start + size <= F.col("n_words")))
        .where(F.slice("around", (F.col("lead") - F.col("offset") + 1).cast("int"), size) == F.col("window_words"))
        .select("doc_id", "text_key", "window", start.alias("start"), (start + size).alias("end"))
    )
    hits = stored(hits.distinct(), "window-hits")
    document = ["doc_id", "text_key"]
    words_hit = hits.groupBy(*document).agg(
        F.expr(
            "aggregate(array_sort(collect_set(struct(start, end))), struct(0L as n, 0L as upto), (a, x) -> "
            "struct(a.n + greatest(0L, x.end - greatest(x.start, a.upto)) as n, greatest(a.upto, x.end) as upto)).n"
        ).alias("n_hit")
    )
    owners = windows.select(F.xxhash64("words").alias("window"), "item_id").distinct()
    items = hits.select(*document, "window").distinct().join(owners, "window").groupBy(*document).agg(
        F.array_sort(F.collect_set("item_id")).alias("items")
    )
    report = words_hit.join(items, (words_hit.text_key == items.text_key) & words_hit.doc_id.eqNullSafe(items.doc_id)).select(
        words_hit.doc_id.alias("doc"), words_hit.text_key.alias("key"), "n_hit", "items"
    )
    return (
        found.select(*document, "n_words")
        .join(report, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("doc")), "left")
        .select(*document, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
        .withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {min_percent} * n_words"))
    )


def _words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Lower-cased bytes, word starts, ends and hashes, and where each document's words begin."""
    for _, _, data, offsets in text_chunks(batch):
        data = LOWER[data]
        starts, ends, begins = word_spans(data, offsets, ALPHANUMERIC)
        yield data, starts, ends, span_hash(running_hash(data), starts, ends), begins


def _decoded(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    return [data[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _item_windows(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, words, shingles, row = [], [], [], 0
            names = batch.column("item_id").cast(pa.string()).to_pylist()
            for data, starts, ends, hashes, begins in _words(batch):
                for first, end in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True):
                    for i in range(first, max(first + 1, end - window + 1) if end > first else first):
                        stop = min(end, i + window)
                        ids.append(names[row])
                        words.append(_decoded(data, starts[i:stop], ends[i:stop]))
                        shingles.append(shingle_hash(hashes[i:stop], min(_SHINGLE, stop - i)).view(np.int64))
                    row += 1
            yield pa.record_batch({"item_id": pa.array(ids, pa.string()), "words": pa.array(words, pa.list_(pa.string())), "shingles": pa.array(shingles, pa.list_(pa.int64()))})

    return cut


def _matching(bits: np.ndarray, hashes: np.ndarray, begins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the shingles of `n` words that the filter knows and that end in their document."""
    shingles = shingle_hash(hashes, n)
    places = np.flatnonzero(may_contain(bits, shingles))
    ends = begins[np.searchsorted(begins, places, "right")]
    places = places[places + n <= ends]
    return places, shingles[places]


def _counted(bits, lengths: list[int]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_matching(bits.value, hashes, begins, n)[1] for *_, hashes, begins in _words(batch) for n in lengths]
            shingles, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.record_batch({"shingle": shingles.view(np.int64), "n": n})

    return count


def _candidates(bits, lengths: list[int], window: int):
    kind = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int64()), ("lead", pa.int64()), ("around", pa.list_(pa.string()))]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, places = [], []
            for data, starts, ends, hashes, begins in _words(batch):
                n_words.append(np.diff(begins))
                own: list[list[dict]] = [[] for _ in begins[1:]]
                for n in lengths:
                    at, shingles = _matching(bits.value, hashes, begins, n)
                    docs = np.searchsorted(begins, at, "right") - 1
                    for i, doc, shingle in zip(at.tolist(), docs.tolist(), shingles.view(np.int64).tolist(), strict=True):
                        first, stop = max(begins[doc], i - window + 1), min(begins[doc + 1], i + window)
                        own[doc].append({"shingle": shingle, "place": i - int(begins[doc]), "lead": i - int(first), "around": _decoded(data, starts[first:stop], ends[first:stop])})
                places += own
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_words": np.concatenate([np.zeros(0, np.int64), *n_words]), "places": pa.array(places, kind),
            })

    return find
