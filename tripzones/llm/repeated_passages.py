"""Removal of passages that occur earlier in the corpus, found by sorting suffixes across the cluster.

Every byte that lies in a string of `length` bytes which also starts earlier (in a document with a
smaller doc_id, or earlier in the same one) is removed. To keep the sorting small, each window of
`length` bytes names one of its inner grams, the one with the least hash, as its anchor. Equal windows
have equal anchors in equal places, so only suffixes that begin at an anchor take part:

1. Anchors are dealt out by hash; those that occur once in the corpus are done with.
2. Around each other anchor, the text of its windows is cut out. Tasks sort these pieces by the suffix
   from the anchor into front-coded runs and exchange the runs.
3. Each receiving task merges its runs with a loser tree. Pieces that share an anchor come out side by
   side, and their windows are compared byte for byte.

Around an anchor that occurs very often, the text may differ each time. Its pieces are taken apart into
single windows, which are dealt out by all of their bytes, so that many tasks share them.
"""

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripzones.llm.hash_filter import hash_filter, may_contain
from tripzones.llm.storage import stored
from tripzones.llm.suffix_merge import front_coded, merge_runs
from tripzones.llm.textbytes import mix, running_hash, span_hash, text_chunks

#: Positions in a window at which its anchor may begin.
_PLACES = 69
#: Marks a packed cell whose gram is known to occur again.
_KNOWN = np.int64(1 << 62)
#: Where a packed cell holds how often its gram occurs in a run of documents, and the most that fits.
_COUNT_AT, _MOST_COUNT = 47, (1 << 15) - 1
#: Pieces in one sorted run.
_RUN_PIECES = 200_000
#: A run travels compressed, as text is most of it; `size` is its length before.
_RUN = "part int, size long, run binary"
_RUN_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())), ("before", pa.list_(pa.binary())),
    *((c, pa.list_(pa.int64())) for c in ("doc", "text_key", "start")),
    ("spans", pa.list_(pa.struct([(c, pa.int64()) for c in ("doc", "text_key", "begin", "end")]))),
])


def remove_repeated_passages(docs: DataFrame, length: int = 100, most_together: int = 10_000) -> DataFrame:
    """Remove what occurs earlier, and return one row per row of `docs`.

    `docs` needs doc_id (long) and text. Returns row (a struct of all columns of `docs`, unchanged),
    kept (binary: the bytes left over, joined), n_bytes, n_removed and n_spans (runs removed).
    `length` must be 72 or more. Pieces of text around one anchor meet in one task if there are fewer than
    `most_together`, else many tasks share their windows; the result is the same.

    Null and empty texts have no bytes and keep none. Null doc_ids come last in the order, and texts
    of equal doc_id follow each other by hash. Fully repeated rows count as one document: none of
    them removes anything from the others.
    """
    if length < _PLACES + 3:
        raise ValueError(f"length must be {_PLACES + 3} or more")
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    places = stored(_repeated_anchors(texts.select("row_key", "text"), length, most_together), "repeated-anchors")
    # Repeated rows have the same cells, so a set holds no more than one row's.
    wanted = places.groupBy("row_key").agg(F.collect_set("cell").alias("cells"))

    def merge(table: pa.Table) -> pa.Table:
        return _merged_spans(table, length)

    often = places.where("often is not null").groupBy("often").agg(F.max("total").alias("total"))
    windows = _PLACES * (often.agg(F.sum("total")).first()[0] or 0)
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) + (places.count() + windows) // _RUN_PIECES
    held = docs.sparkSession.sparkContext.broadcast(hash_filter(often, "often") if windows else None)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(_sorted_runs(batches, length, parts, held.value))

    spans = (
        texts.join(wanted, "row_key")
        .select("doc_id", F.xxhash64("text").alias("text_key"), "text", "cells")
        .mapInArrow(sort, _RUN)
        .groupBy("part")
        .applyInArrow(merge, "doc long, text_key long, begin long, end long")
        .groupBy("doc", "text_key")
        .agg(F.collect_set(F.struct("begin", "end")).alias("found"))
    )
    return (
        docs.join(spans, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64(docs["text"]) == spans["text_key"]), "left")
        .select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), spans["found"])
        .select("row", F.col("row.text").alias("text"), F.col("found.begin").alias("begin"), F.col("found.end").alias("end"))
        .mapInArrow(_cut, f"row {docs.schema.simpleString()}, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def _repeated_anchors(texts: DataFrame, length: int, most: int) -> DataFrame:
    """row_key and cell (packed place of an anchor and the windows that name it) where an anchor occurs again.

    Of grams that occur `most` times or more, some rows have the gram's hash (often) and how many were counted (total).
    """
    return (
        texts.mapInArrow(partial(_anchors, length=length), "gram long, row_key long, cell long")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(partial(_occurring_again, most=most), "row_key long, cell long, often long, total long")
    )


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    gram = length - _PLACES + 1
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch):
            if len(data) < length:
                continue
            sums = running_hash(data)
            at = np.arange(len(data) - gram + 1)
            hashes = span_hash(sums, at, at + gram)
            # The place in the low half makes the first of equal hashes the least.
            least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
            for step in (1, 2, 4, 8, 16, 32, _PLACES - 64):
                least = np.minimum(least[:-step], least[step:])
            sizes = np.diff(offsets)
            starts = np.flatnonzero(np.repeat(offsets[1:], sizes)[: len(least)] - np.arange(len(least)) >= length)
            anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
            new = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else anchors
            anchor, start = anchors[new], starts[new]
            last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else start
            doc = np.searchsorted(offsets, start, "right") - 1
            cell = (anchor - offsets[doc]) << 16 | (anchor - start) << 8 | (last - start)
            # Of a gram that recurs in this run of documents, one row tells the others. The rest, known
            # to be repeats, are dealt out at random.
            grams = hashes[anchor]
            _, firsts, which, count = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
            cell |= np.where(count[which] > 1, _KNOWN, 0)
            cell[firsts] |= np.where(count > 1, np.minimum(count, _MOST_COUNT), 0) << _COUNT_AT
            rest = np.ones(len(grams), bool)
            rest[firsts] = False
            grams[rest] = mix(grams[rest] + cell[rest].astype(np.uint64))
            yield pa.record_batch({
                "gram": grams.view(np.int64), "row_key": batch.column("row_key").take(pa.array(first + doc)), "cell": cell,
            })


def _occurring_again(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rows whose gram another row has too, from rows sorted by gram. One row is carried between batches."""
    carried, carried_again, carried_total = None, False, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        own = pa.table({c: batch.column(c) for c in ("gram", "row_key", "cell")})
        table = pa.concat_tables([*([carried] if carried else []), own]).combine_chunks()
        gram, cell = table["gram"].to_numpy(), table["cell"].to_numpy()
        same = gram[1:] == gram[:-1]
        again = np.concatenate([[carried_again], same]) | np.concatenate([same, [False]]) | (cell & _KNOWN > 0)
        # How often each row's gram has occurred up to there.
        n = np.maximum(cell >> _COUNT_AT & _MOST_COUNT, 1)
        if carried:
            n[0] = carried_total
        sums, first = np.cumsum(n), np.flatnonzero(np.concatenate([[True], ~same]))
        total = sums - np.repeat(sums[first] - n[first], np.diff(first, append=len(n)))
        table = table.set_column(2, "cell", pa.array(cell & ((1 << _COUNT_AT) - 1)))
        carried, carried_again, carried_total = table.slice(table.num_rows - 1), bool(again[-1]), int(total[-1])
        yield from _marked(table.slice(0, table.num_rows - 1), total[:-1], most).filter(pa.array(again[:-1])).to_batches()
    if carried and carried_again:
        yield from _marked(carried, np.array([carried_total]), most).to_batches()


def _marked(rows: pa.Table, total: np.ndarray, most: int) -> pa.Table:
    few = total < most
    often = pa.array(mix(rows["gram"].to_numpy().view(np.uint64)).view(np.int64), mask=few)
    return pa.table({"row_key": rows["row_key"], "cell": rows["cell"], "often": often, "total": pa.array(total, mask=few)})


def _order(doc: int | None, text_key: int, start: int) -> tuple:
    return doc is None, doc or 0, text_key, start


def _are_often(text: bytes, cells: list[int], gram: int, often: np.ndarray | None) -> list[bool]:
    """Whether the gram at each cell's anchor is in the filter `often`. The few others that pass it do no harm."""
    if often is None or len(text) < gram:
        return [False] * len(cells)
    at = np.minimum(np.array(cells, np.int64) >> 16, len(text) - gram)
    return may_contain(often, mix(span_hash(running_hash(np.frombuffer(text, np.uint8)), at, at + gram))).tolist()


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int, parts: int, often: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Cut out the text around each anchor and sort it into a run for each receiving part.

    Of equal pieces in a run only the earliest is sent on; the others are known to be repeats. Pieces around
    grams that occur `often` are sent as single windows.
    """
    gram = length - _PLACES + 1
    pieces: dict[tuple[bytes, bytes], tuple] = {}
    windows: dict[bytes, tuple] = {}
    apart: dict[tuple[bytes, bytes], tuple] = {}  # pieces whose windows are in `windows`
    spans: list[dict] = []

    def repeated(doc: int | None, key: int, begin: int, size: int) -> None:
        last = spans[-1] if spans else None
        if last and last["doc"] == doc and last["text_key"] == key and last["begin"] <= begin <= last["end"]:
            last["end"] = max(last["end"], begin + size)
        else:
            spans.append({"doc": doc, "text_key": key, "begin": begin, "end": begin + size})

    def add(known: dict, piece: tuple[bytes, bytes] | bytes, own: tuple, size: int) -> bool:
        """Keep the earliest of equal pieces. False if an earlier one than `own` was there."""
        other = known.setdefault(piece, own)
        if other == own:
            return True
        first = _order(*own) < _order(*other)
        if first:
            known[piece], own = own, other
        repeated(*own, size)
        return first

    for batch in batches:
        ids, keys, texts, cells = (batch.column(c) for c in ("doc_id", "text_key", "text", "cells"))
        for i in range(batch.num_rows):
            doc, key, text = ids[i].as_py(), keys[i].as_py(), texts[i].as_py()
            text = text.encode() if text else b""
            places = sorted(cells[i].as_py())
            for cell, single in zip(places, _are_often(text, places, gram, often), strict=True):
                anchor = cell >> 16
                start, last = anchor - (cell >> 8 & 255), anchor - (cell >> 8 & 255) + (cell & 255)
                if last + length > len(text):
                    continue  # of another row with the same hash
                piece, own = (text[anchor : last + length], text[start:anchor]), (doc, key, start)
                if add(apart if single else pieces, piece, own, last + length - start) and single:
                    for begin in range(start, last + 1):
                        add(windows, text[begin : begin + length], (doc, key, begin), length)
            if max(len(pieces) + len(windows), len(apart), len(spans)) >= _RUN_PIECES:
                yield from _runs(pieces, windows, spans, gram, parts)
                for held in (pieces, windows, apart, spans):
                    held.clear()
    yield from _runs(pieces, windows, spans, gram, parts)


def _runs(pieces: dict, windows: dict, spans: list, gram: int, parts: int) -> Iterator[pa.RecordBatch]:
    dealt: dict[tuple[int, bool], list] = {}
    for piece in sorted(pieces):
        dealt.setdefault((crc32(piece[0][:gram]) % parts, False), []).append((piece, pieces[piece]))
    for window in sorted(windows):
        dealt.setdefault((crc32(window) % parts, True), []).append(((window, b""), windows[window]))
    rows = []
    for (part, _), own in dealt.items():
        shared, rest = front_coded([suffix for (suffix, _), _ in own])
        doc, key, start = zip(*(place for _, place in own), strict=True)
        rows.append({"part": part, "shared": shared, "rest": rest, "before": [before for (_, before), _ in own], "doc": doc, "text_key": key, "start": start})
    for i in range(0, len(spans), 4096):
        rows.append({"part": spans[i]["begin"] % parts, "spans": spans[i : i + 4096]})
    for i in range(0, len(rows), 256):
        yield pa.RecordBatch.from_pylist(rows[i : i + 256], _RUN_SCHEMA)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each run on its own."""
    codec = pa.Codec("zstd", 6)
    for batch in batches:
        runs = [batch.slice(i, 1).serialize() for i in range(batch.num_rows)]
        yield pa.record_batch({
            "part": batch.column("part"), "size": pa.array([run.size for run in runs], pa.int64()),
            "run": pa.array([codec.compress(run, asbytes=True) for run in runs], pa.binary()),
        })


def _merged_spans(table: pa.Table, length: int) -> pa.Table:
    """Merge one part's runs and list the stretches that occur earlier."""
    gram = length - _PLACES + 1
    runs, found = [], {"doc": [], "text_key": [], "begin": [], "end": []}
    for size, run in zip(table["size"].to_pylist(), table["run"], strict=True):
        row = pa.ipc.read_record_batch(pa.decompress(run.as_buffer(), size, "zstd"), _RUN_SCHEMA).to_pylist()[0]
        if row["spans"] is not None:
            for span in row["spans"]:
                for name, values in found.items():
                    values.append(span[name])
        else:
            runs.append((row["shared"], row["rest"], list(zip(row["before"], row["doc"], row["text_key"], row["start"], strict=True))))
    group: list[tuple] = []
    for shared, suffix, (before, *own) in merge_runs(runs):
        if shared < gram and group:
            _compare_windows(group, length, found)
            group = []
        group.append((_order(*own), own, before + suffix))
    _compare_windows(group, length, found)
    return pa.table(found, schema=pa.schema([(c, pa.int64()) for c in found]))


def _compare_windows(group: list[tuple], length: int, found: dict[str, list]) -> None:
    """Add the stretches of each piece whose windows an earlier piece of the group has as well."""
    if len(group) < 2:
        return
    group.sort()
    seen: set[bytes] = set()
    last = None
    for order, (doc, key, start), text in group:
        if order == last:
            continue
        last, begin = order, None
        for i in range(len(text) - length + 2):
            window = text[i : i + length]
            known = len(window) == length and window in seen
            if known and begin is None:
                begin = i
            elif not known:
                if begin is not None:
                    for name, value in zip(found, (doc, key, start + begin, start + i - 1 + length), strict=True):
                        found[name].append(value)
                    begin = None
                if len(window) == length:
                    seen.add(window)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, sizes, removed, runs = [], [], [], []
        for text, begins, ends in zip(*(batch.column(c) for c in ("text", "begin", "end")), strict=True):
            text = (text.as_py() or "").encode()
            parts, at, n = [], 0, 0
            for begin, end in sorted(zip(begins.as_py() or (), ends.as_py() or (), strict=True)):
                if begin > at or not n:
                    parts.append(text[at:begin])
                    n += 1
                at = max(at, end)
            parts.append(text[at:])
            kept.append(b"".join(parts))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.record_batch({
            "row": batch.column("row"), "kept": pa.array(kept, pa.binary()),
            **{c: pa.array(x, pa.int64()) for c, x in (("n_bytes", sizes), ("n_removed", removed), ("n_spans", runs))},
        })
