"""Stretches that repeat the same words over and over, and texts with one copy left of each.

Squares (a stretch followed by itself) are caught by blocks of a power-of-two number of words. A catcher of
size s begins at every s/2-th word, holds the s words there, and waits for their first return within the next
s words. How far away they return is the smallest period of a repetition around them, so each catcher compares
suffixes for one period only. The squares that catchers of all sizes report merge into runs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripzones.llm.textbytes import NOT_BLANK, running_hash, span_hash, text_chunks, word_spans

#: A run holds its period at least this many times, and at least so many words.
LEAST_COPIES, LEAST_WORDS = 4, 6
RUNS_TYPE = "array<struct<start: long, length: long, period: long>>"


def _agreement(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, direction: int) -> np.ndarray:
    """How many words from `a` on equal those from `b` on (direction 1), or before them (-1), up to `most`."""
    found = np.zeros(len(a), np.int64)
    for bit in reversed(range(int(most.max(initial=0)).bit_length())):
        open_ = np.flatnonzero(found + (1 << bit) <= most)
        x, y = a[open_] + direction * found[open_], b[open_] + direction * found[open_]
        if direction < 0:
            x, y = x - (1 << bit), y - (1 << bit)
        same = span_hash(sums, x, x + (1 << bit)) == span_hash(sums, y, y + (1 << bit))
        found[open_[same]] += 1 << bit
    return found


def find_runs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Start, period and length (a row each) of all runs in the word hashes `words`, by start, then period.

    `firsts` holds where each document's words begin and, last, where they end. No run crosses documents.
    """
    begins, ends = (np.repeat(x, np.diff(firsts)) for x in (firsts[:-1], firsts[1:]))
    sums = running_hash(words)
    squares = [np.zeros((2, 0), np.int64)]
    live, size = np.arange(len(words)), 1
    while len(live):
        # Equal words in different documents get different names.
        names = span_hash(sums, live, live + size) ^ (begins[live].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(names, kind="stable")
        place, names = live[order], names[order]
        again = names[1:] == names[:-1]
        distance = np.diff(place)
        caught = again & (distance <= size) & (place[:-1] % max(size // 2, 1) == 0)
        squares.append(np.stack([place[:-1][caught], distance[caught]]))
        # Words that occur once in a document begin no longer stretch that occurs twice.
        live = np.sort(place[np.append(again, False) | np.append(False, again)]) if len(again) else live[:0]
        size *= 2
        # The periods that this size can find are longer than half of it.
        live = live[(live + size <= ends[live]) & (ends[live] - begins[live] > LEAST_COPIES * size // 2)]
    place, period = np.concatenate(squares, axis=1)
    after = _agreement(sums, place, place + period, ends[place] - place - period, 1)
    before = _agreement(sums, place, place + period, place - begins[place], -1)
    runs = np.unique(np.stack([place - before, period, before + after + period]), axis=1)
    return runs[:, runs[2] >= np.maximum(LEAST_WORDS, LEAST_COPIES * runs[1])]


def _collapsed(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, firsts: np.ndarray, dropped: np.ndarray) -> pa.Array:
    """Each document's words that are not `dropped`, with one space between them."""
    kept = NOT_BLANK[data]
    if dropped.any():
        change = np.zeros(len(data) + 1, np.int8)
        change[starts[dropped]] += 1
        change[ends[dropped]] -= 1
        kept &= np.cumsum(change[:-1], dtype=np.int8) == 0
    words = np.flatnonzero(~dropped)
    # All but the first word left of a document bring along the blank before them.
    later = np.append(False, np.diff(np.searchsorted(firsts, words, "right")) == 0) if len(words) else np.zeros(0, bool)
    kept[starts[words[later]] - 1] = True
    text = np.where(NOT_BLANK[data], data, 32).astype(np.uint8)[kept]
    places = np.append(0, np.cumsum(kept))[offsets].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(text)]).cast(pa.string())


def collapse_repeats(docs: DataFrame) -> DataFrame:
    """Replace text by n_words, runs and collapsed; other columns stay as they are.

    Words are anything but blanks, compared exactly and numbered from 0. A run is a longest stretch whose words
    repeat with a smallest `period`, four times or more and over six words or more; `runs` lists all of them by
    start, then period, also where they overlap. `collapsed` leaves out words that a run holds after its first
    `period` words, and has one space between words. A null text counts as empty: no runs, and an empty text.
    Repeated rows are all kept, and an empty table gives an empty table. A text is judged as a whole, so memory
    grows with the longest one: some 20 times its length.
    """
    others = docs.drop("text", "n_words", "runs", "collapsed")
    names = others.columns

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                starts, ends, firsts = word_spans(data, offsets, NOT_BLANK)
                start, period, length = find_runs(span_hash(running_hash(data), starts, ends), firsts)
                change = np.zeros(len(starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                cuts = np.searchsorted(start, firsts)
                own = np.repeat(firsts[:-1], np.diff(cuts))
                runs = pa.StructArray.from_arrays([pa.array(start - own), pa.array(length), pa.array(period)], ["start", "length", "period"])
                found = [
                    pa.array(np.diff(firsts).astype(np.int64)), pa.ListArray.from_arrays(cuts.astype(np.int32), runs),
                    _collapsed(data, offsets, starts, ends, firsts, np.cumsum(change[:-1]) > 0),
                ]
                columns = [batch.column(name).slice(first, end - first) for name in names]
                yield pa.RecordBatch.from_arrays([*columns, *found], names=[*names, "n_words", "runs", "collapsed"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema), "n_words long", f"runs {RUNS_TYPE}", "collapsed string"])
    return docs.select(*names, "text").mapInArrow(collapse, schema)
