"""Token ids of documents in compressed files, by grammar (Re-Pair).

Documents are encoded in ascending doc_id order and cut into shards of a few million ids. In each
shard, the most frequent pair of neighbours is replaced by a new symbol, again and again. A shard keeps
its rules and how many ids each symbol stands for, so any stretch can be decoded without the rest.
"""

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Ids in a shard before compression.
SHARD_IDS = 4_000_000
#: How often a pair must occur to get a symbol.
_LEAST_COUNT = 24
#: Up to how many ids a symbol's ids are listed for reading.
_SHORT = 64
_SHARD = "part int, place long, docs array<long>, ends array<long>, rules binary, symbols binary, vocabulary int"


def _frequent(keys: np.ndarray) -> Iterator[slice]:
    """Where each key stands that is frequent among these sorted ones."""
    if len(keys) < _LEAST_COUNT:
        return
    often = (keys[_LEAST_COUNT - 1 :] == keys[: 1 - _LEAST_COUNT]).nonzero()[0]
    if len(often):
        near = keys[often]
        cuts = (near[1:] != near[:-1]).nonzero()[0]
        firsts, lasts = often[[0, *(cuts + 1)]], often[[*cuts, -1]] + _LEAST_COUNT
        yield from map(slice, firsts.tolist(), lasts.tolist())


def _places_of_pairs(symbols: np.ndarray, end_id: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Both symbols of each frequent pair, and where it begins, in ascending order."""
    inner = ((symbols[:-1] != end_id) & (symbols[1:] != end_id)).nonzero()[0]
    kinds, bits = int(symbols.max()) + 1, len(symbols).bit_length()
    pairs = symbols[inner].astype(np.uint64) * kinds + symbols[inner + 1]
    if (kinds * kinds) << bits <= 1 << 64:
        # Numbers that hold both the pair and its place are sorted many times faster than an index is.
        pairs = np.sort(pairs << bits | inner.astype(np.uint64))
        inner = (pairs & ((1 << bits) - 1)).astype(np.int64)
        pairs >>= bits
    else:
        order = np.argsort(pairs, kind="stable")
        pairs, inner = pairs[order], inner[order]
    for own in _frequent(pairs):
        yield *divmod(int(pairs[own.start]), kinds), inner[own]


def compress(ids: np.ndarray, vocabulary: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (a row of two symbols for each new one, from `vocabulary` up) and the ids rewritten with them.

    The most frequent pair gets a symbol and is replaced, from left to right; then the next one is chosen by
    the counts after that, until none is frequent. Of equally frequent pairs the smallest goes first. No pair
    holds `end_id`, so documents keep their borders.

    A pair arises only where its newer symbol does, so its places are listed once, and its count can only fall.
    Pairs wait at the count they had last. When its turn comes, the pairs of a count are looked at together, and
    those that have fallen behind go down to their new count. Each one left is looked at again just before it is replaced.

    A symbol stays where its ids were and is written at the first and the last of them. So both neighbours
    are found from the symbols' lengths, close by in memory.
    """
    gone = np.uint32(0xFFFFFFFF)
    # One more end symbol behind the last id and (as index -1) before the first.
    symbols = np.append(ids, end_id).astype(np.uint32)
    begins = np.ones(len(ids), bool)
    # Each rule takes away at least half as many symbols as its pair's count.
    lengths = np.ones(vocabulary + 2 * len(ids) // _LEAST_COUNT + 1, np.int64)
    waiting: dict[int, dict[tuple[int, int], np.ndarray]] = defaultdict(dict)
    rules = []
    for left, right, found in _places_of_pairs(symbols, end_id):
        waiting[len(found)][left, right] = found
    for count in range(max(waiting, default=0), _LEAST_COUNT - 1, -1):
        if count not in waiting:
            continue
        same = waiting.pop(count)
        if len(same) > 1:
            pairs, found = np.array(list(same)), np.array(list(same.values()))
            there = symbols[found] == pairs[:, :1]
            there &= symbols[found + lengths[pairs[:, :1]]] == pairs[:, 1:]
            counts = there.sum(axis=1)
            for i in ((counts < count) & (counts >= _LEAST_COUNT)).nonzero()[0].tolist():
                left, right = pairs[i].tolist()
                waiting[int(counts[i])][left, right] = found[i][there[i]]
            kept = (counts == count).nonzero()[0]
            same = dict(zip(map(tuple, pairs[kept].tolist()), found[kept], strict=True))
        turns = list(same)
        heapify(turns)
        while turns:
            left, right = pair = heappop(turns)
            step, found = int(lengths[left]), same.pop(pair)
            there = (symbols[found] == left) & (symbols[found + step] == right)
            if not there.all():
                found = found[there]
                if len(found) >= _LEAST_COUNT:
                    waiting[len(found)][pair] = found
                continue
            taken = found
            if left == right:
                # Of pairs that overlap, every other one is taken.
                starts = np.concatenate([[True], found[:-1] + step != found[1:]])
                turn = np.arange(len(found))
                taken = found[(turn - np.maximum.accumulate(np.where(starts, turn, 0))) % 2 == 0]
            new = vocabulary + len(rules)
            rules.append(pair)
            size = lengths[new] = step + int(lengths[right])
            second, following = taken + step, taken + size
            begins[second] = False
            symbols[second] = gone
            symbols[taken] = symbols[following - 1] = new
            # New pairs: odd numbers are neighbours behind, even ones those ahead. Two new symbols are one pair, not two.
            ahead = symbols[taken - 1].astype(np.int64)
            near = np.concatenate([symbols[following].astype(np.int64) << 1 | 1, ahead << 1])
            where = np.concatenate([taken, taken - lengths[ahead]])
            inner = (near >> 1 != end_id) & (near != new << 1)
            ordered = (near << 32 | where)[inner]
            ordered.sort()
            near = ordered >> 32
            for own in _frequent(near):
                other, behind = divmod(int(near[own.start]), 2)
                pair = (new, other) if behind else (other, new)
                found = ordered[own] & 0xFFFFFFFF
                if len(found) == count:
                    same[pair] = found
                    heappush(turns, pair)
                else:
                    waiting[len(found)][pair] = found
    return np.array(rules, np.uint32).reshape(-1, 2), symbols[:-1][begins]


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """How many ids each symbol stands for."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    for i, (a, b) in enumerate(rules.tolist()):
        lengths[vocabulary + i] = lengths[a] + lengths[b]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that the symbols stand for."""
    lengths = expansion_lengths(rules, vocabulary)
    # Long symbols are parted step by step. The ids of short ones are listed once and copied to all their places.
    symbols = _part(symbols, rules, vocabulary, lengths > _SHORT)
    short = np.flatnonzero(lengths <= _SHORT)
    listed = _part(short, rules, vocabulary, np.arange(len(lengths)) >= vocabulary).astype(np.uint32)
    begins = np.zeros(len(lengths), np.int64)
    begins[short] = np.cumsum(lengths[short]) - lengths[short]
    sizes = lengths[symbols]
    ends = np.cumsum(sizes)
    return listed[np.repeat(begins[symbols] - ends + sizes, sizes) + np.arange(sizes.sum())]


def _part(symbols: np.ndarray, rules: np.ndarray, vocabulary: int, parted: np.ndarray) -> np.ndarray:
    """The symbols, with the `parted` ones replaced by their rules until none is left."""
    while len(found := np.flatnonzero(own := parted[symbols])):
        pairs = rules[symbols[found] - vocabulary]
        symbols = np.repeat(symbols, 1 + own)
        found += np.arange(len(found))
        symbols[found], symbols[found + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


def read_ids(symbols: np.ndarray, rules: np.ndarray, vocabulary: int, begin: int, end: int) -> np.ndarray:
    """Ids `begin` to `end` of a shard, expanding only the symbols that cover them."""
    ends = np.cumsum(expansion_lengths(rules, vocabulary)[symbols])
    first, last = np.searchsorted(ends, [begin, end - 1], "right") if end > begin else (0, -1)
    skipped = int(ends[first - 1]) if first else 0
    return expand(symbols[first : last + 1], rules, vocabulary)[begin - skipped : end - skipped]


@cache
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


#: How many encoded words are kept from task to task, at most.
_MOST_WORDS = 1_200_000
_PUNCTUATION = b".,;:!?%#$&*|)"


class _Words(dict[bytes, bytes]):
    """Ids of words. A word is encoded when it is first asked for.

    Most words have only letters that a tokenizer changes one by one and never parts (Latin, Greek and Cyrillic ones
    are tried). Such words are changed by a table and go straight to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model
        normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

        def pieces(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        found = {c: pieces(c) for c in map(chr, range(0x530)) if c.isalpha()}
        forms = {c: own[0] for c, own in found.items() if len(own) == 1}
        added = any(token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values())
        #: Whether words of letters can go straight to the model.
        self.letters_stay = not added and pieces("".join(forms)) == ["".join(forms.values())]
        self.forms = str.maketrans(forms)
        self.of_letters = re.compile(f"[{''.join(forms)}]+" if self.letters_stay else "(?!)").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem != word and (stem[-1:].isalnum() or self.of_letters(stem.decode())):
            ids = self[stem] + self[word[len(stem) :]]
        elif self.of_letters(text := word.decode()):
            ids = array("I", [token.id for token in self.model.tokenize(text.translate(self.forms))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids


@cache
def _words(definition: str) -> _Words:
    return _Words(_tokenizer(definition))


class _Encoder:
    """Encodes texts word by word, each distinct word once.

    For tokenizers that ignore the case of A-Z, drop white space and never join letters or digits with the
    punctuation behind them.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer, self.known = _tokenizer(definition), _words(definition)
        self.letters_stay = self.known.letters_stay

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _MOST_WORDS:
            self.known.clear()
        ids = self.known.__getitem__
        # A special token's name counts only as it is written.
        lowered = (text.encode() if "<|" in text else text.encode().lower() for text in texts)
        return [b"".join(map(ids, text.split())) for text in lowered]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Shards of token ids, in ascending doc_id order, ready to be written as Parquet.

    `docs` needs doc_id (long) and text; other columns are ignored. `tokenizer_file` is a JSON file of
    the tokenizers library, read on the driver; see `_Encoder` for the kinds that fit.
    `end_id` follows each document's ids. Null and empty texts have only that. Null doc_ids come last,
    documents of equal doc_id follow each other by the hash of their text. An empty table has no shards.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_last(), F.col("key")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(definition.value)
        vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        end = np.uint32(end_id).tobytes()
        held, docs, size, part, place = [], [], 0, None, 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), np.uint32)
            rules, symbols = compress(ids, vocabulary, end_id)
            small = np.uint16 if vocabulary + len(rules) <= 1 << 16 else np.uint32
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "place": pa.array([place], pa.int64()), "docs": pa.array([docs], pa.list_(pa.int64())),
                "ends": pa.array([np.cumsum([len(x) // 4 for x in held])], pa.list_(pa.int64())),
                "rules": pa.array([rules.tobytes()], pa.binary()), "symbols": pa.array([symbols.astype(small).tobytes()], pa.binary()),
                "vocabulary": pa.array([vocabulary], pa.int32()),
            })

        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                part = rows.column("part")[0].as_py()
                for doc, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text").to_pylist()), strict=True):
                    held.append(ids + end)
                    docs.append(doc)
                    size += len(ids) // 4 + 1
                    if size >= SHARD_IDS:
                        yield shard()
                        held, docs, size, place = [], [], 0, place + 1
        if held:
            yield shard()

    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
        .repartitionByRange(n, *order).sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(encode, _SHARD)
    )


def decode_documents(shards: DataFrame) -> DataFrame:
    """Read shards back: doc_id, start (ids of all documents before), n_tokens and ids (binary, 32 bits each)."""
    order = Window.orderBy("part", "place")
    # One narrow row for each shard; the symbols stay where they are.
    sizes = shards.select("part", "place", F.element_at("ends", -1).alias("n"))
    starts = sizes.withColumn("before", F.sum("n").over(order) - F.col("n")).select("part", "place", "before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rules, symbols, vocabulary, before = (batch.column(c)[row].as_py() for c in ("rules", "symbols", "vocabulary", "before"))
                rules = np.frombuffer(rules, np.uint32).reshape(-1, 2)
                small = np.uint16 if vocabulary + len(rules) <= 1 << 16 else np.uint32
                ids = expand(np.frombuffer(symbols, small).astype(np.uint32), rules, vocabulary)
                docs, ends = batch.column("docs")[row].values, batch.column("ends")[row].values.to_numpy()
                starts = np.concatenate([[0], ends[:-1]])
                for i in range(0, len(ends), 1024):
                    own = slice(i, i + 1024)
                    yield pa.record_batch({
                        "doc_id": docs[own], "start": before + starts[own], "n_tokens": (ends - starts)[own],
                        "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[own], ends[own], strict=True)], pa.binary()),
                    })

    return shards.join(starts, ["part", "place"]).select("rules", "symbols", "vocabulary", "before", "docs", "ends").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )
