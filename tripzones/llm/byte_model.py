"""Language-model scores of documents by prediction by partial matching over bytes.

The model is a trie of byte contexts, held as sorted arrays of n-grams with their counts. A byte is
looked up in the longest context first. If it was never seen there, an escape is coded and the next
shorter context tried, without the bytes that the longer one has already ruled out. Each kind of byte
seen in a context gives half a count to the escape.

What a byte costs depends on it and the bytes of context alone, so each distinct n-gram of the corpus is
priced once. That takes only the counts of contexts with the same ending: tasks share the n-grams out by
the last bytes of context, and all hold the counts of the shorter contexts. Texts then add up the prices of
their n-grams. Every task holds the most frequent ones; the prices of the others are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.llm.storage import stored
from tripzones.llm.textbytes import LOWER, NOT_BLANK, running_hash, span_hash, text_chunks, word_spans

#: Symbols are bytes plus one; 0 stands before a text's first byte and after its last.
_SYMBOL_BITS, _SYMBOLS = np.uint64(9), 257
#: Bytes of context.
ORDER = 5
#: Symbols of the n-grams that every task holds all counts of. UTF-8 has at most some 6 million of three bytes.
_SHORT = 3
#: N-grams whose prices every task holds (32 MB). The prices of rarer ones are joined.
COMMON_GRAMS = 2_000_000
#: N-grams that a task prices at a time, on average.
_TASK_GRAMS = 500_000
#: Words whose counts every task holds (3 MB). The counts of rarer words are joined.
COMMON_WORDS = 200_000
_END_WORD = np.int64(0)
#: Bytes of text whose distinct n-grams are looked up together.
_CHUNK = 1 << 21


@dataclass
class ByteModel:
    """grams[n]: sorted n-grams of n symbols, the last one being the symbol that is predicted."""

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    kinds: list[np.ndarray]
    rest_totals: list[np.ndarray]
    rest_kinds: list[np.ndarray]

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray, longest: int = ORDER + 1, shorter: "ByteModel | None" = None) -> "ByteModel":
        """Build the trie from counts of n-grams of `longest` symbols. Shorter ones are their sums, or taken from `shorter`."""
        model = cls(*(list(values) for values in vars(shorter).values())) if shorter else cls([], [], [], [], [], [], [])
        for n in range(len(model.grams) + 1, longest + 1):
            keys, which = np.unique(grams & np.uint64((1 << 9 * n) - 1), return_inverse=True)
            own = np.bincount(which, counts, len(keys)) if len(keys) else np.zeros(0)
            contexts, first = np.unique(keys >> _SYMBOL_BITS, return_index=True)
            add = lambda x, first=first: np.add.reduceat(x, first) if len(first) else np.zeros(0)
            totals, kinds = add(own), add(np.ones(len(keys)))
            rest_totals = rest_kinds = np.zeros(len(contexts))
            if n > 1:  # what the next shorter context has besides the symbols seen here
                shorter = np.searchsorted(model.grams[-1], keys & np.uint64((1 << 9 * (n - 1)) - 1))
                up = np.searchsorted(model.contexts[-1], contexts & np.uint64((1 << 9 * (n - 2)) - 1))
                rest_totals = model.totals[-1][up] - add(model.counts[-1][shorter])
                rest_kinds = model.kinds[-1][up] - kinds
            for values, new in zip(vars(model).values(), (keys, own, contexts, totals, kinds, rest_totals, rest_kinds), strict=True):
                values.append(new)
        return model

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each n-gram's last symbol after the others."""
        found = np.zeros(len(grams))
        left = np.arange(len(grams))
        # Counts and kinds of the symbols that are still possible in the present context; NaN: all.
        total, kinds = np.full(len(grams), np.nan), np.full(len(grams), np.nan)
        for n in range(ORDER, -1, -1):
            own = grams[left] & np.uint64((1 << 9 * (n + 1)) - 1)
            context, known = _find(self.contexts[n], own >> _SYMBOL_BITS)
            free = np.isnan(total)
            total[free & known], kinds[free & known] = self.totals[n][context[free & known]], self.kinds[n][context[free & known]]
            gram, hit = _find(self.grams[n], own)
            found[left[hit]] += np.log10((self.counts[n][gram[hit]] - 0.5) / total[hit])
            escaped = ~hit & known & (kinds > 0)
            found[left[escaped]] += np.log10(kinds[escaped] / 2 / total[escaped])
            total = np.where(known, self.rest_totals[n][context] if len(self.contexts[n]) else np.nan, np.nan)[~hit]
            kinds = np.where(known, self.rest_kinds[n][context] if len(self.contexts[n]) else np.nan, np.nan)[~hit]
            left = left[~hit]
        found[left] -= np.log10(_SYMBOLS)
        return found


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted key, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    # In ascending order, each search begins where the last one ended and finds its keys in the processor's cache.
    order = np.argsort(wanted)
    at = np.empty(len(wanted), np.int64)
    at[order] = np.searchsorted(keys, wanted[order])
    at = np.minimum(at, len(keys) - 1)
    return at, keys[at] == wanted


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed n-grams ending at each byte and at each document's end; where each document's begin."""
    docs = len(offsets) - 1
    symbols = np.zeros(len(data) + docs * (ORDER + 1), np.uint64)
    scored = np.ones(len(symbols), bool)
    heads = offsets[:-1] + np.arange(docs) * (ORDER + 1)
    scored[(heads[:, None] + np.arange(ORDER)).ravel()] = False
    body = scored.copy()
    body[heads + ORDER + np.diff(offsets)] = False
    symbols[body] = data
    symbols[body] += np.uint64(1)
    grams = np.zeros(len(symbols), np.uint64)
    for step in range(ORDER, -1, -1):
        grams <<= _SYMBOL_BITS
        grams[step:] |= symbols[: len(symbols) - step]
    return grams[scored], offsets[:-1] + np.arange(docs)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, begins = word_spans(data, offsets, NOT_BLANK)
    return span_hash(running_hash(data), starts, ends).view(np.int64), begins


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and n-grams of the training texts. N-grams of held-out texts are listed with a count of 0."""
    for batch in batches:
        found = {"gram": [], "word": []}
        learned = batch.filter(pc.invert(batch.column("held_out")))
        for rows, weight in ((learned, 1), (batch.filter(batch.column("held_out")), 0)):
            for _, _, data, offsets in text_chunks(rows, size=_CHUNK):
                codes, keys = pd.factorize(_grams(data, offsets)[0].view(np.int64))
                found["gram"].append((keys, np.bincount(codes, minlength=len(keys)) * weight))
                if weight:
                    codes, keys = pd.factorize(np.concatenate([_word_hashes(data, offsets)[0], np.full(len(offsets) - 1, _END_WORD)]))
                    found["word"].append((keys, np.bincount(codes, minlength=len(keys))))
        for kind, parts in found.items():
            if parts:
                codes, keys = pd.factorize(np.concatenate([keys for keys, _ in parts]))
                n = np.bincount(codes, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)
                yield pa.record_batch({"kind": pa.array([kind] * len(keys)), "key": keys, "n": n})


def gram_prices(counts: DataFrame) -> DataFrame:
    """Add price, the log10 probability of the last symbol after the others, to distinct n-grams (key) with their counts (n)."""
    short = counts.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 9 * _SHORT) - 1).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    grams, n = (short[c].to_numpy() for c in ("key", "n"))
    shorter = counts.sparkSession.sparkContext.broadcast(ByteModel.from_counts(grams.view(np.uint64), n, _SHORT))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        keys, n = (table[c].to_numpy() for c in ("key", "n"))
        grams = keys.view(np.uint64)
        model = ByteModel.from_counts(grams[n > 0], n[n > 0], shorter=shorter.value)
        for i in range(0, len(keys), 1 << 18):
            own = slice(i, i + (1 << 18))
            yield pa.record_batch({"key": keys[own], "n": n[own], "price": model.log10(grams[own])})

    # All n-grams that share the last _SHORT symbols of context meet in one task.
    parts = max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), counts.count() // _TASK_GRAMS + 1)
    ending = F.shiftrightunsigned("key", 9).bitwiseAND((1 << 9 * _SHORT) - 1)
    return counts.select("key", "n").repartition(parts, ending).mapInArrow(price, "key long, n long, price double")


def score_documents(docs: DataFrame, held_out: Column, common: int = COMMON_GRAMS) -> DataFrame:
    """Learn from the rows where `held_out` is false, and score all rows.

    `docs` needs doc_id and text; other columns are ignored. Returns doc_id, held_out, n_tokens (words and one
    end), n_known (of these, seen in training), train_tokens, base_score and score: log10 probabilities
    of the text by single words (with one added to each count) and by the byte model.

    Null and empty texts consist of their end alone. A null `held_out` counts as true. If nothing is
    left to learn from, the byte model gives every symbol the same probability. `common` is how many n-grams
    tasks hold the prices of; scores don't depend on it.
    """
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    counts = stored(
        texts.select("held_out", "text").mapInArrow(_count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")),
        "training-counts",
    )
    words = counts.where("kind = 'word'").select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    context = docs.sparkSession.sparkContext
    prices = stored(gram_prices(counts.where("kind = 'gram'").select("key", "n")), "gram-prices")
    common_grams = context.broadcast(_most_frequent(prices, common, "price"))
    common_words = context.broadcast(_most_frequent(words, COMMON_WORDS, "n"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = common_words.value
        logs = np.log10(n + 1)
        priced, price = common_grams.value
        for batch in batches:
            columns = {c: [] for c in ("n_tokens", "n_known", "words", "score")}
            rare, rare_grams = [], []
            for _, _, data, offsets in text_chunks(batch, size=_CHUNK):
                grams, heads = _grams(data, offsets)
                codes, grams = pd.factorize(grams)
                at, known = _find(priced, grams.view(np.int64))
                costs = np.where(known, price[at], 0) if len(price) else np.zeros(len(grams))
                columns["score"].append(np.add.reduceat(costs[codes], heads))
                rare_grams += _cut(grams.view(np.int64)[codes], ~known[codes], np.append(heads, len(codes)))
                hashes, begins = _word_hashes(data, offsets)
                begins = begins + np.arange(len(begins))
                hashes = np.insert(hashes, begins[1:] - np.arange(1, len(begins)), _END_WORD)
                at, known = _find(keys, hashes)
                columns["n_tokens"].append(np.diff(begins))
                columns["n_known"].append(np.add.reduceat(known.astype(np.int64), begins[:-1]))
                columns["words"].append(np.add.reduceat(np.where(known, logs[at] if len(logs) else 0, 0), begins[:-1]))
                rare += _cut(hashes, ~known, begins)
            yield pa.record_batch(
                {"doc_id": batch.column("doc_id"), "held_out": batch.column("held_out")}
                | {c: np.concatenate(x) if x else pa.array([], pa.int64() if c[0] == "n" else pa.float64()) for c, x in columns.items()}
                | {"rare": pa.array(rare, pa.list_(pa.int64())), "rare_grams": pa.array(rare_grams, pa.list_(pa.int64()))}
            )

    scored = texts.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, words double, score double, rare array<long>, rare_grams array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-documents")
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(words, "key")
        .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_words"))
    )
    rest = (
        scored.select("row", F.explode("rare_grams").alias("key")).join(prices.select("key", "price"), "key")
        .groupBy("row").agg(F.sum("price").alias("rare_score"))
    )
    return scored.join(rare, "row", "left").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("words") + F.coalesce("rare_words", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )


def _cut(keys: np.ndarray, wanted: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """The wanted keys of each document."""
    places = np.flatnonzero(wanted)
    cuts = np.searchsorted(places, begins)
    return [keys[places[a:b]] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _most_frequent(counts: DataFrame, most: int, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Keys, sorted, and values of the `most` most frequent keys."""
    table = counts.orderBy(F.desc("n"), "key").limit(most).select("key", value).toArrow()
    keys, values = (table[c].to_numpy() for c in ("key", value))
    order = np.argsort(keys)
    return keys[order], values[order]
