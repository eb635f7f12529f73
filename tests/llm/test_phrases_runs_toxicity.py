"""Phrases and runs of repeated words against brute force, and toxicity scores on texts held out; odd rows included."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from corpus_pipeline import _without_broken_characters
from pyspark.sql import functions as F

from tripzones.llm.phrases import _frequent_keys, _pair_blocks, _word_counts, mine_phrases
from tripzones.llm.repeated_runs import collapse_repeats
from tripzones.llm.toxicity import score_toxicity, train_toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _runs(words):
    """All runs by their definition, a period at a time."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            smaller = any(all(words[x] == words[x + q] for x in range(i, j + p - q)) for q in range(1, p))
            if j + p - i >= max(6, 4 * p) and not smaller:
                found.append((i, j + p - i, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_and_collapsed_texts(docs):
    pick = random.Random(3)
    texts = [None, "", " \n ", "a " * 5, "a " * 6, "A a " * 4, "\ta b c " * 3 + "a b c", "é " * 9 + "x\x0by", "long " * 40_000]
    for _ in range(400):
        words = []
        while pick.random() < 0.8:
            words += [pick.choice("abc"[: pick.randint(1, 3)]) for _ in range(pick.randint(1, 20))] * pick.randint(1, 6)
        texts.append(pick.choice([" ", "\n ", "\t"]).join(words))
    rows = [(i, text) for i, text in enumerate(texts)] + [(3, texts[3]), (None, texts[4])]
    found = collapse_repeats(docs(rows)).collect()
    assert len(found) == len(rows) and {"row_key", "n_bytes", "spans"} < set(found[0].asDict())
    got = sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found)
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 40_000, 1)] if len(words) == 40_000 else _runs(words)
        dropped = {x for start, length, period in runs for x in range(start + period, start + length)}
        want.append((str(i), len(words), runs, " ".join(w for x, w in enumerate(words) if x not in dropped)))
    assert got == sorted(want)
    assert collapse_repeats(docs([(1, None)]).where("false")).count() == 0


def _phrases(rows, least, most):
    """Every phrase counted apart."""
    count, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 6):
                count[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in count.items():
        often = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inner = {phrase[i : i + k] for phrase, a in often.items() for k in range(2, len(phrase)) for i in range(len(phrase) - k + 1) if a >= f[phrase[i : i + k]]}
        ranked = []
        for phrase in often.keys() - inner:
            a = often[phrase]
            score, k = min((1000 * a * n[lang] // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


def test_phrases_are_those_of_full_counts(spark):
    pick = random.Random(9)
    rows = [(None, "en"), ("", None), (" . ,", "en"), ("one", "en"), ("é É x! y\x0bz " * 9, None)]
    rows += [("".join(pick.choice(["The ", "the ", "of ", "a\t", "big ", "tree ", "b, ", "d. ", "\n"]) for _ in range(pick.randint(1, 60))), pick.choice(["en", "de", None])) for _ in range(300)]
    rows += rows[-9:] * 2
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, word string, n int")
    for least, most in ((5, 2000), (30, 7)):
        assert sorted(map(tuple, mine_phrases(docs, least, most).collect())) == _phrases(rows, least, most)
    assert mine_phrases(docs.where("false")).count() == 0


def _labelled(spark, n, seed):
    """Made-up sentences; some hold a word, or a pair of words, that marks them as toxic."""
    pick = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.randrange(1, 60))] + ["you", "fool"][: pick.randrange(3)]
        toxic = i % 8 == 0
        if toxic:
            words[pick.randrange(len(words)) :] = pick.choice([["Grobnik!"], ["plain", "grub"]])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_texts_are_told_apart(spark, docs):
    known = _labelled(spark, 2000, 1)
    for most_rows in (10_000, 400):
        model = train_toxicity(known.drop("toxic"), known.drop("text"), most_rows)
        found = score_toxicity(_labelled(spark, 1000, 2), model).toPandas()
        caught, right = (found.score >= 0.3) & (found.toxic == 1), found.toxic == 1
        assert caught.sum() >= 0.95 * right.sum() and (found.score >= 0.3).sum() <= 1.05 * caught.sum()
    odd = docs([(1, None), (1, None), (2, ""), (3, " ?! "), (None, "grobnik " * 50_000), (4, "w1")])
    scores = score_toxicity(odd, model).collect()
    assert len(scores) == 6 and "row_key" in scores[0].asDict() and all(0 <= r.score <= 1 for r in scores)
    assert len({r.score for r in scores if r.doc_id in (1, 2, 3)}) == 1 and max(scores, key=lambda r: r.score).doc_id is None
    assert score_toxicity(odd.where("false"), model).count() == 0


def test_without_toxic_labels_every_score_is_zero(spark, docs):
    texts = docs([(1, "a"), (2, None)])
    for labels in ([], [(1, 0), (2, None)], [(1, 1)]):
        model = train_toxicity(texts, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert [r.score for r in score_toxicity(texts, model).collect()] == [0.0, 0.0]


def test_cut_texts_keep_their_own_replacement_characters(spark):
    cut = "a�é".encode() + "é".encode()[:1] + "b".encode()
    row = spark.createDataFrame([(bytearray(cut),)], "kept binary").select(_without_broken_characters(F.col("kept").cast("string"))).first()
    assert row[0] == "a�éb"


def test_counting_words_holds_little_text_at_a_time():
    pick = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    texts = [" ".join(pick.choices(words, k=1000)) for _ in range(2000)]  # made up
    batch = pa.record_batch({"lang": ["en"] * 2000, "lang_key": pa.array([1] * 2000, pa.int64()), "text": texts})
    tracemalloc.start()
    try:
        assert sum(sum(part["n"].to_pylist()) for part in _word_counts(iter([batch]))) == 2_000_000
        assert tracemalloc.get_traced_memory()[1] < 220_000_000
    finally:
        tracemalloc.stop()


def test_pair_counts_are_packed_and_summed_over_tasks():
    rng = np.random.default_rng(5)
    tasks = [np.unique(rng.integers(0, 1 << 32, 50_000, np.uint32) >> np.uint32(shift), return_counts=True) for shift in (0, 0, 20)]
    rows = pa.Table.from_batches([_pair_blocks(keys, n) for keys, n in tasks])
    assert rows.num_rows <= 3 * 1024 and rows.nbytes < 9 * sum(len(keys) for keys, _ in tasks)
    total = Counter()
    for keys, n in tasks:
        total.update(dict(zip(keys.tolist(), n.tolist(), strict=True)))
    found = [key for block in range(1024) for key in _frequent_keys(rows.filter(pc.equal(rows["block"], block)), 12).tolist()]
    assert found == sorted(key for key, n in total.items() if n >= 12) and found
    assert _pair_blocks(np.zeros(0, np.uint32), np.zeros(0, np.int64)).num_rows == 0
