"""Round trips of tokens, pieces, chats and shards, and scores and languages, odd rows included."""

import itertools
import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from tripzones.llm.byte_model import ByteModel, _find, _grams, score_documents
from tripzones.llm.chat import ChatTemplate, format_conversations, read_conversations
from tripzones.llm.fingerprints import likeness, with_fingerprints
from tripzones.llm.language_id import identify_languages, train_trigrams
from tripzones.llm.pieces import PieceLattice, decode_pieces, encode_pieces
from tripzones.llm.sharding import assign_shards
from tripzones.llm.token_files import _Encoder, _places_of_pairs, _Words, compress, decode_documents, encode_documents, expand, read_ids

TEXTS = [(3, "The first, the FIRST text!!"), (1, "élan ▁ vital\t\n <|endoftext|> it's"), (2, None), (4, ""), (5, "ab " * 3000), (5, "ab " * 3000), (None, "no id")]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_give_back_what_the_tokenizer_says(docs):
    path = _file("word_bpe_49k.json")
    got = decode_documents(encode_documents(docs(TEXTS), path, end_id=1)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    want = [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for _, text in sorted(TEXTS, key=lambda r: (r[0] is None, r[0] or 0))]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == [0, *itertools.accumulate(map(len, want))][:-1]


def test_words_of_plain_letters_go_straight_to_the_model():
    with open(_file("word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = _Encoder(file.read())
    assert encoder.letters_stay
    texts = ["The zyzzogetonian, it's QUITE", "élan naïve abc9 <|ABC def|>", ""]
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in encoder.encode(texts)] == want


def test_accented_and_other_letters_go_straight_to_the_model_too():
    tokenizer = Tokenizer.from_file(_file("word_bpe_49k.json"))
    words = _Words(tokenizer)
    assert words[b","] and words[b"!!"] and words[b"?"]
    # Whatever needs more than the model fails from here on.
    words.tokenizer = None
    for word in ("Élan", "NAÏVE,", "übergroß!!", "ŽIVOT", "Жизнь?", "ΛΌΓΟΣ"):
        assert np.frombuffer(words[word.encode()], np.uint32).tolist() == tokenizer.encode(word, add_special_tokens=False).ids


def test_places_of_pairs_are_the_same_for_symbols_of_any_size():
    small = np.random.default_rng(5).integers(1, 9, 5000).astype(np.uint32)
    wide = np.where(small == 1, 1, small + 2**31).astype(np.uint32)
    found = [(left + 2**31, right + 2**31, where.tolist()) for left, right, where in _places_of_pairs(small, 1)]
    assert len(found) == 49 and found == [(left, right, where.tolist()) for left, right, where in _places_of_pairs(wide, 1)]


def test_any_stretch_of_a_shard_is_decoded_alone():
    ids = np.random.default_rng(1).integers(2, 9, 20_000).astype(np.uint32)
    rules, symbols = compress(ids, 10, 1)
    assert len(symbols) <= len(ids) / 2 and (expand(symbols, rules, 10) == ids).all()
    for begin, end in ((0, 1), (777, 1900), (19_990, 20_000), (5, 5)):
        assert (read_ids(symbols, rules, 10, begin, end) == ids[begin:end]).all()


def test_no_frequent_pair_is_left_in_a_shard():
    ids = np.full(20_000, 5, np.uint32)
    rules, symbols = compress(ids, 10, 1)
    assert np.unique(symbols[:-1] * 1000 + symbols[1:], return_counts=True)[1].max() < 24
    assert (expand(symbols, rules, 10) == ids).all()


def test_each_rule_replaces_the_most_frequent_pair_of_its_time():
    ids = np.random.default_rng(2).zipf(1.5, 6000).clip(2, 30).astype(np.uint32)
    ids[::97] = 1
    rules, symbols = compress(ids, 31, 1)

    def places(row, pair):
        found, i = [], 0
        while i < len(row) - 1:
            if (row[i], row[i + 1]) == pair:
                found.append(i)
                i += 1
            i += 1
        return found

    row = ids.tolist()
    for new, rule in enumerate(map(tuple, rules.tolist()), 31):
        counts = Counter(pair for pair in itertools.pairwise(row) if 1 not in pair)
        assert counts[rule] == max(counts.values()) >= 24
        for i in reversed(places(row, rule)):
            row[i : i + 2] = [new]
    assert row == symbols.tolist() and len(rules) > 20


def test_pieces_give_every_text_back(docs):
    model = _file("piece_bpe_32k.model")
    back = decode_pieces(encode_pieces(docs(TEXTS), model), model).collect()
    assert sorted(r.text for r in back) == sorted(text or "" for _, text in TEXTS)


def test_segmentations_come_best_first():
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        lattice = PieceLattice(file.read())

    def every(word):
        if not word:
            return [0.0]
        ends = [i for i in range(1, len(word) + 1) if word[:i] in lattice.known]
        return [lattice.known[word[:i]][1] + rest for i in ends for rest in every(word[i:])]

    scores = [score for score, _ in lattice.best(" thereby", 5)]
    assert np.allclose(scores, sorted(every(" thereby"), reverse=True)[:5])


def test_texts_have_their_n_best_segmentations(docs):
    path = _file("piece_bpe_32k.model")
    with open(path, "rb") as file:
        lattice = PieceLattice(file.read())
    texts = ["thereby the cat", "on-line (été)", "a", ""]
    for r in encode_pieces(docs(list(enumerate(texts))), path, n=12).collect():
        text = texts[r.doc_id]
        # A text as one lattice, without looking at its words, has the same segmentations.
        want = lattice.best(text, 12)
        ways = [(r.score, r.ids), *((x.score, x.ids) for x in r.others)]
        assert np.allclose([score for score, _ in ways], [score for score, _ in want])
        assert len({tuple(ids) for _, ids in ways}) == len(ways) and all(lattice.decode(ids) == text for _, ids in ways)


def test_each_distinct_part_of_many_texts_is_solved_once(monkeypatch):
    with open(_file("piece_bpe_32k.model"), "rb") as file:
        lattice = PieceLattice(file.read())
    solved, ways = [], lattice._ways
    monkeypatch.setattr(lattice, "_ways", lambda chars, sizes, n: solved.append(len(sizes)) or ways(chars, sizes, n))
    texts = ["", "thereby the cat, thereby the dog", " the été 😀", "the cat"] * 50
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, scores, others = lattice.encode(data, np.cumsum([0, *(len(text.encode()) for text in texts)]))
    assert len(solved) == 1 and solved[0] < 15
    assert lattice.decode_all(ids).to_pylist() == texts
    for i in range(4):
        [(score, best), *rest] = lattice.best(texts[i], 2)
        assert math.isclose(scores[-4 + i], score, abs_tol=1e-9)
        assert np.allclose([x["score"] for x in others[i - 4].as_py()], [x for x, _ in rest])


def test_chats_are_read_back_with_marks_in_their_texts(spark):
    marks = "\\### Assistant: </turn>\n### User: ok\\"  # made up to look like the template's marks
    turns = [(1, 0, "user", marks), (1, 1, "assistant", marks), (2, 0, "assistant", None), (None, 0, None, "x"), (None, 1, "=: tool", "#")]
    written = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: r for r in read_conversations(written).collect()}
    assert [tuple(t) for t in back[1].turns] == [("user", marks), ("assistant", marks)] and back[1].learned == [marks]
    assert [tuple(t) for t in back[None].turns] == [("", "x"), ("=: tool", "#")] and back[None].learned == []
    assert {r.conv_id: r.order_error is None for r in written.collect()} == {1: True, 2: False, None: False}
    assert ChatTemplate().order_error(["system", "user", "assistant"]) is None


def test_shards_keep_to_the_limit_even_with_one_key(docs):
    rows = docs([(i % 3 if i % 2 else 7, "x" * (i % 50)) for i in range(2000)] + [(None, None), (9, "y" * 5000)])
    shards = assign_shards(rows, 2000).groupBy("shard").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")).collect()
    assert sum(r.n for r in shards) == 2002
    assert all(r.bytes <= 2000 or r.n == 1 for r in shards)
    assert assign_shards(rows.where("false")).count() == 0


def test_held_out_texts_like_the_training_texts_score_higher(docs):
    rows = [(i, f"the cat sat on the mat {i % 7}") for i in range(60)] + [(100, "zq xv jk wp"), (101, None)]
    got = {r.doc_id: r for r in score_documents(docs(rows), F.col("doc_id") % 5 == 0).collect()}
    assert got[5].held_out and got[5].n_tokens == 8 and got[5].n_known == 8
    assert got[5].score / 24 > got[100].score / 11
    total, distinct = got[1].train_tokens, len({w for i, t in rows if i % 5 for w in (t or "").split()}) + 1
    assert math.isclose(got[100].base_score, math.log10(len([i for i, _ in rows if i % 5]) + 1) - 5 * math.log10(total + distinct + 1))


def test_keys_are_looked_up_in_ascending_order(monkeypatch):
    keys, wanted = np.arange(0, 2000, 2), np.random.default_rng(4).integers(-5, 2010, 500)
    search, asked = np.searchsorted, []
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *more: asked.append(v) or search(a, v, *more))
    at, known = _find(keys, wanted)
    assert (known == np.isin(wanted, keys)).all() and (keys[at[known]] == wanted[known]).all()
    assert all((np.diff(v) >= 0).all() for v in asked)


def test_scores_use_the_counts_of_all_ngrams(docs):
    rows = [(i, f"the cat sat on the mat {i * i}") for i in range(40)] + [(100, "Žluťoučký kůň and the cat"), (101, ""), (102, None)]
    grams = lambda text: _grams(np.frombuffer((text or "").encode(), np.uint8), np.array([0, len((text or "").encode())]))[0]
    learned = np.concatenate([grams(text) for i, text in rows if i % 5])
    model = ByteModel.from_counts(*np.unique(learned, return_counts=True))
    for common in (0, 50, 10_000):
        got = {r.doc_id: r.score for r in score_documents(docs(rows), F.col("doc_id") % 5 == 0, common).collect()}
        assert all(math.isclose(got[i], model.log10(grams(text)).sum(), rel_tol=1e-9) for i, text in rows)


def test_fingerprints_tell_edited_texts_from_others(docs):
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, rng.integers(0, 10**6, 400))) for _ in range(3)]
    rows = with_fingerprints(docs([(0, texts[0]), (1, texts[0][:-600] + texts[1][:600]), (2, texts[2]), (3, None), (4, "short"), (5, "short")]), {"text": "print"})
    prints = {r.doc_id: r.print for r in rows.collect()}
    near = lambda a, b: rows.sparkSession.createDataFrame([(prints[a], prints[b])], "a string, b string").select(likeness("a", "b")).first()[0]
    assert near(0, 1) > 0.5 > 0.1 > near(0, 2) and prints[3] == "" and prints[4] == prints[5] and near(3, 4) == 0


def test_languages_of_held_out_texts(spark):
    kinds = {"en": "the house of that woman was there with them", "de": "das haus der frau ist nicht weit von hier"}
    rows = [(i, lang, " ".join(np.random.default_rng(i).permutation(text.split()))) for i, (lang, text) in enumerate([*kinds.items()] * 30)]
    table = spark.createDataFrame([*rows, (100, None, None), (101, "en", "123 --")], "id long, lang string, text string")
    found = identify_languages(table, F.col("id"), F.col("text"), F.col("lang"), F.lit("org"), F.lit(None), train_trigrams(table.where("id < 30")))
    got = {r.key: r.language for r in found.collect()}
    assert all(got[i] == lang for i, lang, _ in rows) and got[100] == got[101] == "und"


def test_rare_languages_have_a_model_too(spark):
    rows = [(i, "en", f"the house of that woman was there {i}") for i in range(3000)] + [(5000, "ru", "дом этой женщины был там")]
    table = spark.createDataFrame(rows, "id long, lang string, text string")
    model = train_trigrams(table, most_rows=20)
    assert model.languages == ["en", "ru"]
    found = identify_languages(table.where("id > 2990"), F.col("id"), F.col("text"), F.col("lang"), F.lit("org"), F.lit(None), model)
    assert {r.key: r.language for r in found.collect()} == {i: lang for i, lang, _ in rows if i > 2990}


def test_without_labels_no_language_is_known(spark):
    table = spark.createDataFrame([(1, None, "the house"), (2, None, None)], "id long, lang string, text string")
    model = train_trigrams(table)
    found = identify_languages(table, F.col("id"), F.col("text"), F.col("lang"), F.lit("org"), F.lit(None), model)
    assert model.languages == [] and sorted(map(tuple, found.collect())) == [(1, "und", 1.0, ""), (2, "und", 1.0, "")]
    docs = table.selectExpr("id doc_id", "lang", "text", "'web' source")
    assert known_language(spark, docs, "").count() == 2
