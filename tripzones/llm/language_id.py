"""Language identification that weighs a text against what its address and markup say.

Bayesian evidence fusion: the posterior of a language is the product of the text's likelihood, the
likelihood of the declared language, and a prior for the host. Host priors are smoothed towards those
of the address suffix, and these towards the whole collection's. All of them come from grouped
aggregation over every row, with the text's own verdict as the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripzones.llm.storage import stored
from tripzones.llm.textbytes import LOWER, mix, text_chunks

#: Log probability of a byte trigram in text of no language: all of some 20,000 are as likely.
_NO_LANGUAGE = -10.0
#: Least log probability of any trigram, so that a key or a name can't outweigh the sentence around it.
_RAREST = -11.0
#: Trigrams are dependent on each other; a long text counts as so many independent ones.
_MOST_EVIDENCE = 40
_BUCKETS = 1 << 16
_LETTERS = np.zeros(256, bool)
_LETTERS[97:123] = _LETTERS[128:] = True


@dataclass
class TrigramModel:
    """Log probabilities of hashed byte trigrams, a row for each language."""

    languages: list[str]
    logs: np.ndarray


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of trigrams that hold a letter, and their buckets. Anything but letters counts as a blank."""
    data = np.where(_LETTERS[LOWER[data]], LOWER[data], 32).astype(np.uint64)
    packed = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    places = np.flatnonzero(packed != 0x202020)
    return places, (mix(packed[places]) % np.uint64(_BUCKETS)).astype(np.int64)


def train_trigrams(labelled: DataFrame, most_rows: int = 20_000) -> TrigramModel:
    """Fit the text model on `labelled` (text, lang): of each language, all rows or, if it has more than `most_rows`, about as many at random.

    Every language with a text that holds a trigram has a model, however rare it is. Without any such text the
    model knows no languages.
    """
    # Texts without a letter or of less than three bytes have nothing to learn from.
    labelled = labelled.where("lang is not null and octet_length(text) > 2").where(F.col("text").rlike(r"[A-Za-z]|[^\x00-\x7F]")).select("lang", "text")
    every = labelled.groupBy("lang").agg(F.ceil(F.count("*") / most_rows).alias("every")).where("every > 1").collect()
    share = F.coalesce(*(F.when(F.col("lang") == r["lang"], r["every"]) for r in every), F.lit(1))
    sample = labelled.where(F.pmod(F.xxhash64(F.monotonically_increasing_id()), share) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for first, _, data, offsets in text_chunks(batch):
                for row, begin in enumerate(offsets[:-1]):
                    if offsets[row + 1] - begin > 2:
                        own = counts.setdefault(names[first + row], np.zeros(_BUCKETS, np.int64))
                        own += np.bincount(_trigrams(data[begin : offsets[row + 1]])[1], minlength=_BUCKETS)
        for name, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "bucket": used, "n": own[used]})

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    if not languages:
        return TrigramModel([], np.zeros((0, _BUCKETS), np.float32))
    table = np.full((len(languages), _BUCKETS), 0.1)
    table[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), counts["bucket"].to_numpy(int)] += counts["n"]
    return TrigramModel(languages, np.maximum(np.log(table / table.sum(1, keepdims=True)), _RAREST).astype(np.float32))


def _text_evidence(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace text by evidence: each language's log likelihood ratio against text of no language."""
    held = texts.sparkSession.sparkContext.broadcast(model)
    others = [f for f in texts.schema if f.name != "text"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = held.value.logs
        for batch in batches:
            found = [np.zeros((0, len(logs)))]
            for _, _, data, offsets in text_chunks(batch):
                places, buckets = _trigrams(data) if len(data) > 2 else (np.zeros(0, int), np.zeros(0, int))
                cuts = np.searchsorted(places, offsets[:-1])
                ends = np.maximum(cuts, np.searchsorted(places, offsets[1:] - 2))
                n = ends - cuts
                sums = np.stack([np.concatenate([[0], np.cumsum(row[buckets], dtype=np.float64)]) for row in logs], 1)
                mean = (sums[ends] - sums[cuts]) / np.maximum(n, 1)[:, None] - _NO_LANGUAGE
                found.append(np.where(n[:, None] > 0, mean, 0) * np.minimum(n, _MOST_EVIDENCE)[:, None])
            yield pa.record_batch({f.name: batch.column(f.name) for f in others} | {"evidence": pa.array(list(np.concatenate(found)), pa.list_(pa.float64()))})

    return texts.mapInArrow(weigh, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others) + ", evidence array<double>")


def identify_languages(
    pages: DataFrame, key: Column, text: Column, declared: Column, suffix: Column, host: Column, model: TrigramModel
) -> DataFrame:
    """For each row of `pages`: key, language ("und" for none), probability and declared.

    `declared`, `suffix` and `host` may be null or say anything: values are only ever compared with each
    other, and each is trusted as far as it agrees with texts elsewhere. A text without letters, an empty
    or a null one, has no language ("und", probability 1), whatever the rest says. So has a text that
    fits none better than chance. An empty table gives an empty table. If the model knows no languages, all
    rows are "und" with probability 1.
    """
    languages = model.languages
    if not languages:
        return pages.select(
            key.alias("key"), F.lit("und").alias("language"), F.lit(1.0).alias("probability"), F.coalesce(declared.cast("string"), F.lit("")).alias("declared")
        )
    rows = stored(
        _text_evidence(
            pages.select(key.alias("key"), text.alias("text"), *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for c, n in ((declared, "declared"), (suffix, "suffix"), (host, "host")))), model
        ),
        "text-evidence",
    )
    best = F.array_position("evidence", F.array_max("evidence")).cast("int")
    counts = (
        rows.where(F.array_max("evidence") > 0).groupBy("declared", "suffix", "host", best.alias("best")).agg(F.count("*").alias("n"))
    )
    sums = [F.sum(F.when(F.col("best") == i + 1, F.col("n")).otherwise(0)).cast("double") for i in range(len(languages))]
    overall = counts.agg(F.array(*sums).alias("n")).first()["n"]
    total = sum(x or 0 for x in overall)
    prior = F.array(*(F.lit(((x or 0) + 1) / (total + len(languages))) for x in overall))

    def smoothed(n: str, parent: Column, weight: float) -> Column:
        size = F.aggregate(n, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(n, parent, lambda x, p: (x + weight * p) / (size + weight))

    by_suffix = counts.groupBy("suffix").agg(F.array(*sums).alias("n")).select("suffix", smoothed("n", prior, 20.0).alias("suffix_prior"))
    by_host = counts.groupBy("suffix", "host").agg(F.array(*sums).alias("n")).join(by_suffix, "suffix").select(
        "suffix", "host", smoothed("n", F.col("suffix_prior"), 10.0).alias("prior")
    )
    kinds = counts.agg(F.count_distinct("declared")).first()[0] or 1
    said = counts.groupBy("declared").agg(F.array(*sums).alias("n")).select(
        "declared", F.zip_with("n", F.array(*(F.lit(float(x or 0)) for x in overall)), lambda x, all_: F.log((x + 1) / (all_ + kinds))).alias("said")
    )
    odds = F.zip_with(
        F.zip_with("evidence", F.coalesce("prior", prior), lambda e, p: e + F.log(p)),
        F.coalesce("said", F.array_repeat(F.lit(0.0), len(languages))), lambda a, b: a + b,
    )
    chance = F.array_max("said")
    top = F.array_max("odds")
    # Text of no language has ratio 0; nothing that is declared about it speaks for or against it.
    share = F.aggregate("odds", F.exp(F.coalesce(chance, F.lit(0.0)) - top), lambda a, x: a + F.exp(x - top))
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    sure = F.array_max("evidence") > 0
    return (
        rows.join(by_host, ["suffix", "host"], "left").join(said, "declared", "left").withColumn("odds", odds)
        .select(
            "key", F.when(sure, F.element_at(names, F.array_position("odds", top).cast("int"))).otherwise("und").alias("language"),
            F.when(sure, 1 / share).otherwise(1.0).alias("probability"), "declared",
        )
    )
