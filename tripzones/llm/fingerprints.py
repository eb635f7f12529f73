"""Document fingerprints from statistically improbable features.

Every 64-byte window of a text has an entropy. Windows of very low or very high entropy are common
to many documents, so a window ranks by how far its entropy lies from the rare middle range. A window
that ranks best in many of the neighbourhoods around it is a feature. Features go into a chain of
Bloom filters, each of which takes a fixed number; two fingerprints are alike as far as their filters'
bits overlap beyond chance.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripzones.llm.textbytes import running_hash, span_hash, text_chunks

WINDOW = 64
#: Neighbourhoods in which a window must rank best to be a feature.
_POPULARITY = 16
_FILTER_BITS, _FILTER_FEATURES, _BITS_EACH = 2048, 160, 5
#: Entropy, in bits, at which windows say most about their document, and which ones say nothing.
_RAREST_ENTROPY, _LEAST_ENTROPY = 4.4, 1.0
_PRECISION = 1 << 20
_NO_RANK = 65535


def _window_entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of each window in bits, from how often each byte occurs among its neighbours."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        equal = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += equal
        after[:-step] += equal
    n = np.arange(WINDOW + 1)
    # Whole numbers add up exactly, so a window's entropy doesn't depend on what stands before it.
    gain = np.diff(np.rint(n * np.log2(np.maximum(n, 1)) * _PRECISION).astype(np.int64))
    # A window's sum changes by what its new byte adds and by what the byte that leaves takes away.
    added, lost = np.cumsum(gain[before]), np.cumsum(gain[after])
    total = added[WINDOW - 1 :]
    total[1:] -= lost[: len(total) - 1]
    return np.log2(WINDOW) - total / (WINDOW * _PRECISION)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the features in ascending order, and each one's document.

    A neighbourhood is a window and the 63 after it, as far as the document goes. No window of the next
    document can win there, as a document's last 63 bytes start none.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    entropy = _window_entropies(data)
    whole = np.ones(len(data), bool)
    for back in range(1, WINDOW):
        whole[np.maximum(offsets[1:] - back, offsets[:-1])[offsets[1:] > offsets[:-1]]] = False
    whole = whole[: len(entropy)]
    rank = np.minimum(np.abs(entropy - _RAREST_ENTROPY) * 1000, _NO_RANK - 1).astype(np.int64)
    rank[(entropy < _LEAST_ENTROPY) | ~whole] = _NO_RANK
    best = np.full(len(rank) + WINDOW - 1, _NO_RANK << 40)
    best[: len(rank)] = (rank << 40) | np.arange(len(rank))
    for step in (1, 2, 4, 8, 16, 32):
        best = np.minimum(best[:-step], best[step:])
    winners = best[whole & (best >> 40 < _NO_RANK)] & ((1 << 40) - 1)
    popularity = np.bincount(winners, minlength=1)
    places = np.flatnonzero(popularity >= _POPULARITY)
    return places, np.searchsorted(offsets, places, "right") - 1


def _digests(texts: pa.Array) -> list[str]:
    found = []
    for _, _, data, offsets in text_chunks(pa.record_batch({"text": texts}), size=1 << 18):
        sums = running_hash(data)
        places, docs = _features(data, offsets)
        features = pd.DataFrame({"doc": docs, "key": span_hash(sums, places, places + WINDOW)}).drop_duplicates()
        # A document without features has one: its whole text.
        bare = np.setdiff1d(np.flatnonzero(np.diff(offsets)), docs)
        rest = pd.DataFrame({"doc": bare, "key": span_hash(sums, offsets[bare], offsets[bare + 1])})
        features = pd.concat([features, rest]).sort_values("doc", kind="stable")
        docs, keys = features["doc"].to_numpy(), features["key"].to_numpy()
        n = np.bincount(docs, minlength=len(offsets) - 1)
        heads = np.concatenate([[0], np.cumsum(-(-n // _FILTER_FEATURES))])
        which = heads[docs] + (np.arange(len(docs)) - (np.cumsum(n) - n)[docs]) // _FILTER_FEATURES
        filters = np.zeros((heads[-1], _FILTER_BITS), bool)
        for i in range(_BITS_EACH):
            filters[which, (keys >> np.uint64(11 * i)) % np.uint64(_FILTER_BITS)] = True
        packed = np.packbits(filters, axis=1)
        found += [b64encode(packed[a:b].tobytes()).decode() for a, b in zip(heads[:-1], heads[1:], strict=True)]
    return found


def _slices(batches: Iterator[pa.RecordBatch], columns: list[str], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about `size` bytes of text in `columns`; a longer row makes a run of its own."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
        ends, first = np.cumsum(sizes), 0
        while first < batch.num_rows:
            end = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + size, "right")))
            yield batch.slice(first, end - first)
            first = end


def with_fingerprints(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: `names` maps the text's name to the fingerprint's.

    Text columns are dropped, others are kept; a column with a fingerprint's name is replaced. Null and
    empty texts have the empty fingerprint. A text without features, such as a short one, has one: the
    whole text. Equal texts have equal fingerprints.
    """
    others = [f for f in df.schema if f.name not in names and f.name not in names.values()]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, list(names)):
            # Texts that several rows or columns share are looked at once.
            texts = pa.chunked_array([batch.column(text).cast(pa.large_string()).fill_null("") for text in names]).dictionary_encode().combine_chunks()
            prints = pa.array(_digests(texts.dictionary), pa.string()).take(texts.indices)
            yield pa.record_batch(
                {f.name: batch.column(f.name) for f in others}
                | {new: prints.slice(i * batch.num_rows, batch.num_rows) for i, new in enumerate(names.values())}
            )

    return df.select(*[f.name for f in others], *names).mapInArrow(
        add, StructType([*others, *(StructField(new, StringType()) for new in names.values())])
    )


def _likeness(one: str, two: str) -> float:
    if one == two:
        return 1.0
    if not one or not two:
        return 0.0
    a, b = sorted((np.unpackbits(np.frombuffer(b64decode(x), np.uint8)).reshape(-1, _FILTER_BITS).astype(np.float32) for x in (one, two)), key=len)
    n, m = a.sum(1)[:, None], b.sum(1)[None, :]
    chance, most = n * m / _FILTER_BITS, np.minimum(n, m)
    # Bits beyond chance, against the most there could be; noise of two deviations counts as chance.
    floor = chance + 2 * np.sqrt(chance)
    score = np.clip((a @ b.T - floor) / np.maximum(most - floor, 1), 0, 1)
    return float(score.max(1).mean())


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, two: pd.Series) -> pd.Series:
    """How alike two fingerprints are, from 0 to 1. Each filter of the shorter one takes its best match."""
    return pd.Series([_likeness(a or "", b or "") for a, b in zip(one, two, strict=True)], dtype="float64")
