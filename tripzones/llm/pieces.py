"""SentencePiece encoding with the n best segmentations, and exact decoding.

A text's possible pieces form a lattice. A forward Viterbi pass finds the best score from the start to
each position. The search then goes backward from the end with A*: what is left to the start has
exactly that score, so segmentations come out best first and none is expanded in vain. Both go through
thousands of words at a time, as arrays.

Pieces never cross a blank, nor stand between characters that no piece holds side by side. So texts fall into
parts, and each distinct part is a lattice of its own that is solved once for many texts. The n best segmentations
of a text are put together from those of its parts.
"""

import heapq
import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tripzones.llm.textbytes import text_chunks

_BLANK = "▁"
#: Bytes of text whose distinct parts are solved together.
_CHUNK = 1 << 21


def _next_best(losses: list[list[float]], n: int) -> list[tuple[float, list[tuple[int, int]]]]:
    """The `n` cheapest ways to change parts, cheapest first: loss, and the changed parts with the number of their new way.

    `losses` has what the other ways of each part lose, in ascending order; parts come by their first loss.
    """
    if not losses:
        return []
    # Each choice gives some parts, up to `last`, another way. The next choices give that part its next way, or the
    # part behind it its second one, with or without going back to the best in `last`.
    queue, found = [(losses[0][0], 0, ((0, 0),))], []
    while queue and len(found) < n:
        loss, last, chosen = heapq.heappop(queue)
        found.append((loss, [(part, way + 1) for part, way in chosen]))
        way, ways = chosen[-1][1], losses[last]
        if way + 1 < len(ways):
            heapq.heappush(queue, (loss + ways[way + 1] - ways[way], last, (*chosen[:-1], (last, way + 1))))
        if last + 1 < len(losses):
            step = losses[last + 1][0]
            heapq.heappush(queue, (loss + step, last + 1, (*chosen, (last + 1, 0))))
            if way == 0:
                heapq.heappush(queue, (loss + step - ways[0], last + 1, (*chosen[:-1], (last + 1, 0))))
    return found


def _stretches(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of stretches that follow each other: begin, begin + 1, and so on."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _codes(data: bytes) -> np.ndarray:
    """Code points of UTF-8 text."""
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32).astype(np.int64)


#: No piece ends here.
_NONE = np.iinfo(np.int32).min


class PieceLattice:
    """Segmentations of words into the pieces of a SentencePiece model with byte fallback.

    Piece scores are log probabilities by Zipf's law from the pieces' ranks, as models made by merging
    rank their pieces but give no probabilities. Characters without a piece become their UTF-8 bytes.
    """

    #: Characters of parts that are segmented together. Each takes some 300 bytes.
    MOST_CHARS = 1 << 16

    def __init__(self, model: bytes, n: int = 2) -> None:
        """`n` is how many segmentations `encode` gives."""
        self.n = n
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        surfaces, self.bytes = [b""] * len(pieces), np.zeros(256, np.int32)
        self.known: dict[str, tuple[int, float]] = {}
        for i in range(len(pieces)):
            if pieces.is_byte(i):
                value = int(pieces.id_to_piece(i)[3:-1], 16)
                self.bytes[value], surfaces[i] = i, bytes([value])
            elif not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)):
                piece = pieces.id_to_piece(i).replace(_BLANK, " ")
                surfaces[i] = piece.encode()
                self.known[piece] = (i, -math.log(i + 1))
        self.surfaces = pa.array(surfaces, pa.large_binary())
        # Neighbouring characters that some piece holds. Between any others, every segmentation has a border.
        letters = {x: i for i, x in enumerate(sorted({x for piece in self.known for x in piece}), 1)}
        self.letter, self.joined = np.zeros(0x110000, np.int32), np.zeros((len(letters) + 1, len(letters) + 1), bool)
        self.letter[list(map(ord, letters))] = list(letters.values())
        pairs = {piece[i : i + 2] for piece in self.known for i in range(len(piece) - 1)}
        for one, two in pairs:
            self.joined[letters[one], letters[two]] = two != " "
        self.byte_score = -2 * math.log(len(pieces))
        self.longest = max(map(len, self.known), default=1)
        # A trie: each beginning of a piece has a number, found by that of the beginning before it and the next character.
        beginnings = {"": 0}
        for piece in self.known:
            for end in range(1, len(piece) + 1):
                beginnings.setdefault(piece[:end], len(beginnings))
        steps = np.array([beginnings[x[:-1]] << 21 | ord(x[-1]) for x in beginnings if x], np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order + 1
        self.piece, self.score = np.full(len(beginnings), -1, np.int32), np.full(len(beginnings), -np.inf)
        for piece, (i, score) in self.known.items():
            self.piece[beginnings[piece]], self.score[beginnings[piece]] = i, score

    def _edges(self, chars: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the piece that ends at each position, a column for each length, the longest first.

        A character that becomes its bytes has -1 less its code as id.
        """
        places = len(chars) + len(sizes)
        scores, ids = np.full((places, self.longest), -np.inf), np.zeros((places, self.longest), np.int32)
        at = np.arange(len(chars))
        start = at + np.repeat(np.arange(len(sizes)), sizes)
        left, node = np.repeat(begins + sizes, sizes) - start, np.zeros(len(chars), np.int64)
        for size in range(1, self.longest + 1):
            key = node << 21 | chars[at + size - 1]
            slot = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            hit = self.steps[slot] == key
            node = self.reached[slot]
            known = hit & (self.piece[node] >= 0)
            if size == 1:
                lone = np.flatnonzero(~known)
                code = chars[lone]
                n_bytes = 1 + (code >= 1 << 7) + (code >= 1 << 11) + (code >= 1 << 16)
                scores[start[lone] + 1, -1], ids[start[lone] + 1, -1] = self.byte_score * n_bytes, -1 - code
            scores[start[known] + size, -size], ids[start[known] + size, -size] = self.score[node[known]], self.piece[node[known]]
            on = np.flatnonzero(hit & (left > size))
            at, start, left, node = at[on], start[on], left[on], node[on]
        return scores, ids

    def _spelled(self, chosen: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces that `chosen` has at its places, and how many each word has. `ends` are the words' last places."""
        at = np.flatnonzero(chosen != _NONE)
        ids, cuts = chosen[at], np.searchsorted(at, ends, "right")
        if len(lone := np.flatnonzero(ids < 0)):
            spelled = [chr(-1 - x).encode() for x in ids[lone].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[lone] = list(map(len, spelled))
            cuts = np.append(0, np.cumsum(sizes))[cuts]
            ids = np.repeat(ids, sizes)
            ids[ids < 0] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.diff(cuts, prepend=0)

    def _ways(self, chars: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The `n` best segmentations of each word. All words advance together.

        Returns the best score of each word, what each way loses against it (infinite if there are fewer), how many
        ids each way has, and all ids: those of all words' best ways, then of their second ones, and so on.
        """
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        scores, ids = self._edges(chars, begins, sizes)
        before = np.arange(-self.longest, 0)
        # Best score from a word's start to each place, and the column of the piece that ends there; of equally good ones, the longest.
        forward, follow = np.zeros(len(scores) + self.longest), np.zeros(len(scores), np.int64)
        order = np.argsort(-sizes, kind="stable")
        reaching = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right")
        for size, many in enumerate(reaching.tolist(), 1):
            place = begins[order[:many]] + size
            reached = forward[place[:, None] + before] + scores[place]
            follow[place] = best = reached.argmax(axis=1)
            forward[place] = reached[np.arange(many), best]

        word_of = np.repeat(np.arange(len(sizes)), sizes + 1)
        own, lost, place = np.arange(len(sizes)), np.zeros(len(sizes)), ends
        chosen = np.full(len(scores), _NONE, np.int32)
        total, losses, lengths, ways, spelled = forward[ends], np.full((n, len(sizes)), np.inf), np.zeros((n, len(sizes)), np.int64), [], []
        # Where a way can leave one found before: word, loss against the best way, place, column of the other piece, way left.
        exits = [np.zeros(0, kind) for kind in (np.int64, float, np.int64, np.int64, np.int64)]
        for turn in range(n):
            losses[turn, own] = total[own] - (total[own] - lost)
            here, new = own, [exits]
            while len(on := np.flatnonzero(place > begins[here])):
                here, lost, place = here[on], lost[on], place[on]
                best = follow[place]
                chosen[place] = ids[place, best]
                if turn < n - 1:
                    others = (lost + forward[place])[:, None] - (forward[place[:, None] + before] + scores[place])
                    others[np.arange(len(place)), best] = np.inf
                    row, column = np.nonzero(others < np.inf)
                    new.append([here[row], others[row, column], place[row], column, np.full(len(row), turn)])
                place = place + before[best]
            own_ids, lengths[turn] = self._spelled(chosen, ends)
            ways.append(chosen)
            spelled.append(own_ids)
            exits = [np.concatenate(parts) for parts in zip(*new, strict=True)]
            if turn == n - 1 or not len(exits[0]):
                break
            # Each word's next way takes the exit that loses least. Behind it, it is the way that it leaves.
            order = np.lexsort((exits[1], exits[0]))
            firsts = order[np.append(True, np.diff(exits[0][order]) > 0)]
            own, lost, place, column, left = (part[firsts] for part in exits)
            exits = [np.delete(part, firsts) for part in exits]
            border, parent = np.full(len(sizes), len(scores)), np.zeros(len(sizes), np.int64)
            border[own], parent[own] = place, left
            behind = np.flatnonzero(np.arange(len(scores)) > border[word_of])
            chosen = np.full(len(scores), _NONE, np.int32)
            chosen[behind] = np.stack(ways)[parent[word_of[behind]], behind]
            chosen[place] = ids[place, column]
            place = place + before[column]
        return total, losses, lengths, np.concatenate(spelled)

    def best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The `n` best segmentations of a word, best first: score and piece ids."""
        [total], losses, lengths, ids = self._ways(_codes(word.encode()), np.array([len(word)]), n)
        ways = np.split(ids, np.cumsum(lengths[:, 0])[:-1])
        return [(float(total - loss), way.tolist()) for loss, way in zip(losses[:, 0], ways, strict=True) if loss < np.inf]

    def _parts(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The parts of texts (UTF-8 bytes laid end to end), and where those of each text begin."""
        chars = self.letter[_codes(data.tobytes())]
        border = np.ones(len(chars), bool)
        border[1:] = ~self.joined[chars[:-1], chars[1:]]
        begins = np.zeros(len(data) + 1, bool)
        begins[:-1][(data & 0xC0) != 0x80] = border
        begins[offsets] = True
        places = np.flatnonzero(begins)
        parts = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(data)])
        return parts.dictionary_encode(), np.searchsorted(places, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.ListArray, np.ndarray, pa.ListArray]:
        """The n best segmentations of each text, or all if there are fewer: ids and score of the best one, and the others.

        `data` has the UTF-8 bytes of all texts, `offsets` where each begins and, last, where the last one ends.
        """
        n, (parts, firsts) = self.n, self._parts(data, offsets)
        # Parts of about the same length advance together.
        sizes = pc.utf8_length(parts.dictionary).to_numpy()
        order = np.argsort(sizes, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        part, sizes = rank[parts.indices.to_numpy()], sizes[order]
        chars = _codes(b"".join(parts.dictionary.take(pa.array(order)).cast(pa.large_binary()).to_pylist()))
        ends = np.append(0, np.cumsum(sizes))
        solved, first = [], 0
        while first < len(sizes):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + self.MOST_CHARS, "right")) - 1)
            solved.append(self._ways(chars[ends[first] : ends[last]], sizes[first:last], n))
            first = last
        if not solved:
            solved = [(np.zeros(0), np.zeros((n, 0)), np.zeros((n, 0), np.int64), np.zeros(0, np.int32))]
        total, losses, lengths = (np.concatenate(x, axis=-1) for x in list(zip(*solved, strict=True))[:3])
        ids = np.concatenate([x[3] for x in solved])
        starts = np.concatenate([before + (np.cumsum(x[2]) - x[2].ravel()).reshape(x[2].shape) for before, x in zip(np.cumsum([0, *(len(x[3]) for x in solved[:-1])]), solved, strict=True)], axis=-1)

        def lists(part: np.ndarray, way: np.ndarray | int, ends: np.ndarray) -> pa.ListArray:
            """Ids of the given ways of parts, as lists that end with the parts before `ends`."""
            own = lengths[way, part]
            cuts = np.append(0, np.cumsum(own))[np.append(0, ends)]
            return pa.ListArray.from_arrays(cuts.astype(np.int32), ids[_stretches(starts[way, part], own)])

        filled = np.flatnonzero(np.diff(firsts))
        score = np.zeros(len(firsts) - 1)
        if len(filled):
            score[filled] = np.add.reduceat(total[part], firsts[filled])
        best = lists(part, 0, firsts[1:])
        # Only the n - 1 parts whose second way loses least can differ from their best one.
        text_of = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        second = losses[1][part] if n > 1 else np.zeros(0)
        open_parts: list[list[int]] = [[] for _ in firsts[1:]]
        for _ in range(n - 1 if len(filled) else 0):
            least = np.full(len(firsts) - 1, np.inf)
            least[filled] = np.minimum.reduceat(second, firsts[filled])
            at = np.flatnonzero((second == least[text_of]) & (second < np.inf))
            texts, own = np.unique(text_of[at], return_index=True)
            for text, place in zip(texts.tolist(), at[own].tolist(), strict=True):
                open_parts[text].append(place)
            second[at[own]] = np.inf
        changes = [
            (text, loss, [(places[i], way) for i, way in changed])
            for text, places in enumerate(open_parts)
            for loss, changed in _next_best([[x for x in losses[1:, part[place]].tolist() if x < math.inf] for place in places], n - 1)
        ]
        texts = np.array([text for text, _, _ in changes], np.int64)
        many = np.diff(firsts)[texts]
        way, ends = np.zeros(many.sum(), np.int64), np.cumsum(many)
        for before, (text, _, changed) in zip((ends - many - firsts[texts]).tolist(), changes, strict=True):
            for place, other in changed:
                way[before + place] = other
        scores = score[texts] - np.array([loss for _, loss, _ in changes])
        others = pa.StructArray.from_arrays([lists(part[_stretches(firsts[texts], many)], way, ends), pa.array(scores, pa.float64())], ["ids", "score"])
        return best, score, pa.ListArray.from_arrays(np.searchsorted(texts, np.arange(len(firsts))).astype(np.int32), others)

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, character for character."""
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of each list of ids; a null list gives an empty text."""
        spelled = self.surfaces.take(ids.flatten())
        cuts = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()))
        _, places, data = spelled.buffers()
        offsets = np.frombuffer(places, np.int64)[cuts]
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data])
        return texts.cast(pa.binary()).cast(pa.string())


def _model(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


@cache
def _lattice(model: bytes, n: int = 2) -> PieceLattice:
    """One lattice for all tasks of a Python process, so that the model's tables are built once."""
    return PieceLattice(model, n)


def encode_pieces(docs: DataFrame, model_file: str, n: int = 2) -> DataFrame:
    """Encode each row's text in its `n` best segmentations: doc_id, ids, score, others.

    ids and score are the best one's; others lists ids and score of the second to n-th, best first, or of
    as many as exist. `docs` needs doc_id and text; other columns are ignored. `model_file` is read on the
    driver. Null and empty texts have no ids, score 0 and no others.
    """
    if n < 1:
        raise ValueError("n must be 1 or more")
    model = docs.sparkSession.sparkContext.broadcast(_model(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value, n)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch, size=_CHUNK):
                ids, score, others = lattice.encode(data, offsets)
                for i in range(0, end - first, 512):
                    yield pa.record_batch({"doc_id": batch.column("doc_id")[first + i : min(first + i + 512, end)], "ids": ids[i : i + 512], "score": score[i : i + 512], "others": others[i : i + 512]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, score double, others array<struct<ids:array<int>,score:double>>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add text, decoded from ids, to rows of `encode_pieces`. A null ids column gives an empty text."""
    model = encoded.sparkSession.sparkContext.broadcast(_model(model_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                yield pa.record_batch([*rows.columns, lattice.decode_all(rows.column("ids"))], names=[*rows.schema.names, "text"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))
