"""SentencePiece encoding by suffix-array matching, and decoding.

A batch's distinct words are joined into one text and its suffixes are sorted.  A binary search for
every piece of the vocabulary then gives all its occurrences as one range, which costs the same
for a rare piece and a common one.  Each occurrence is an edge from its start to its end; sorted by
position, the edges answer which neighbours may merge, and with what rank.  The words are relaxed
side by side: in each round, every word merges its pair of the best rank, until no edge spans two
neighbours.
"""

from __future__ import annotations

import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellwave.llm.arrow import list_column, pieces

#: Bytes of a suffix that are compared at once: sorting uses the first eight, and longer pieces are checked afterwards.
_KEY_BYTES = 16
#: Distinct words that a task remembers before it starts anew.
REMEMBERED_WORDS = 600_000
#: Bytes of text encoded at once; matching takes some two hundred times as much memory.
ENCODED_BYTES = 512 << 10
_NEVER = np.int64(1 << 62)
#: Long runs of spaces are cut into runs of the longest piece of spaces, as far as 32 more follow.
_WORD = re.compile(rb" {16}(?= {32})| *[^ ]+| +")
_SPACE = "▁".encode()


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes with a plain space as the word mark, and what each id stands for."""

    texts: tuple[bytes, ...]  # by id; control pieces are empty
    matched: np.ndarray  # ids of the pieces that may match text
    ranks: np.ndarray  # by id, 0 for the best score
    byte_ids: np.ndarray  # id of each single byte

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a model file of the BPE kind with byte fallback and without text normalisation."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        sample = "ﬁ  A  "
        if model.decode(model.encode(sample)) != sample:
            raise ValueError(f"{path} normalises text, which is not supported")
        size, byte_ids, matched, texts = model.get_piece_size(), np.zeros(256, np.int32), [], []
        for number in range(size):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                byte_ids[int(piece[3:5], 16)] = number
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(number) or model.is_unknown(number) or model.is_unused(number):
                texts.append(b"")
            else:
                matched.append(number)
                texts.append(piece.encode().replace(_SPACE, b" "))
        runs = [model.encode(" " * length) for length in (79, 95)]
        if runs[1] != runs[0][:1] + runs[0] or texts[runs[0][0]] != b" " * 16:
            raise ValueError(f"{path} does not divide runs of spaces from the left into pieces of 16")
        if not byte_ids.any():
            raise ValueError(f"{path} has no byte pieces")
        if any(b" " in texts[number].lstrip(b" ") for number in matched):
            raise ValueError(f"{path} has pieces of several words")
        scores = np.array([model.get_score(number) for number in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1]
        return cls(tuple(texts), np.array(matched), ranks.astype(np.int64), byte_ids)


def _packed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first eight bytes from every position as one number, and the next eight, zeros after the end."""
    keys = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        keys[:-step] = (keys[:-step] << np.uint64(8 * step)) | keys[step:]
    return keys[: len(data)], keys[8 : len(data) + 8]


class Encoder:
    """Encodes texts with a vocabulary and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        texts = [vocabulary.texts[number] for number in vocabulary.matched]
        self._lengths = np.array([len(text) for text in texts])
        pad = lambda fill: np.frombuffer(b"".join(t[:_KEY_BYTES].ljust(_KEY_BYTES, fill) for t in texts), ">u8").reshape(-1, 2).astype(np.uint64)
        self._from, self._to = pad(b"\x00"), pad(b"\xff")
        self._mask = ~(self._from[:, 1] ^ self._to[:, 1])  # the bits of the second eight bytes that count
        self._shared = np.bincount(vocabulary.ranks[vocabulary.matched]) > 1
        self._stride = int(self._lengths.max()) + 1
        self._forget()

    def _forget(self) -> None:
        self._known: dict[bytes, int] = {}
        self._tokens, self._counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of pieces: sorted keys ``start * stride + length``, and piece ids."""
        high, low = _packed(data)
        starts = np.flatnonzero((data & 0xC0) != 0x80)  # no piece begins inside a character
        order = starts[np.argsort(high[starts], kind="stable")]
        high = high[order]
        first = np.searchsorted(high, self._from[:, 0], "left")
        counts = np.searchsorted(high, self._to[:, 0], "right") - first
        piece = np.repeat(np.arange(len(counts)), counts)
        at = order[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(len(piece))]
        length = self._lengths[piece]
        keep = at + length <= len(data)
        longer = np.flatnonzero(keep & (length > 8))
        keep[longer] = ((low[at[longer]] ^ self._from[piece[longer], 1]) & self._mask[piece[longer]]) == 0
        for place in np.flatnonzero(keep & (length > _KEY_BYTES)):
            text = self.vocabulary.texts[self.vocabulary.matched[piece[place]]]
            keep[place] = data[at[place] : at[place] + len(text)].tobytes() == text
        keys = at[keep] * self._stride + length[keep]
        by_position = np.argsort(keys, kind="stable")
        return keys[by_position], self.vocabulary.matched[piece[keep][by_position]]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and the number of ids of each."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        ends = np.cumsum([len(word) for word in words])
        keys, ids = self.edges(data)

        def edge(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """The piece that spans from start to end, or -1."""
            wanted = start * self._stride + np.minimum(end - start, self._stride - 1)
            place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            fits = (keys[place] == wanted) & (end - start < self._stride) if len(keys) else np.zeros(len(start), bool)
            return np.where(fits, ids[place] if len(keys) else 0, -1)

        ranks, cut = self.vocabulary.ranks, (data & 0xC0) != 0x80
        start = np.flatnonzero(cut)
        word = np.searchsorted(ends, start, "right")
        end = np.append(start[1:], len(data))

        def worth(left: np.ndarray) -> np.ndarray:
            """The rank of the piece that these symbols form with their successors."""
            found = edge(start[left], end[left + 1])
            return np.where((found >= 0) & (word[left] == word[left + 1]), ranks[found], _NEVER)

        value = np.append(worth(np.arange(len(start) - 1)), _NEVER)
        while True:
            # Words with nothing left to merge are done.
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(value, firsts) if len(firsts) else value
            best = np.repeat(best, np.diff(np.append(firsts, len(word))))
            going = best < _NEVER
            if not going.any():
                break
            if not going.all():
                start, end, word, value, best = (x[going] for x in (start, end, word, value, best))
            # The best pairs of a word are merged together; where they overlap, every other one.
            merge = value == best
            # Where several pieces share a rank, the order of merging matters, and only the first pair is merged.
            tied = np.flatnonzero(merge)
            tied = tied[self._shared[value[tied]]]
            if len(tied):
                merge[tied[1:][word[tied[1:]] == word[tied[:-1]]]] = False
            places = np.arange(len(value))
            run = np.maximum.accumulate(np.where(merge, 0, places + 1))
            left = np.flatnonzero(merge & ((places - run) % 2 == 0))
            # A merged pair that would next take the start of the pair after it goes first.
            close = np.flatnonzero(np.diff(left) == 2)
            if len(close):
                taken = edge(start[left[close]], end[left[close] + 2])
                left = np.delete(left, close[(taken >= 0) & (ranks[taken] < value[left[close]])] + 1)
            cut[start[left + 1]] = False
            end[left] = end[left + 1]
            stay = np.ones(len(start), dtype=bool)
            stay[left + 1] = False
            start, end, word, value = (x[stay] for x in (start, end, word, value))
            left -= np.arange(len(left))
            changed = np.zeros(len(value) + 1, dtype=bool)
            changed[left] = changed[left - 1] = True  # the last element stands for the place before the first
            again = np.flatnonzero(changed[: len(value) - 1])
            value[again] = worth(again)
            value[-1] = _NEVER
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        token = edge(start, end)
        length = np.where(token >= 0, 1, end - start)  # what is no piece is written byte by byte
        first = np.cumsum(length) - length
        out = np.repeat(token, length)
        spelled = np.flatnonzero(np.repeat(token < 0, length))
        source = np.repeat(start - first, length)[spelled] + spelled
        out[spelled] = self.vocabulary.byte_ids[data[source]]
        return out.astype(np.int32), np.bincount(np.searchsorted(ends, start, "right"), weights=length, minlength=len(words)).astype(np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and the number of ids of each; an empty text has none."""
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        split = [_WORD.findall(b" " + text.replace(_SPACE, b" ")) if text else [] for text in texts]
        fresh = list(set(chain.from_iterable(split)).difference(self._known))
        if fresh:
            self._known.update(zip(fresh, range(len(self._known), len(self._known) + len(fresh)), strict=True))
            tokens, counts = self._encode_words(fresh)
            self._tokens, self._counts = np.concatenate([self._tokens, tokens]), np.concatenate([self._counts, counts])
        order = np.fromiter(map(self._known.__getitem__, chain.from_iterable(split)), dtype=np.int64)
        counts = self._counts[order]
        starts = (np.cumsum(self._counts) - self._counts)[order]
        places = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        sums = np.concatenate([[0], np.cumsum(counts)])
        words = np.concatenate([[0], np.cumsum([len(words) for words in split])]).astype(int)
        return self._tokens[places], np.diff(sums[words])


@lru_cache(maxsize=1)
def _encoder(packed: bytes) -> Encoder:
    """The encoder of a worker process, which keeps the words it knows from one task to the next."""
    return Encoder(pickle.loads(packed))


def decode(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The texts that ids stand for, ``counts`` of them for each text."""
    lengths = np.array([len(text) for text in vocabulary.texts])
    table = np.frombuffer(b"".join(vocabulary.texts), dtype=np.uint8)
    size = lengths[ids]
    first = (np.cumsum(lengths) - lengths)[ids]
    data = table[np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())].tobytes()
    cuts = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(counts)]).astype(int)]
    return [data[a:b].removeprefix(b" ") for a, b in zip(cuts, cuts[1:], strict=False)]


def model_path(folder: str | None = None) -> str:
    """The model file in a folder of tokenizers, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``token_ids`` of every row's whole text, and whether decoding them gives the text back.

    Returns the id column, ``token_ids``, ``n_tokens`` and ``round_trip``.  ``round_trip`` is false only for texts with
    the character that stands for a space inside pieces, which comes back as a space.  A null or
    empty text has no tokens.  Repeated rows and null ids come back as they are; other columns are ignored.
    """

    packed = pickle.dumps(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(packed)
        for batch in pieces(batches, "text", ENCODED_BYTES):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            ids, counts = encoder.encode(texts)
            same = [a == b for a, b in zip(texts, decode(encoder.vocabulary, ids, counts), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), list_column(ids, counts), pa.array(counts.astype(np.int32)), pa.array(same, pa.bool_())],
                names=["id", "token_ids", "n_tokens", "round_trip"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return (
        docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
        .mapInArrow(encode, f"id {kind}, token_ids array<int>, n_tokens int, round_trip boolean")
        .withColumnRenamed("id", doc_id)
    )
