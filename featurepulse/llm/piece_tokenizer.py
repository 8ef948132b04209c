"""Encoding texts into the pieces of a SentencePiece model, and back.

The model was built by merging: its scores are the order of merges and must not be
added up.  An Aho-Corasick automaton over all pieces reads a text once.  At every
position it reports the pieces that end there (following its output links).  The
Viterbi step keeps the one that merging would leave standing beside the best piece
before it; there is exactly one.  Whether two pieces stay apart is found by merging
their joint text, once per pair.  Characters that no piece covers become byte pieces,
so that decoding gives back the exact text.

No piece continues from a non-blank into a blank, so the segmentation of a
text is that of its blank-led words side by side.  Each worker remembers short
words it has segmented, up to a fixed number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from featurepulse.llm.textbytes import slices

BLANK = "▁"
_CACHED_WORDS = 400_000
_CACHED_PAIRS = 1_000_000
_LONGEST_CACHED = 40
_NONE, _BYTES = -2, -1


class PieceTokenizer:
    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        self.automaton = ahocorasick.Automaton()
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        self.scores: dict[str, float] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(BLANK, " ").encode())
                self.scores[piece] = model.get_score(i)
        for piece in self.scores:
            # A piece that merging never builds is never used.
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (model.piece_to_id(piece), len(piece)))
        self.automaton.make_automaton()
        if any(BLANK in p.lstrip(BLANK) for p in self.scores):
            raise ValueError("a piece holds a blank after another character, so words cannot be segmented on their own")
        # Line ends that occur in no piece separate words too.
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.scores))
        self.words = re.compile(f"[{alone}]| +[^ {alone}]*|[^ {alone}]+" if alone else " +[^ ]*|[^ ]+")
        self._known: dict[str, bytes] = {}
        self._apart: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """``text`` with its characters merged into pieces, the best-scored pair first, the leftmost of equal ones."""
        parts = list(text)
        while len(parts) > 1:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in self.scores]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are."""
        return self.merged(left + right) == [left, right]

    def segment(self, word: str) -> list[int]:
        """Ids of the pieces of a word."""
        # A literal blank mark in the text is not a blank: it goes to byte pieces.
        text = word.replace(BLANK, "\0").replace(" ", BLANK)
        scores, apart = self.scores, self._apart
        # The last piece of the text before each position, and where it starts.  Byte pieces stand next to anything.
        last, begin = [_NONE] * (len(text) + 1), list(range(-1, len(text)))
        last[0] = _BYTES
        strange = [i for i, c in enumerate(text) if c not in scores]
        for end, (piece, size) in self.automaton.iter(text):
            if last[end + 1] != _NONE:
                continue
            while strange and strange[0] < end:
                last[strange.pop(0) + 1] = _BYTES
            start = end + 1 - size
            before = last[start]
            if before == _NONE:
                continue
            if before != _BYTES:
                pair = before << 32 | piece
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) >= _CACHED_PAIRS:
                        apart.clear()
                    fits = apart[pair] = self.stay_apart(text[begin[start] : start], text[start : end + 1])
                if not fits:
                    continue
            last[end + 1], begin[end + 1] = piece, start
        ids, at = [], len(text)
        while at:
            piece = last[at]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            at = begin[at]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a text; a blank is put before it, as the model expects."""
        parts = self.words.findall(" " + text) if text else []
        try:
            return np.frombuffer(b"".join(map(self._known.__getitem__, parts)), np.int32)
        except KeyError:
            new = set(parts).difference(self._known)
        if len(self._known) + len(new) > _CACHED_WORDS:
            self._known.clear()
            new = set(parts)
        ids = {w: np.array(self.segment(w), np.int32).tobytes() for w in new}
        self._known |= {w: i for w, i in ids.items() if len(w) <= _LONGEST_CACHED}
        return np.frombuffer(b"".join([ids[w] if w in ids else self._known[w] for w in parts]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank put before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=2)
def tokenizer_of(model_path: str) -> PieceTokenizer:
    """The worker's tokenizer for a model file."""
    return PieceTokenizer(model_path)


def encoded(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``pieces`` (ids) and ``round_trip``, whether decoding them gives the text back.

    One row per row of ``documents``.  A null or empty text has no pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(model_path)
        for batch in batches:
            for part in slices(batch):
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = [tokenizer.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                same = [tokenizer.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                pieces = pa.ListArray.from_arrays(ends, np.concatenate(ids))
                yield pa.record_batch([part["doc_id"], pieces, pa.array(same)], ["doc_id", "pieces", "round_trip"])

    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, pieces array<int>, round_trip boolean")
