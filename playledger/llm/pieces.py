"""SentencePiece encoding by backtracking over longest matches, and decoding.

A merge-type (BPE) encoding is the only way to cut a text into pieces such that any
two neighbours, joined and merged anew, come apart at the same place again.  So a
text is cut from left to right into the longest pieces that fit their predecessor.
Where no piece fits, the position is marked as failed and the piece before it gives
way to its next shorter match.  A trie finds the longest match, only where a piece may
start.  Whether two neighbours stay apart follows from the last merge of each piece, so
nothing is merged anew.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.texts import TextFunction, WordMemory, map_texts

SPACE = "▁"
# One way to cut a text where no piece joins two characters; ``PieceEncoder.chunks`` finds all such places.
CHUNK = re.compile(rb"\n| *[^ \n]+| +")
# Longer chunks are first cut where no piece joins two characters.
LONG = 64


class PieceEncoder:
    """Encodes chunks of text with the pieces of a merge-type SentencePiece model."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i)
        ids = {p.id_to_piece(i): i for i in range(p.get_piece_size()) if not special(i)}
        self.rank = {piece: -p.get_score(i) for piece, i in ids.items()}
        self.code = {piece: i.to_bytes(4, "little") for piece, i in ids.items()}
        self.byte_code = [p.piece_to_id(f"<0x{b:02X}>").to_bytes(4, "little") for b in range(256)]
        self.joined = {piece[i : i + 2] for piece in ids for i in range(len(piece) - 1)}
        if any("\n" in pair or pair[1] == SPACE != pair[0] for pair in self.joined):
            raise ValueError("the model has pieces that reach over a space or a line end")
        # Whether some piece may join two neighbouring bytes; the bytes of one character always stay together.
        self.joins = np.zeros((256, 256), bool)
        self.joins[:, 0x80:0xC0] = True
        for pair in self.joined:
            left, right = (c.replace(SPACE, " ").encode() for c in pair)
            self.joins[left[-1], right[0]] = True
        merged = {piece: self.merge(piece) for piece in ids if len(piece) > 1}
        merged = {piece: steps for piece, (parts, steps) in merged.items() if parts == [piece]}
        self.last_merge = {piece: steps[-1] for piece, steps in merged.items()}
        self.unordered = {piece for piece, steps in merged.items() if any(a[0] > b[0] for a, b in zip(steps, steps[1:]))}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        # The longest piece, or else the first character, that each start of a piece begins with.
        self.longest: dict[str, str] = {}
        for piece in [*merged, *(piece for piece in ids if len(piece) == 1)]:
            self.trie.add_word(piece)
            for start in (piece[:n] for n in range(1, len(piece) + 1)):
                if start not in self.longest:
                    self.longest[start] = start if len(start) == 1 or start in merged else self.longest[start[:-1]]
        self.most = max(map(len, self.longest), default=1)
        self.fits = WordMemory(self.stay_apart)

    def merge(self, text: str) -> tuple[list[str], list[tuple[float, str, str]]]:
        """Merge the best-ranked neighbours, leftmost first, until none is a piece.

        Returns what is left, and the rank and both sides of each merge in turn.
        """
        parts, steps, rank, never = list(text), [], self.rank.get, float("inf")
        ranks = [rank(a + b, never) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            steps.append((best, parts[i], parts[i + 1]))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], never)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], never)
        return parts, steps

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the text of two pieces, merged from its characters, ends as these two.

        Takes back the merges at the border, latest first.  The two would not have come
        about if what then meets there makes a piece that ranks before the next merge of
        either side.  This needs pieces whose merges went by rank; others are merged anew.
        """
        left, right = pair
        if left in self.unordered or right in self.unordered:
            return self.merge(left + right)[0] == [left, right]
        rank, last_merge, never = self.rank.get, self.last_merge.get, float("inf")
        character = (-never, "", "")
        left_next = right_next = never
        while True:
            across = rank(left + right, never)
            # Of equal ranks the leftmost merges first.
            if across < left_next and across <= right_next:
                return False
            (left_rank, _, inner_left), (right_rank, inner_right, _) = last_merge(left, character), last_merge(right, character)
            if left_rank > right_rank:
                left, left_next = inner_left, left_rank
            elif inner_right:
                right, right_next = inner_right, right_rank
            else:
                return True

    def cut(self, text: str) -> list[str]:
        """The pieces of a non-empty text; characters outside the vocabulary stand alone."""
        size, most, fits, longest, known_start = len(text), self.most, self.fits, self.longest, self.trie.longest_prefix
        failed = bytearray(size + 1)
        pieces: list[str] = []
        at, last, piece = 0, "", ""
        while at < size:
            if not piece:
                ahead = text[at : at + most]
                start = ahead[: known_start(ahead) or 1]
                piece = longest.get(start, start)
            end = at + len(piece)
            if not failed[end] and (not at or fits[last, piece]):
                pieces.append(piece)
                at, last, piece = end, piece, ""
            elif len(piece) > 1:
                piece = longest[piece[:-1]]
            else:
                failed[at] = True
                piece = pieces.pop()
                at -= len(piece)
                last = pieces[-1] if pieces else ""
        return pieces

    def apart(self, text: str) -> list[str]:
        """``text`` cut wherever no piece joins two characters."""
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.joined]
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def chunks(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """``texts`` cut wherever no piece joins two characters, and where the chunks of each text start and end."""
        joined, ends = b"".join(texts), np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(joined, np.uint8)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.joins[data[:-1], data[1:]]
        cut[ends] = True
        places = np.flatnonzero(cut)
        chunks = pa.Array.from_buffers(pa.large_binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(joined)])
        return chunks.dictionary_encode(), np.searchsorted(places, ends)

    def encode(self, chunk: bytes) -> bytes:
        """The ids of a chunk as little-endian 32-bit integers."""
        text = chunk.decode("utf-8", "replace").replace(" ", SPACE)
        pieces = self.cut(text) if len(text) <= LONG else [piece for part in self.apart(text) for piece in self.cut(part)]
        return b"".join([self.code.get(piece) or b"".join([self.byte_code[b] for b in piece.encode()]) for piece in pieces])


@functools.lru_cache(maxsize=1)
def _encoder(model: bytes) -> tuple[PieceEncoder, WordMemory]:
    encoder = PieceEncoder(model)
    return encoder, WordMemory(encoder.encode, 400_000)


def read_model(path: str) -> bytes:
    """A tokenizer file's bytes, to be sent along with tasks; such files are a few MB at most."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, model: bytes, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``ids`` (array of int) and ``decoded`` (string) of every whole text.

    The ids equal those of the sentencepiece library without begin and end ids;
    ``decoded`` is what the library's decoder makes of them.  Null and empty texts
    have no ids and decode to the empty text.  Rows are handled one by one, so repeats,
    null ids and further columns need no care.
    """

    def make() -> TextFunction:
        encoder, known = _encoder(model)
        mark = SPACE.encode()

        def of(texts: list[bytes]) -> dict:
            chunks, bounds = encoder.chunks([b" " + t.replace(mark, b" ") if t else b"" for t in texts])
            # Each different chunk is looked up once, then its ids are put wherever it stands.
            codes = [known[c] for c in chunks.dictionary.to_numpy(zero_copy_only=False).tolist()]
            _, places, data = pa.array(codes, pa.large_binary()).take(chunks.indices).buffers()
            flat = np.frombuffer(data or b"", "<i4")
            ends = np.frombuffer(places, np.int64)[bounds] // 4
            decoded = [encoder.processor.decode(flat[a:b].tolist()) if b > a else "" for a, b in zip(ends, ends[1:])]
            return {"ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[: ends[-1]], pa.int32())), "decoded": decoded}

        return of

    return map_texts(docs, make, "ids array<int>, decoded string", keep)


def ids_digest(ids: str = "ids") -> Column:
    """SHA-256 of the decimal ids joined by commas, in lower-case hex."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
