"""SentencePiece BPE ids of documents, found by backtracking over whole pieces, and the texts that they decode to.

Merging letter by letter is replaced by a search from left to right:

* an Aho-Corasick automaton over the reversed pieces finds the longest piece that starts at each position;
* two neighbours are compatible if merging their joined letters gives these two pieces again;
* a position at which no piece can follow is marked as failed, and the search steps back and tries a shorter piece.

A row of pieces whose neighbours are all compatible is the one that merging gives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: SentencePiece writes a space as this letter.
SPACE = "▁"
#: Latin letters or other signs with the spaces before them, or the spaces that end a text.
CHUNK = re.compile(" *[A-Za-zÀ-ÖØ-öø-ɏ]+| *[^A-Za-zÀ-ÖØ-öø-ɏ ]+| +")
#: Longer chunks are not kept in the cache.
LONGEST_CACHED = 64
#: Documents in a result batch.
BATCH = 512


class PieceEncoder:
    """Ids of texts under a SentencePiece BPE model with byte fallback and no rewriting of letters.

    No piece may hold a space after another sign or join Latin letters to other
    signs, so that words are encoded one by one. Pieces of spaces alone share the
    lowest score; they are merged last, from the left. Other models are refused.
    """

    def __init__(self, model: bytes, most_cached: int = 500_000) -> None:
        import ahocorasick
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        words = {p: -spec.pieces[i].score for p, i in pieces.items() if p.strip(SPACE)}
        known = (
            spec.trainer_spec.model_type == spec.trainer_spec.BPE
            and spec.trainer_spec.byte_fallback
            and rules.add_dummy_prefix
            and not (rules.remove_extra_whitespaces or rules.precompiled_charsmap)
            and all(p.type != kinds.USER_DEFINED for p in spec.pieces)
            and all(len(CHUNK.findall(p.replace(SPACE, " "))) == 1 for p in words)
            and not any(SPACE in p[1:] for p in words)
            and len(set(words.values())) == len(words)
            and max(words.values()) < min(-spec.pieces[i].score for p, i in pieces.items() if not p.strip(SPACE))
        )
        if not known:
            raise ValueError("not a BPE model with byte fallback, a leading space, letters as they are, and pieces within words")

        self.processor = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = self.processor.bos_id(), self.processor.eos_id()
        self.pieces, self.order = pieces, words
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.letters = {i: p for p, i in pieces.items()}
        self.starts = ahocorasick.Automaton()
        for piece in [*words, SPACE]:
            self.starts.add_word(piece[::-1], pieces[piece])
        self.starts.make_automaton()
        self.shorter: dict[int, int | None] = {}
        for piece in sorted([*words, SPACE], key=len):
            begins = (pieces.get(piece[:n]) for n in range(len(piece) - 1, 0, -1))
            self.shorter[pieces[piece]] = next((i for i in begins if i is not None), None)
        self.compatible = lru_cache(4 * most_cached)(self._compatible)
        self.cached = lru_cache(most_cached)(self._chunk)

    def merged(self, letters: str) -> list[str]:
        """The pieces that merging the best pair again and again leaves of a few letters."""
        parts = list(letters)
        while len(parts) > 1:
            pairs = [self.order.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(pairs)
            if best == np.inf:
                break
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _compatible(self, left: int | None, right: int) -> bool:
        pair = [self.letters[i] for i in (left, right) if i is not None]
        return self.merged("".join(pair)) == pair

    def word(self, letters: str) -> list[int]:
        """Ids of letters among which only the first may be a space."""
        size = len(letters)
        longest: list[int | None] = [None] * size
        for end, piece in self.starts.iter(letters[::-1]):
            if longest[size - 1 - end] is None:  # the longest comes first
                longest[size - 1 - end] = piece
        failed = bytearray(size + 1)
        found: list[int] = []  # pieces since the last letter that is in no piece
        ids: list[int] = []
        at = 0
        while at < size:
            piece = longest[at]
            if piece is None:
                ids += found + [self.bytes[b] for b in letters[at].encode()]
                found, at = [], at + 1
                continue
            while piece is not None or found:
                if piece is None:
                    failed[at] = 1
                    piece = found.pop()
                    at -= len(self.letters[piece])
                elif not failed[at + len(self.letters[piece])] and self.compatible(found[-1] if found else None, piece):
                    break
                piece = self.shorter[piece]
            found.append(piece)
            at += len(self.letters[piece])
        return ids + found

    def spaces(self, count: int) -> list[int]:
        """Ids of ``count`` spaces: pieces of spaces share one score, so the first one grows as long as it can."""
        ids = []
        while count:
            size = max(n for n in range(1, min(count, 64) + 1) if SPACE * n in self.pieces)
            ids.append(self.pieces[SPACE * size])
            count -= size
        return ids

    def _chunk(self, chunk: str) -> bytes:
        word = chunk.lstrip(" ")
        before = len(chunk) - len(word)
        ids = self.word(SPACE * min(before, 1) + word) if word else []
        if before and word:
            # The last space belongs to the word, unless no piece joins them.
            alone = ids[0] == self.pieces[SPACE]
            before, ids = before - (not alone), ids[alone:]
        return np.array(self.spaces(before) + ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids of a text, with begin and end, as little-endian unsigned 32-bit integers."""
        chunks = CHUNK.findall(" " + text.replace(SPACE, " ")) if text else []
        ids = [self.cached(c) if len(c) <= LONGEST_CACHED else self._chunk(c) for c in chunks]
        return b"".join([np.array(self.begin, "<u4").tobytes(), *ids, np.array(self.end, "<u4").tobytes()])

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` of every document under the SentencePiece model in ``model``.

    ``ids`` are little-endian unsigned 32-bit integers with begin and end;
    ``decoded`` is the text that they stand for. Whole texts are encoded; null
    texts count as empty, rows that share a ``doc_id`` or lack one keep a row
    each, other columns are ignored, and an empty table gives an empty result.
    """
    # A Python worker keeps the value, and with it the encoder and its cache, from task to task.
    kept = documents.sparkSession.sparkContext.broadcast({"model": model})

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = kept.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["model"])
        encoder = state["encoder"]
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH):
                some = batch.slice(i, BATCH)
                ids = [encoder.encode(t) for t in some["text"].cast(pa.string()).to_pylist()]
                columns = {
                    "doc_id": some["doc_id"],
                    "n_tokens": pa.array([len(b) // 4 for b in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                    "decoded": pa.array([encoder.decode(b) for b in ids], pa.string()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    # Encoding replaces what is no UTF-8, which Python would refuse.
    texts = documents.select("doc_id", F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, n_tokens long, ids binary, decoded string")
