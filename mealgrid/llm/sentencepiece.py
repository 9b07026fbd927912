"""Encoding with a SentencePiece BPE model, and decoding back.

The result of merging pairs by score is found without merging whole texts.  Going from left
to right, the longest piece that starts at a position (found by one Aho-Corasick scan) is
taken if it is compatible with the piece before it: merging the characters of both again
must give exactly these two.  Otherwise the next shorter piece is tried, and where none is
left the last piece is taken back and its end marked in a bit field as a position from which
no encoding goes on.  A sequence of pieces that are all compatible with their neighbours is
the one that merging gives.

No piece but a run of spaces holds a space after another character, so words are encoded on
their own and remembered.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from mealgrid.llm.text import Remembered

SPACE = "▁"
#: Words that a worker surely remembers.
REMEMBERED = 400_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: Rows that are encoded and handed on together.
ROWS = 512


class MergeModel:
    """A BPE model with byte fallback and identity normalisation, from its file's bytes."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec, norm = proto.trainer_spec, proto.normalizer_spec
        pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        inner = [p for p in self.ids if SPACE in p[1:] and p.strip(SPACE)]
        if spec.model_type != 2 or not spec.byte_fallback or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix or "\n" in "".join(self.ids) or inner:
            raise ValueError("only BPE models with byte fallback, identity normalisation and pieces within words are handled")
        self.pieces = pieces
        self.size = [*map(len, pieces), 0]  # of no piece, -1: 0
        self.order = {p: -proto.pieces[i].score for p, i in self.ids.items()}
        self.begin, self.end = pieces.index("<s>"), pieces.index("</s>")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in proto.pieces]
        for value, i in self.bytes.items():
            self.surface[i] = bytes([value])
        for i, p in enumerate(proto.pieces):
            if p.type == UNKNOWN:
                self.surface[i] = spec.unk_surface.encode()
        self.silent = {i for i, p in enumerate(proto.pieces) if p.type == CONTROL}
        self.ends = ahocorasick.Automaton()  # over reversed pieces: a scan from the right meets starts
        for piece, i in self.ids.items():
            self.ends.add_word(piece[::-1], i)
        self.ends.make_automaton()
        self.compatible = lru_cache(1 << 20)(self._compatible)
        self.shorter = lru_cache(None)(self._shorter)

    def merge(self, text: str) -> list[str]:
        """Merge adjacent symbols by score, best first and then leftmost, as long as any can."""
        size = len(text)
        parts, before, after = list(text), list(range(-1, size - 1)), list(range(1, size + 1))
        pairs = [(self.order[two], i, two) for i in range(size - 1) if (two := text[i : i + 2]) in self.order]
        heapify(pairs)
        while pairs:
            _, at, merged = heappop(pairs)
            right = after[at]
            if not parts[at] or right == size or parts[at] + parts[right] != merged:
                continue  # one of the two has been merged since
            parts[at], parts[right], after[at] = merged, "", after[right]
            if after[at] < size:
                before[after[at]] = at
            for i, j in ((before[at], at), (at, after[at])):
                if i >= 0 and j < size and (two := parts[i] + parts[j]) in self.order:
                    heappush(pairs, (self.order[two], i, two))
        return [p for p in parts if p]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging gives these two pieces back; left -1: the right one alone."""
        two = [self.pieces[i] for i in (left, right) if i >= 0]
        return self.merge("".join(two)) == two

    def _shorter(self, piece: int) -> int:
        """The longest piece that is a proper prefix of ``piece``, or -1."""
        text = self.pieces[piece]
        return next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)

    def packed(self, text: str) -> bytes:
        return array("I", self.encode_word(text)).tobytes()

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text that is encoded on its own."""
        if not text.strip(SPACE):  # the scores of these pieces tie, so their merges have no order that pairs reveal
            return [self.ids[p] for p in self.merge(text)]
        size = len(text)
        longest = [-1] * (size + 1)  # of the pieces that start at each position
        for end, piece in self.ends.iter(text[::-1]):
            at = size - 1 - end
            if self.size[piece] > self.size[longest[at]]:
                longest[at] = piece
        out, at = [], 0
        while at < size:
            if longest[at] < 0:  # no piece has this character
                out += [self.bytes[b] for b in text[at].encode()]
                at += 1
                continue
            stop = longest.index(-1, at)
            out += self._backtrack(longest, at, stop)
            at = stop
        return out

    def _backtrack(self, longest: list[int], start: int, stop: int) -> list[int]:
        """Pieces for the characters from start to stop, all of which some piece has."""
        taken, last, at, failed, piece = [], -1, start, 0, longest[start]
        while at < stop:
            while piece >= 0:
                end = at + self.size[piece]
                if end <= stop and not failed >> (end - start) & 1 and self.compatible(last, piece):
                    break
                piece = self.shorter(piece)
            if piece >= 0:
                taken.append(piece)
                at, last, piece = end, piece, longest[end]
            else:
                failed |= 1 << (at - start)
                piece = taken.pop()
                at -= self.size[piece]
                last, piece = taken[-1] if taken else -1, self.shorter(piece)
        return taken

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD each."""
        ids = ids.tolist()
        out = b"".join(map(self.surface.__getitem__, ids))
        first = next((self.pieces[i] for i in ids if i not in self.silent), "")
        if first.startswith(SPACE):
            out = out[1:]
        text = []
        while out:
            try:
                text.append(out.decode())
                break
            except UnicodeDecodeError as e:
                text += [out[: e.start].decode(), "�"]
                out = out[e.start + 1 :]
        return "".join(text)


def split_words(text: str) -> list[str]:
    """The parts of a text, with the space added in front, that are encoded on their own."""
    if not text:
        return []
    text = text.replace(SPACE, " ")
    if text[0] == " " or "  " in text:
        return re.findall(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n", SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")


_loaded: dict[int, tuple[MergeModel, Remembered]] = {}


def _model(model: bytes) -> tuple[MergeModel, Remembered]:
    """A worker's model and the packed ids of words, kept between its tasks."""
    key = hash(model)
    if key not in _loaded:
        _loaded.clear()
        made = MergeModel(model)
        _loaded[key] = made, Remembered(made.packed, REMEMBERED)
    return _loaded[key]


def encode(docs: DataFrame, model_path: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``ids``: the ids of each text with begin and end ids, as packed little-endian
    unsigned 32-bit integers.  A null text counts as empty.  ``model_path`` is read here.

    With ``decoded``, also add that column: the text that the ids give back, as ``decode``
    does, but without handing the ids to another worker.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    added = ["ids", "decoded"][: 1 + decoded]
    columns = [c for c in docs.columns if c not in added]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, words = _model(model.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (merges.begin, merges.end))
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                packed = [begin + b"".join(map(words.__getitem__, split_words(t.as_py() or ""))) + end for t in batch["__text"]]
                made = [pa.array(packed, pa.binary())]
                if decoded:
                    made.append(pa.array([merges.decode(np.frombuffer(x, "<u4")) for x in packed], pa.string()))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *made], [*columns, *added])

    schema = StructType([*docs.select(*columns).schema, *StructType().add("ids", "binary").add("decoded", "string")][: len(columns) + len(added)])
    return docs.select(*columns, F.col(text_col).alias("__text")).mapInArrow(work, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of the packed ``ids``; null ids give an empty text."""
    with open(model_path, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())
    columns = [c for c in encoded.columns if c != "decoded"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, _ = _model(model.value)
        for batch in batches:
            texts = [merges.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in batch["ids"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(texts, pa.string())], [*columns, "decoded"])

    schema = StructType([*encoded.select(*columns).schema, *StructType().add("decoded", "string")])
    return encoded.select(*columns).mapInArrow(work, schema)


def encoded_documents(spark: SparkSession, path: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document.

    The default model is piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text")
    return encode(docs, model_path, decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
