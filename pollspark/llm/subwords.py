"""SentencePiece encoding that keeps the place of every piece in the source.

A text is normalised by longest prefix through the model's compiled character
map, recording for every output byte where it came from. The pieces of the
normalised text are then projected back to byte spans of the original.
"""

from __future__ import annotations

import re
import struct
import sys
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2

from pollspark.llm.hashing import pieces

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
SEGMENT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
CACHED = 500_000     # segments whose pieces a task remembers
RESULT = "tokens struct<ids: array<int>, starts: array<int>, ends: array<int>, decoded: string>"


class Normaliser:
    """The character rules of a model: a double-array trie of UTF-8 prefixes,
    and their replacements."""

    def __init__(self, spec):
        self.spec = spec
        table = spec.precompiled_charsmap
        self.units, self.texts = (), b""
        if table:
            size = struct.unpack("<I", table[:4])[0]
            self.units = np.frombuffer(table[4:4 + size], "<u4").tolist()
            self.texts = table[4 + size:]

    @property
    def plain(self) -> bool:
        """Only spaces change, one to one, after a leading space."""
        return (not self.units and self.spec.add_dummy_prefix and self.spec.escape_whitespaces
                and not self.spec.remove_extra_whitespaces)

    def longest(self, data: bytes, at: int) -> tuple[bytes, int]:
        """Replacement of the longest mapped prefix at a position, and its
        length; an unmapped character stands for itself."""
        best = None
        if self.units:
            unit = self.units[0]
            node = (unit >> 10) << ((unit & 512) >> 6)
            for i in range(at, len(data)):
                node ^= data[i]
                unit = self.units[node]
                if unit & 0x800000FF != data[i]:
                    break
                node ^= (unit >> 10) << ((unit & 512) >> 6)
                if unit & 256:
                    best = self.units[node] & 0x7FFFFFFF, i + 1 - at
        if best:
            start, length = best
            return self.texts[start:self.texts.index(b"\0", start)], length
        size = 1 + sum(data[at] >= x for x in (0xC0, 0xE0, 0xF0))
        return data[at:at + size], size

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and the source byte each of its bytes starts at
        (with the end of the source as last entry)."""
        data, out, source, at = text.encode(), bytearray(), [], 0
        blank = SPACE.encode() if self.spec.escape_whitespaces else b" "
        squeeze = self.spec.remove_extra_whitespaces
        parts = []
        while at < len(data):
            new, size = self.longest(data, at)
            parts += [(new[i:i + 1], at) for i in range(len(new))]
            at += size
        if squeeze:
            kept = []
            for byte, place in parts:
                if byte != b" " or (kept and kept[-1][0] != b" "):
                    kept.append((byte, place))
            parts = kept[:-1] if kept and kept[-1][0] == b" " else kept
        if parts and self.spec.add_dummy_prefix:
            parts.insert(0, (b" ", parts[0][1]))
        for byte, place in parts:
            new = blank if byte == b" " else byte
            out += new
            source += [place] * len(new)
        return out.decode(errors="replace"), np.array([*source, len(data)], np.int64)


class Encoder:
    """Pieces of whole texts. No piece holds a space after another character,
    so words with their leading spaces are encoded on their own, once each."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(proto.normalizer_spec)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False)
        names = [p.piece for p in proto.pieces]
        byte = np.array([p.type == p.BYTE for p in proto.pieces])
        self.width = np.where(byte, 1, [len(p.encode()) for p in names])
        self.source_width = np.where(byte, 1, [len(p.replace(SPACE, " ").encode()) for p in names])
        self.splits = (proto.trainer_spec.byte_fallback
                       and not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in names))
        bare = sentencepiece_model_pb2.ModelProto.FromString(model)
        bare.normalizer_spec.CopyFrom(spec)
        self.bare = sentencepiece.SentencePieceProcessor(model_proto=bare.SerializeToString())
        self.known: dict[str, list[int]] = {}

    def encode(self, texts: list[str]) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
        """Ids and source byte spans of each text."""
        plain = [self.normalise.plain and self.splits and SPACE not in t for t in texts]
        forms = [((SPACE + t.replace(" ", SPACE)) if t else "", None) if p else self.normalise(t)
                 for t, p in zip(texts, plain)]
        parts = [SEGMENT.findall(f) if self.splits else [f] for f, _ in forms]
        if len(self.known) > CACHED:
            self.known.clear()
        new = list({s for p in parts for s in p}.difference(self.known))
        self.known.update(zip(new, self.bare.encode(new, num_threads=1)))
        out = []
        for (form, source), segments in zip(forms, parts):
            ids = list(chain.from_iterable(map(self.known.__getitem__, segments)))
            if source is None:
                ends = np.cumsum(self.source_width[ids]) - 1 if ids else np.zeros(0, np.int64)
                starts = np.concatenate([[0], ends[:-1]]) if ids else ends
            else:
                ends = self.ends(form, ids)
                starts = source[np.concatenate([[0], ends[:-1]]) if len(ends) else ends]
                ends = source[ends]
            out.append((ids, starts, ends))
        return out

    def ends(self, form: str, ids: list[int]) -> np.ndarray:
        """Where each piece ends in the bytes of a normalised text."""
        if self.library.unk_id() not in ids:
            return np.cumsum(self.width[ids]) if ids else np.zeros(0, np.int64)
        found = self.bare.encode(form, out_type="immutable_proto")
        places = np.cumsum([0, *(len(c.encode()) for c in form)])
        return places[[p.end for p in found.pieces]]


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``tokens``: ids (without begin or end
    ids), starts and ends (each piece's byte span in the UTF-8 source), and
    decoded (the library's decoding of the ids).

    The ids equal the library's for any text. A null or empty text has no
    pieces and decodes to an empty text. Bytes of one character that were
    encoded apart have a span each. A column named ``tokens`` is replaced.
    """
    columns = [c for c in docs.columns if c != "tokens"]
    model = Path(model_file).read_bytes()
    added = StructType.fromDDL(RESULT).fields

    def run(batches):
        encoder = Encoder(model)
        for batch in batches:
            for part in pieces(batch, text, 1 << 20):
                found = encoder.encode([t or "" for t in part.column(text).to_pylist()])
                first = np.cumsum([0, *(len(ids) for ids, _, _ in found)]).astype(np.int32)
                lists = [np.concatenate([np.asarray(f[i], np.int32) for f in found]) for i in range(3)]
                decoded = encoder.library.decode([ids for ids, _, _ in found])
                tokens = pa.StructArray.from_arrays(
                    [*(pa.ListArray.from_arrays(first, x) for x in lists), pa.array(decoded, pa.string())],
                    ["ids", "starts", "ends", "decoded"])
                yield pa.record_batch([part.column(c) for c in columns] + [tokens], columns + ["tokens"])

    return (docs.select(*columns)
            .mapInArrow(run, StructType([docs.schema[c] for c in columns] + added)))
