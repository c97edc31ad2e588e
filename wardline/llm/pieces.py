"""Subword encoding that keeps the source bytes of every piece."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import text_chunks
from wardline.session import ship_package

BLANK = "▁".encode()


class CharacterMap:
    """The compiled character map of a model: byte sequences and what they are normalised to.

    The map starts with the size of a double-array trie, then the trie's 32-bit
    units, then the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest mapped sequence at ``at``, and its replacement."""
        if not self.units:
            return None
        found, node = None, 0
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found


class Codec:
    """A model with its normalisation rules; needs byte fallback, so that every text has an exact encoding."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("the model has no byte fallback")
        rules = proto.normalizer_spec
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = rules.add_dummy_prefix, rules.remove_extra_whitespaces, rules.escape_whitespaces
        kinds = {3: 0, 6: 1}  # control pieces stand for no text, byte pieces for one byte
        self.lengths = np.array([kinds.get(p.type, len(p.piece.encode())) for p in proto.pieces])

    def source_ends(self, data: bytes) -> np.ndarray:
        """For each length of the normalised text, how many source bytes it covers."""
        blank = len(BLANK) if self.escape else 1
        if not self.map.units and not self.squeeze:
            widths = np.where(np.frombuffer(data, np.uint8) == 32, blank, 1)
            ends = np.repeat(np.arange(1, len(data) + 1), widths)
        else:
            pieces, at, after_blank = [], 0, self.squeeze
            while at < len(data):
                size, text = self.map.longest(data, at) or (1, data[at : at + 1])
                at += size
                for byte in text:
                    if byte == 32 and after_blank and self.squeeze:
                        continue
                    pieces.append((blank if byte == 32 else 1, at))
                    after_blank = byte == 32
            while self.squeeze and pieces and after_blank:
                pieces.pop()
                after_blank = False
            ends = np.repeat([p[1] for p in pieces], [p[0] for p in pieces]) if pieces else np.zeros(0, np.int64)
        lead = blank if self.prefix and len(data) else 0
        return np.concatenate([np.zeros(lead + 1, np.int64), ends])

    def piece_ends(self, data: bytes, ids: np.ndarray) -> np.ndarray:
        """The source byte at which each piece ends; it starts where the one before ends."""
        ends = self.source_ends(data)
        return ends[np.minimum(np.cumsum(self.lengths[ids]), len(ends) - 1)]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _encoded(batches: Iterator[pa.RecordBatch], model: bytes, digests: bool) -> Iterator[pa.RecordBatch]:
    codec = _codec(model)
    for batch in batches:
        for lo, hi, _, _ in text_chunks(batch.column(1)):
            texts = [t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()]
            encoded = codec.processor.encode(texts, add_bos=True, add_eos=True, num_threads=1)
            names = ["doc_id", "n_tokens"]
            columns = [batch.column(0).slice(lo, hi - lo), pa.array(map(len, encoded), pa.int64())]
            arrays = [np.array(x, np.int32) for x in encoded]
            ends = [codec.piece_ends(t.encode(), x).astype(np.int32) for t, x in zip(texts, arrays, strict=True)]
            if digests:
                decoded = codec.processor.decode(encoded, num_threads=1)
                names += ["ids_sha256", "ends_sha256", "decoded_sha256"]
                columns += [pa.array((hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in lists), pa.string()) for lists in (arrays, ends)]
                columns.append(pa.array(hashlib.sha256(x.encode()).hexdigest() for x in decoded))
            else:
                names += ["ids", "ends"]
                columns += [pa.array(lists, pa.list_(pa.int32())) for lists in (arrays, ends)]
            yield pa.record_batch(columns, names=names)


def encode_documents(docs: DataFrame, model_file: str, digests: bool = False) -> DataFrame:
    """Encode every whole text with begin and end ids.

    Returns ``doc_id``, ``n_tokens``, and per token ``ids`` and ``ends``: the
    source byte (UTF-8) at which each piece ends; a piece starts where the one
    before it ends.  With ``digests``, instead of the lists, the SHA-256 of
    each (little-endian, 32 bits a number) and of the text decoded from the ids.  A null
    text is encoded as an empty one.  The model file is read by the driver and
    travels with the job.
    """
    ship_package(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()
    schema = "doc_id long, n_tokens long, " + ("ids_sha256 string, ends_sha256 string, decoded_sha256 string" if digests else "ids array<int>, ends array<int>")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda it: _encoded(it, model, digests), schema)


def _decoded(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = _codec(model)
    for batch in batches:
        ids = [x or [] for x in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(codec.processor.decode(ids, num_threads=1), pa.string())], names=["doc_id", "text"])


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """The texts of ``encode_documents`` rows: ``doc_id`` and ``text`` (empty for null ids)."""
    ship_package(encoded.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()
    return encoded.select("doc_id", "ids").mapInArrow(lambda it: _decoded(it, model), "doc_id long, text string")
