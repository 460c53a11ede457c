"""SentencePiece encoding that keeps the place of every piece in the original text.

The library encodes. Beside it, texts are normalised by longest-prefix lookups in
the model's compiled character map, so each normalised byte knows the original byte
that it came from, and each piece is projected back to its original bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from opsight.llm.corpus import text_of

SPACE = "▁"  # how pieces write a space
# Characters whose pieces are gathered before they are passed on.
BLOCK = 1 << 20


def _size(lead: int) -> int:
    """Bytes of the UTF-8 character that starts with ``lead``."""
    return 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)


class CharacterMap:
    """Compiled character map: a double-array trie of sources, then their targets."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.targets = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes]:
        """Length of the longest source at ``at``, and its target; 0 if there is none."""
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = step(self.units[0]), (0, b"")
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= step(unit)
            if unit & 256:
                target = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.targets[target : self.targets.index(b"\0", target)]
        return found


class Codec:
    """Encoder and decoder for one serialised model."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.library, spec = sentencepiece.SentencePieceProcessor(model_proto=model), proto.normalizer_spec
        if not spec.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark a space before its word are supported")
        self.map = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.single_byte = np.array([p.type == p.BYTE for p in proto.pieces])
        self.width = np.where(self.single_byte, 1, [len(p.piece.replace(SPACE, " ").encode()) for p in proto.pieces])

    def normalise(self, text: str) -> tuple[str, np.ndarray | None]:
        """Normalised text and the original offset of each of its bytes; None: shifted by the leading space only."""
        if not self.map and not self.squeeze:
            return (" " + text if self.prefix and text else text), None
        data, out, origin, at = text.encode(), bytearray(), array("q"), 0
        while at < len(data):
            size, new = self.map.longest(data, at) if self.map else (0, b"")
            if not size:
                size = _size(data[at])
                new = data[at : at + size]
            if self.squeeze:
                new = re.sub(b" +", b" ", new)
                new = new[1:] if new[:1] == b" " and (not out or out[-1] == 32) else new
            out += new
            origin.extend([at] * len(new))
            at += size
        if self.squeeze and out[-1:] == b" ":
            out.pop(), origin.pop()
        if self.prefix and out:
            out[:0] = b" "
            origin.insert(0, origin[0])
        return out.decode(), np.array(origin, np.int64)

    def _traced(self, text: str, normal: bytes, ids: np.ndarray) -> np.ndarray:
        """Width of each piece where the vocabulary doesn't tell: unknown characters, or the space sign itself in the text."""
        at, widths = 0, []
        for single, piece in zip(self.single_byte[ids], self.library.encode(text, out_type=str)):
            start = at
            for _ in range(1 if single else len(piece)):
                at += 1 if single else _size(normal[at])
            widths.append(at - start)
        return np.array(widths)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces, and the byte of the original text at which each starts."""
        ids = np.array(self.library.encode(text), np.int32)
        normal, origin = self.normalise(text)
        normal, width = normal.encode(), self.width[ids]
        if width.sum() != len(normal):
            width = self._traced(text, normal, ids)
        start = np.cumsum(width) - width
        return ids, np.maximum(start - self.prefix, 0) if origin is None else origin[start]


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts), kind))


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``ids``, ``starts``, ``decoded``.

    ``ids`` are the library's, with the end id behind them; ``starts`` has the byte
    of the original UTF-8 text at which each piece begins, then the text's length;
    ``decoded`` is what the library makes of the ids. A piece ends where the next one
    starts; of a character written in byte pieces, each has its own byte. Null counts
    as empty, which has the end id alone. Repeated rows are encoded one by one; an
    empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(model)
        end = np.array([codec.library.eos_id()], np.int32)

        def packed(rows: list) -> pa.RecordBatch:
            ids = [x[1] for x in rows]
            decoded = codec.library.decode([x.tolist() for x in ids], num_threads=1)
            return pa.record_batch([pa.array([x[0] for x in rows], kind), _lists(ids, pa.int32()), _lists([x[2] for x in rows], pa.int64()), pa.array(decoded)], [id_col, "ids", "starts", "decoded"])

        for batch in batches:
            kind, rows, size = batch.schema.field(0).type, [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                ids, starts = codec.encode(text)
                rows.append((key, np.append(ids, end), np.append(starts, len(text.encode()))))
                size += len(text)
                if size >= BLOCK:
                    yield packed(rows)
                    rows, size = [], 0
            if rows:
                yield packed(rows)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), text_of(text_col).alias("text")).mapInArrow(encode, f"`{id_col}` {kind}, ids array<int>, starts array<bigint>, decoded string")
