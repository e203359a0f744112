"""Encode texts to SentencePiece ids with each piece's place in the original text, and decode them.

A text is first normalised as its model says: at each place the longest prefix that the model's
compiled character map knows is replaced, and every character written records the original byte
it came from. The model then splits the normalised text into pieces, whose ends are looked up in
that record. Spans are byte offsets into the UTF-8 text, end exclusive. Where a character is
spelled as several byte pieces, the last one holds its span and those before it are empty.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"             # stands for a space within pieces
_KNOWN_WORDS = 1_000_000     # words whose ids a Python worker remembers, from task to task
_LONG_WORD = 80              # longer ones are not remembered
_WORDS = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")     # each with the spaces before it but one
_BATCH_BYTES = 4 << 20       # text encoded before a task hands on its rows
_BYTE, _USER_DEFINED = 6, 4  # kinds of piece

_ENCODED = "ids array<int>, begins array<long>, ends array<long>"


class CharacterMap:
    """A compiled character map: a double-array trie of UTF-8 prefixes, whose values are offsets
    into a list of zero-terminated replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = array("I", compiled[4:4 + size])
        self._texts = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._units)

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[str, int] | None:
        """(replacement, length in bytes) of the longest known prefix of ``data[at:]``."""
        units, found = self._units, None
        node = self._children(units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                found = units[node] & 0x7FFFFFFF, i + 1 - at
        if found is None:
            return None
        start, length = found
        return self._texts[start:self._texts.index(b"\0", start)].decode(), length


class _KnownWords(dict):
    """The ids of a space and the word behind it, as bytes."""

    def __init__(self, model):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> bytes:
        found = array("i", self._model.encode(SPACE + word)).tobytes()
        if len(word) <= _LONG_WORD:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


class PieceEncoder:
    """Encodes single texts with the model in a file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as proto

        with open(model_file, "rb") as f:
            model = proto.ModelProto.FromString(f.read())
        spec = model.normalizer_spec
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces \
                or any(p.type == _USER_DEFINED for p in model.pieces):
            raise ValueError("models with spaces behind words, bare spaces or user-defined pieces are not supported")
        self._whole = SentencePieceProcessor(model_file=model_file)
        # the texts given to this one are normalised already
        spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
        self._model = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.begin_id, self.end_id = self._model.bos_id(), self._model.eos_id()
        pieces = [p.piece for p in model.pieces]
        # what each piece takes of a text, in characters; an unknown piece takes any number
        self._widths = np.array([len(p) for p in pieces], np.int64)
        self._widths[self._model.unk_id()] = -1
        self._bytes = np.array([int(p.piece[3:5], 16) if p.type == _BYTE else -1 for p in model.pieces])
        self._widths[self._bytes >= 0] = 1
        # where no piece reaches from a letter into the next space, words are encoded alike in any text
        self._parted = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces) and SPACE in pieces
        self._words = _KnownWords(self._model)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its characters and its end, the byte of the
        original text at which what it stands for begins."""
        data = text.encode()
        if self.map or self.trim:
            return self._replaced(data)
        if not data:
            return "", np.zeros(1, np.int64)
        starts = np.arange(len(data)) if len(data) == len(text) else \
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        front = [0] if self.prefix else []
        return SPACE * self.prefix + text.replace(" ", SPACE), np.concatenate([front, starts, [len(data)]]).astype(np.int64)

    def _replaced(self, data: bytes) -> tuple[str, np.ndarray]:
        out, starts, at, after_space = [], [], 0, self.trim
        while at < len(data):
            new, length = (self.map.longest(data, at) if self.map else None) or (None, 0)
            if new is None:
                length = 1
                while at + length < len(data) and data[at + length] & 0xC0 == 0x80:
                    length += 1
                new = data[at:at + length].decode()
            if after_space:
                new = new.lstrip(" ")
            if new:
                out.append(new.replace(" ", SPACE))
                starts += [at] * len(new)
                after_space = self.trim and new.endswith(" ")
            at += length
        whole, end = "".join(out), at
        if self.trim:
            kept = len(whole.rstrip(SPACE))
            whole, end = whole[:kept], starts[kept] if kept < len(starts) else end
            del starts[kept:]
        if self.prefix and whole:
            whole, starts = SPACE + whole, [starts[0], *starts]
        return whole, np.array([*starts, end if whole else 0], np.int64)

    def _ids(self, normal: str) -> np.ndarray:
        if not self._parted or not normal.startswith(SPACE):
            return np.array(self._model.encode(normal), np.int32)
        words = _WORDS.findall(normal) if SPACE * 2 in normal else normal[1:].split(SPACE)
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), np.int32)

    def _ends(self, ids: np.ndarray, normal: str) -> np.ndarray:
        """Where each piece ends in a normalised text, in characters; 0 comes first."""
        widths, byte = self._widths[ids], self._bytes[ids]
        # a byte piece takes its letter only where the next piece spells no more of that letter
        widths[np.append(byte[1:] & 0xC0 == 0x80, False) & (byte >= 0)] = 0
        if (widths < 0).any():
            widths = [len(p) for p in self._model.encode(normal, out_type=str)]
        return np.concatenate([[0], np.cumsum(widths)]).astype(np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, begins, ends) of the text's pieces."""
        normal, starts = self.normalise(text)
        ids = self._ids(normal)
        ends = self._ends(ids, normal)
        return ids, starts[ends[:-1]], starts[ends[1:]]

    def decode(self, ids: np.ndarray) -> str:
        return self._whole.decode(ids.tolist())


@functools.cache
def encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(arrays), kind))


def _encoded(model_file: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(i, ids, begins, ends) for batches of (i, text)."""
    own = encoder(model_file)
    for batch in batches:
        first, held, found = 0, 0, ([], [], [])
        for i, text in enumerate(batch.column(1)):
            text = text.as_py() or ""
            ids, begins, ends = own.encode(text)
            size = ends[-1] if len(ends) else 0
            for into, outer, inner in zip(found, ((own.begin_id, own.end_id), (0, size), (0, size)), (ids, begins, ends)):
                into.append(np.concatenate([outer[:1], inner, outer[1:]]))
            held += len(text)
            if held >= _BATCH_BYTES or i + 1 == len(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, i + 1 - first), _lists(found[0], pa.int32()),
                     _lists(found[1], pa.int64()), _lists(found[2], pa.int64())], ["i", "ids", "begins", "ends"])
                first, held, found = i + 1, 0, ([], [], [])


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, ids, begins, ends): the piece ids of every row's whole text between the model's begin
    and end ids, and each piece's byte span in the text; the two outer ids have empty spans.

    Null and empty texts give the two outer ids alone. Rows with null or repeated ids are kept as
    they are; other columns are left out."""
    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t"))
    return rows.mapInArrow(functools.partial(_encoded, model_file),
                           f"i {rows.schema['i'].dataType.simpleString()}, {_ENCODED}").withColumnRenamed("i", id_col)


def decode_ids(encoded: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column ``decoded``, the text that the model makes of a row's ids
    (null ids: an empty text). A column of that name is replaced."""
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in batches:
            texts = [model.decode(ids.values.to_numpy()) if ids.is_valid else ""
                     for ids in batch.column(ids_col)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def round_trip_digest(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode every whole text, decode its ids again and summarise both: the number of ids, SHA-256
    sums of the ids (as little-endian 32-bit integers) and of the decoded text, and the number of
    text bytes that pieces cover. Only these sums leave a task."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in _encoded(model_file, batches):
            ids = [x.values.to_numpy() for x in batch.column("ids")]
            spans = zip(batch.column("begins"), batch.column("ends"))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("i"), "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": [hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids],
                "decoded_sha256": [hashlib.sha256(model.decode(x).encode()).hexdigest() for x in ids],
                "covered_bytes": pa.array([int((b.values.to_numpy() - a.values.to_numpy()).sum()) for a, b in spans], pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")
