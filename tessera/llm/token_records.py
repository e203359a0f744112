"""Tokenize documents into checked binary record files with an index, and read them back.

Files hold records one after the other, framed like TFRecord files: the payload's length
(8 bytes), its masked CRC-32C (4), the payload, the payload's masked CRC-32C (4), all
little-endian. A payload is the document's id (8 bytes) and its token ids, 2 bytes each for
vocabularies of up to 65,536 ids and 4 bytes otherwise. Records are in ascending id order
within a file and from file to file.

The index is a Parquet table beside the files: document, file, offset and length of each
record and the number of tokens before it, for reading records in any order. A task writes
under a name of its own and the index is committed by Spark once all tasks have succeeded, so
files of lost or repeated tasks are never part of a data set.
"""

from __future__ import annotations

import functools
import os
import re
import string
import uuid
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.crc32c import crc32c, masked

END_ID = 2
FILE_BYTES = 64 << 20        # a task starts another file beyond this size
_CHUNK_IDS = 1 << 20         # ids framed or checked at once
_KNOWN_WORDS = 1_500_000     # words whose ids a Python worker remembers, from task to task
_NO_ID = -(1 << 63)          # stands for a null document id
_HEAD, _TAIL = 12, 4         # bytes around a payload
_LETTERS = string.ascii_letters + "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
_MARKS = string.punctuation.replace("'", "")     # an apostrophe may belong to the letters behind it
_PLAIN = re.compile(f"([{_LETTERS}]+)([{re.escape(_MARKS)}]*)")

_INDEX = "doc_id bigint, file string, part int, file_no int, offset bigint, n_bytes bigint, n_tokens bigint"
_RECORD = "doc_id bigint, start bigint, ids binary"


@functools.cache
def word_encoder(tokenizer_file: str, id_type: str) -> Callable[[str], bytes]:
    """Encode texts with a tokenizer whose tokens never hold or cross white space, as bytes of
    ``id_type``. Words between spaces are then tokenized alike wherever they stand, so each is
    encoded once and remembered. Where the tokenizer only spells letters its own way, one by one,
    and parts them from punctuation behind them, words are spelled here and go to its model directly."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, code = tokenizer.model, np.dtype(id_type).char

    def pieces(word: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(word))]

    direct = tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None
    if direct:
        spelling = {ord(c): "".join(pieces(c)) for c in _LETTERS}
        direct = pieces(_LETTERS + _MARKS) == [_LETTERS.translate(spelling), _MARKS]

    class Known(dict):
        def __missing__(self, word: str) -> bytes:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            plain = _PLAIN.fullmatch(word) if direct else None
            if plain is None:
                found = array(code, tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            elif plain[2]:
                found = self[plain[1]] + self[plain[2]]
            else:
                found = array(code, [token.id for token in model.tokenize(word.translate(spelling))]).tobytes()
            self[word] = found
            return found

    known = Known()
    return lambda text: b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


def _frame(doc_ids: list[int], payloads: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """The framed records and their sizes in bytes."""
    sizes = np.array([len(p) for p in payloads], np.int64) + 8
    full = [int(i).to_bytes(8, "little", signed=True) + p for i, p in zip(doc_ids, payloads)]
    data = np.frombuffer(b"".join(full), np.uint16)
    tails = masked(crc32c(data, np.concatenate([[0], np.cumsum(sizes // 2)])))
    heads = masked(crc32c(sizes.view(np.uint16), np.arange(len(sizes) + 1) * 4))
    framed = [b"".join((s.tobytes(), h.tobytes(), p, t.tobytes()))
              for s, h, p, t in zip(sizes, heads, full, tails)]
    return framed, sizes + _HEAD + _TAIL


def write_records(docs: DataFrame, path: str, tokenizer_file: str, id_type: str = "<u2",
                  end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write each document's token ids, closed by ``end_id``, to record files under ``path``.

    Null texts count as empty and give the end id alone; rows with equal ids are kept as separate
    records; null ids come first and read back as null. ``path`` must not exist and must be
    on storage that all executors share.
    """
    files = f"{path}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        encode = word_encoder(tokenizer_file, id_type)
        end = np.array([end_id], id_type).tobytes()
        width = np.dtype(id_type).itemsize
        fs, folder = pafs.FileSystem.from_uri(files)
        fs.create_dir(folder, recursive=True)
        out, name, at, file_no = None, "", 0, -1

        def flush(ids: list, payloads: list) -> pa.RecordBatch:
            nonlocal out, name, at, file_no
            if out is None or at >= FILE_BYTES:
                if out is not None:
                    out.close()
                file_no += 1
                name, at = f"{part:06d}-{file_no:04d}-{uuid.uuid4().hex}.rec", 0
                out = fs.open_output_stream(f"{folder}/{name}")
            framed, sizes = _frame(ids, payloads)
            out.write(b"".join(framed))
            offsets = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            n = len(ids)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([None if i == _NO_ID else i for i in ids], pa.int64()),
                "file": pa.array([name] * n), "part": pa.array([part] * n, pa.int32()),
                "file_no": pa.array([file_no] * n, pa.int32()), "offset": offsets, "n_bytes": sizes,
                "n_tokens": (sizes - _HEAD - _TAIL - 8) // width})

        ids, payloads, held = [], [], 0
        try:
            for batch in batches:
                for i, text in zip(batch.column(0), batch.column(1)):
                    ids.append(_NO_ID if i.as_py() is None else i.as_py())
                    payloads.append(encode(text.as_py() or "") + end)
                    held += len(payloads[-1])
                    if held >= _CHUNK_IDS * width:
                        yield flush(ids, payloads)
                        ids, payloads, held = [], [], 0
            if ids:
                yield flush(ids, payloads)
        finally:
            if out is not None:
                out.close()

    spark = docs.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    ordered = (docs.select(F.col(id_col).cast("long").alias("i"), F.col(text_col).alias("t"))
               .repartitionByRange(parts, F.asc_nulls_first("i"))
               .sortWithinPartitions(F.asc_nulls_first("i")))
    written = ordered.mapInArrow(write, _INDEX)
    written.write.parquet(f"{path}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    """One row per record file: its name, the tokens before it and its records."""
    own = (spark.read.parquet(f"{path}/index").groupBy("part", "file_no", "file")
           .agg(F.sum("n_tokens").alias("n")))
    # a row for every 64 MB of records: few enough for one task to add up
    before = Window.orderBy("part", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    return own.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))


def _check(data: np.ndarray, bounds: np.ndarray, stored: np.ndarray, what: str) -> None:
    wrong = masked(crc32c(data, bounds)) != stored
    if wrong.any():
        raise ValueError(f"damaged record {what}")


def _parse(buffer: bytes, where: str) -> tuple[list[tuple[int, int]], int]:
    """(begin, end) of the payload of every whole record in the buffer, checked, and the
    number of bytes they take."""
    spans, at = [], 0
    view = memoryview(buffer)
    while at + _HEAD <= len(buffer):
        size = int.from_bytes(view[at:at + 8], "little")
        if at == 0 or size > len(buffer):        # a damaged length must not be waited for
            head = np.frombuffer(buffer, np.uint16, 4, at)
            _check(head, np.array([0, 4]), np.frombuffer(buffer, "<u4", 1, at + 8), f"length in {where}")
        if at + _HEAD + size + _TAIL > len(buffer):
            break
        spans.append((at + _HEAD, at + _HEAD + size))
        at += _HEAD + size + _TAIL
    if spans:
        begin, end = np.array(spans).T
        data = np.frombuffer(buffer, np.uint16, at // 2)
        marks = np.stack([begin, end], 1).ravel() // 2
        heads = np.concatenate([data[(b - _HEAD) // 2:(b - 4) // 2] for b in begin])
        words = np.frombuffer(buffer, "<u2", at // 2)
        stored = lambda p: words[p // 2].astype(np.uint32) | words[p // 2 + 1].astype(np.uint32) << np.uint32(16)
        _check(heads, np.arange(len(begin) + 1) * 4, stored(begin - 4), f"length in {where}")
        own = np.concatenate([data[a:b] for a, b in marks.reshape(-1, 2)])
        _check(own, np.concatenate([[0], np.cumsum((end - begin) // 2)]), stored(end), f"payload in {where}")
    return spans, at


def read_records(spark: SparkSession, path: str, id_type: str = "<u2") -> DataFrame:
    """(doc_id, start, ids) of every record: ``start`` counts the ids of all records before it,
    ``ids`` holds its ids as little-endian 32-bit integers. A damaged record fails the read."""
    files = f"{path}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = pafs.FileSystem.from_uri(files)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rest = b""
                with fs.open_input_stream(f"{folder}/{name}") as source:
                    while data := source.read(max(2 * _CHUNK_IDS, len(rest))):
                        rest += data
                        spans, used = _parse(rest, name)
                        if spans:
                            ids = [np.frombuffer(rest, id_type, (b - a - 8) // np.dtype(id_type).itemsize, a + 8)
                                   for a, b in spans]
                            sizes = np.array([len(x) for x in ids], np.int64)
                            docs = [int.from_bytes(rest[a:a + 8], "little", signed=True) for a, _ in spans]
                            yield pa.RecordBatch.from_pydict({
                                "doc_id": pa.array([None if d == _NO_ID else d for d in docs], pa.int64()),
                                "start": start + np.cumsum(sizes) - sizes,
                                "ids": pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())})
                            start += int(sizes.sum())
                        rest = rest[used:]
                if rest:
                    raise ValueError(f"{name} ends within a record")

    listed = _files(spark, path)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return listed.repartition(parts, "file").mapInArrow(read, _RECORD)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digest(records: DataFrame) -> DataFrame:
    """Per record: its first token's position in the corpus, its length and its ids' CRC-32."""
    return records.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.crc32("ids").alias("ids_crc32"))
