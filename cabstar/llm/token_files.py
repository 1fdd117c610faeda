"""Token ids as Arrow files with rows of equal length.

Every file holds rows of ``ROW_IDS`` token ids and a mask of the same length, in record batches of fixed-size lists. A
reader maps a file into memory and finds any row by its number, without parsing or copying. Documents follow each other without gaps,
in ascending order of their ids, each closed by an end id; only a file's last row is filled up, which the mask shows. A third column says which
documents end in a row, and where.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cabstar.llm.files import new_file, open_to_read, open_to_write
from cabstar.llm.span_cache import SpanCache
from cabstar.llm.stored import stored, table
from cabstar.llm.wordhash import SEPARATORS, hash_spans, slices, text_bytes
from cabstar.session import new_run_dir

ROW_IDS = 2048
BATCH_ROWS = 512
END_ID = 0
VOCABULARY = "byte_bpe_50k.json"

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True


def independent_pieces(data: np.ndarray, offsets: np.ndarray, added: Sequence[bytes] = ()) -> np.ndarray:
    """Where texts can be cut without changing their byte-level BPE ids.

    The pre-tokenizer lets no token reach from a character that is not white space to a following white space, or from a letter to a
    following mark. Only characters that are plainly one or the other count: ASCII, and two-byte letters before white space. The strings
    of ``added`` tokens, such as an end mark, stay whole.
    """
    before = np.concatenate(([np.uint8(0x20)], data[:-1]))
    lead = np.concatenate((np.full(2, 0x20, np.uint8), data[:-2]))[: len(data)]
    solid = np.where(before < 0x80, ~SEPARATORS[before] & (before > 0x20) & (before != 0x7F), (lead >= 0xC3) & (lead < 0xE0))
    cut = (SEPARATORS[data] & solid) | (_MARKS[data] & _LETTERS[before])
    for token in added:
        for found in re.finditer(re.escape(token), data):
            cut[found.start() + 1 : found.end()] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class BpeEncoder:
    """A cached encoder over a vocabulary file; gives the ids that the tokenizers library gives for whole texts."""

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self.size = self._tokenizer.get_vocab_size()
        self._added = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._known = SpanCache(self._encode)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        whole = data.tobytes()
        # Without the string of an added token in the text, the library need not look for it in every piece.
        self._tokenizer.encode_special_tokens = not any(token in whole for token in self._added)
        ids, counts = [], np.empty(len(starts), np.int64)
        for at in range(0, len(starts), 10_000):
            pieces = [whole[a:b].decode() for a, b in zip(starts[at : at + 10_000].tolist(), ends[at : at + 10_000].tolist(), strict=True)]
            for i, found in enumerate(self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False), at):
                ids += found.ids
                counts[i] = len(found)
        return np.array(ids, np.int32), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and the n + 1 offsets of the texts in them."""
        data, offsets = text_bytes(texts)
        starts = independent_pieces(data, offsets, self._added) if len(data) else np.empty(0, np.int64)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        ids, counts = self._known(data, starts, ends, hash_spans(data, starts, ends))
        return ids, np.concatenate(([0], np.cumsum(counts)))[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: str) -> BpeEncoder:
    """The encoder of a Python worker, which keeps what it has encoded from one task to the next."""
    return BpeEncoder(vocabulary)


class RowWriter:
    """Packs the ids of documents into rows and writes them batch by batch."""

    def __init__(self, path: str, kind: pa.DataType, row_ids: int) -> None:
        self.row_ids, self.kind = row_ids, kind
        self.schema = pa.schema(
            [
                ("ids", pa.list_(kind, row_ids)),
                ("mask", pa.list_(pa.bool_(), row_ids)),
                ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))),
            ]
        )
        self._sink = open_to_write(path)
        self._file = pa.ipc.new_file(self._sink, self.schema)
        self._waiting: list[np.ndarray] = []
        self._n = 0
        self._ends: list[tuple[int, int]] = []
        self.written = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        """Add a document, its end id included."""
        self._waiting.append(ids)
        self._n += len(ids)
        self._ends.append((doc_id, self._n))
        self.written += len(ids)
        while self._n >= BATCH_ROWS * self.row_ids:
            self._flush(BATCH_ROWS)

    def _flush(self, rows: int) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.empty(0, np.int64)
        size = rows * self.row_ids
        flat = np.zeros(size, self.kind.to_pandas_dtype())
        flat[: min(size, len(ids))] = ids[:size]
        per_row: list[list[dict]] = [[] for _ in range(rows)]
        for doc_id, end in self._ends:
            if end <= size:
                per_row[(end - 1) // self.row_ids].append({"doc_id": doc_id, "end": (end - 1) % self.row_ids + 1})
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(flat), self.row_ids),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.row_ids),
            pa.array(per_row, self.schema.field("ends").type),
        ]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self._waiting = [ids[size:]] if len(ids) > size else []
        self._ends = [(d, e - size) for d, e in self._ends if e > size]
        self._n = max(0, self._n - size)

    def close(self) -> None:
        if self._n:
            self._flush(-(-self._n // self.row_ids))
        self._file.close()
        self._sink.close()


def write_token_files(documents: DataFrame, vocabulary: str, end_id: int = END_ID, row_ids: int = ROW_IDS) -> DataFrame:
    """Encode all documents into files in the shared work folder.

    ``documents`` needs ``doc_id`` (BIGINT, not null) and ``text``; a null text is empty and has the end id only. ``vocabulary`` is the content of
    a tokenizer file. Returns a row for each file: ``path``, ``first_id``, ``n_ids`` and ``start``, the number of ids in all files before it.
    """
    folder = new_run_dir(documents.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, path, writer, first_id = worker_encoder(vocabulary), new_file(folder, ".arrow"), None, None
        kind = pa.uint16() if encoder.size <= 1 << 16 else pa.uint32()
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                ids, offsets = encoder.encode(part.column("text"))
                for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    if writer is None:
                        writer, first_id = RowWriter(path, kind, row_ids), doc_id
                    writer.add(doc_id, np.append(ids[offsets[i] : offsets[i + 1]], end_id))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [first_id], "n_ids": [writer.written]})

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "path string, first_id long, n_ids long"), "token_files")
    before = F.sum("n_ids").over(W.orderBy("first_id").rowsBetween(W.unboundedPreceding, -1))  # a row for each file
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


class TokenRows:
    """The rows of one token file by number. A local file is mapped into memory, and nothing is copied.

    All batches but the last have ``BATCH_ROWS`` rows, so a row's number says where it lies.
    """

    def __init__(self, path: str) -> None:
        self._reader = pa.ipc.open_file(open_to_read(path))

    def __len__(self) -> int:
        full = self._reader.num_record_batches - 1
        return full * BATCH_ROWS + len(self._reader.get_batch(full)) if full >= 0 else 0

    def __getitem__(self, n: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids of row ``n``, and which of them are used."""
        if not 0 <= n < len(self):
            raise IndexError(n)
        batch = self._reader.get_batch(n // BATCH_ROWS)
        ids, mask = batch.column("ids"), batch.column("mask")
        size = ids.type.list_size
        at = n % BATCH_ROWS * size
        return ids.values[at : at + size].to_numpy(), mask.values[at : at + size]


def read_documents(file: pa.NativeFile) -> Iterator[tuple[int, int, int]]:
    """For each document of a token file: its id, its number of ids, and the CRC-32 of these as little-endian 32-bit numbers."""
    reader = pa.ipc.open_file(file)
    n = crc = 0
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids, mask = (batch.column(c).flatten() for c in ("ids", "mask"))
        used = mask.true_count
        flat = ids.to_numpy()[:used].astype("<u4")
        row_ids, at = len(ids) // len(batch), 0
        ends = batch.column("ends")
        rows = np.repeat(np.arange(len(batch)), ends.value_lengths().to_numpy())
        found = ends.flatten()
        stops = rows * row_ids + found.field("end").to_numpy()
        for doc_id, stop in zip(found.field("doc_id").to_pylist(), stops.tolist(), strict=True):
            yield doc_id, n + stop - at, zlib.crc32(flat[at:stop], crc)
            n = crc = 0
            at = stop
        n, crc = n + used - at, zlib.crc32(flat[at:used], crc)
    if n:
        raise ValueError("the last document of the file has no end")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
            with open_to_read(path) as file:
                rows = list(read_documents(file))
            doc_ids, counts, checks = (np.array(c, np.int64) for c in zip(*rows, strict=True))
            starts = start + np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc_ids, starts, counts, checks)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    spread = files.repartition(max(1, files.sparkSession.sparkContext.defaultParallelism * 2), "path")
    return spread.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def vocabulary_file(name: str) -> str:
    """The content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to token files, read the files back, and list the documents in them."""
    return read_token_files(write_token_files(table(spark, folder, "documents"), vocabulary_file(VOCABULARY)))
