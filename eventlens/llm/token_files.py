"""Token ids in binary record files with an offset index.

A record is framed as in common record formats: its length (unsigned 64-bit), a masked checksum
of the length, the content, and a masked checksum of the content, all little-endian. The checksum
is CRC-32, masked by a rotation and a constant so that a checksum over data that itself holds
checksums stays meaningful. The content is one document: whether it has an id (1 byte), the id
(signed 64-bit), and its token ids in ``token_bytes`` bytes each.

Beside each data file lies its index: one record's position (unsigned 64-bit) after another, so
that a reader can visit records in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.common import settled, small_batches
from eventlens.llm.token_ids import token_ids

MASK = 0xA282EAD8
DOCUMENT = struct.Struct("<?q")
LENGTH = struct.Struct("<QI")
CHECKSUM = struct.Struct("<I")
# What a record takes beside its ids.
FRAME_BYTES = LENGTH.size + DOCUMENT.size + CHECKSUM.size
READ_ROWS = 2_000


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame_record(content: bytes) -> bytes:
    length = len(content).to_bytes(8, "little")
    return b"".join(
        (length, CHECKSUM.pack(masked_checksum(length)), content, CHECKSUM.pack(masked_checksum(content)))
    )


def document_record(doc_id: int | None, ids: bytes) -> bytes:
    return frame_record(DOCUMENT.pack(doc_id is not None, doc_id or 0) + ids)


def parse_document(content: bytes, token_bytes: int) -> tuple[int | None, np.ndarray]:
    has_id, doc_id = DOCUMENT.unpack_from(content)
    ids = np.frombuffer(content, f"<u{token_bytes}", offset=DOCUMENT.size)
    return doc_id if has_id else None, ids.astype("<u4")


def read_record(file: pa.NativeFile) -> bytes | None:
    """The next record's content; none at the end of the file. Raises if it is damaged."""
    head = file.read(LENGTH.size)
    if not head:
        return None
    size, checksum = LENGTH.unpack(head) if len(head) == LENGTH.size else (0, None)
    if checksum != masked_checksum(head[:8]):
        raise ValueError("a record's length is damaged")
    content, tail = file.read(size), file.read(CHECKSUM.size)
    if len(content) < size or tail != CHECKSUM.pack(masked_checksum(content)):
        raise ValueError("a record's content is damaged")
    return content


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encodes every document, appends ``end_id`` and writes all in ascending order of doc_id.

    ``folder`` is a location that pyarrow's file systems can write to and every executor shares.
    A task writes one data file and its index under new names. Only the files listed in the result belong to
    the output, so what a failed or repeated attempt leaves behind is never read.

    Returns one row a file, in the order of ``part``: part, file, records, tokens, token_bytes.
    Null texts are empty, documents without an id come first, and rows that share an id stay.
    """
    token_bytes = 2 if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else 4
    end, kind = np.array([end_id], "<u4").tobytes(), f"<u{token_bytes}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = token_ids(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"tokens-{part:05d}-{uuid.uuid4().hex[:12]}"
        records = tokens = position = 0
        with (
            store.open_output_stream(f"{root}/{name}.rec") as data,
            store.open_output_stream(f"{root}/{name}.idx") as index,
        ):
            for batch in small_batches(batches):
                for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                    ids = np.frombuffer(encoder.encode(text) + end, "<u4").astype(kind)
                    record = document_record(doc_id, ids.tobytes())
                    data.write(record)
                    index.write(position.to_bytes(8, "little"))
                    position += len(record)
                    records, tokens = records + 1, tokens + len(ids)
        if records:
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "file": name, "records": records, "tokens": tokens, "token_bytes": token_bytes}],
                schema=pa.schema(
                    [("part", pa.int32()), ("file", pa.string()), ("records", pa.int64()), ("tokens", pa.int64()), ("token_bytes", pa.int32())]
                ),
            )

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return settled(
        ordered.mapInArrow(write, "part int, file string, records long, tokens long, token_bytes int")
    )


def record_order(index: np.ndarray, seed: int | None) -> np.ndarray:
    """The numbers of a file's records in the order of reading: as written, or shuffled."""
    numbers = np.arange(len(index))
    return numbers if seed is None else np.random.default_rng(seed).permutation(numbers)


def read_token_files(files: DataFrame, folder: str, shuffle_seed: int | None = None) -> DataFrame:
    """Every record of the files that ``write_token_files`` listed, with its place among all ids.

    A file's records are found through its index, in the order written or, with ``shuffle_seed``,
    in a random one. Returns doc_id, start (ids of all documents before it) and ids (unsigned
    32-bit, little-endian). Checksums and the number of records are verified; a damaged file or
    one that was cut off raises an error.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", "records", "token_bytes", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                rows, width = [], row["token_bytes"]
                with store.open_input_stream(f"{root}/{row['file']}.idx") as file:
                    index = np.frombuffer(file.read(), "<u8")
                if len(index) != row["records"]:
                    raise ValueError(f"the index of {row['file']} is damaged")
                with store.open_input_file(f"{root}/{row['file']}.rec") as data:
                    for number in record_order(index, shuffle_seed).tolist():
                        if data.tell() != index[number]:
                            data.seek(int(index[number]))
                        if (content := read_record(data)) is None:
                            raise ValueError(f"{row['file']} is damaged: it ends before its last record")
                        doc_id, ids = parse_document(content, width)
                        # What lies before a record but for the frames are ids.
                        before = (int(index[number]) - number * FRAME_BYTES) // width
                        rows.append((doc_id, row["start"] + before, ids.tobytes()))
                        if len(rows) == READ_ROWS:
                            yield records(rows)
                            rows = []
                if rows:
                    yield records(rows)

    def records(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    # A number of its own for each file, or adaptive execution would give them all to a few tasks.
    return placed.repartition(max(1, files.count()), "file").mapInArrow(read, "doc_id long, start long, ids binary")
