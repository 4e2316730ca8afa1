"""Token ids in directly addressable files.

An id is cut into chunks of eight bits. The first level holds the lowest
chunk of every id, with a bitmap that says which ids go on; the next level
holds the next chunk of those only, and so on. A directory of running counts
over the bitmap tells where an id goes on, so any token, or any run of them,
is read from a few bytes of each level, and frequent (small) ids take least.

A file ends with a JSON footer that gives the place of each section, and the
footer's length in eight bytes. Sections: ``doc_ids`` and ``doc_starts`` (the
first token of each document within the file, and the end), and for level k
``chunks_k``, ``more_k`` (bitmap) and ``ranks_k`` (set bits before each block
of 512).
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyrank.llm.files import join, make_folder, open_store
from skyrank.sources.workspace import stage

BLOCK = 512
FILE_TOKENS = 1 << 23


def code_levels(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, bitmap and rank directory of each level."""
    levels = []
    while True:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        blocks = np.bitwise_count(np.pad(bits, (0, -len(bits) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
        ranks = np.concatenate([[0], np.cumsum(blocks.sum(axis=1, dtype=np.int64))])
        levels.append(((ids & 255).astype(np.uint8), bits, ranks.astype("<i8")))
        ids = ids[more] >> 8
        if not len(ids):
            return levels


class TokenFile:
    """Reads any document or token of a file without reading what comes before."""

    def __init__(self, path: str):
        store, inner = open_store(path)
        self._file = store.open_input_file(inner)
        size = self._file.size()
        length = int.from_bytes(self._file.read_at(8, size - 8), "little")
        self._sections = json.loads(self._file.read_at(length, size - 8 - length))
        self.levels = sum(name.startswith("chunks_") for name in self._sections)
        self.doc_ids = [None if x is None else int(x) for x in json.loads(self._bytes("doc_ids", 0, None))]
        self.doc_starts = np.frombuffer(self._bytes("doc_starts", 0, None), "<i8")

    def _bytes(self, name: str, first: int, end: int | None) -> bytes:
        offset, size = self._sections[name]
        end = size if end is None else min(end, size)
        return self._file.read_at(max(0, end - first), offset + first)

    def _rank(self, level: int, at: int) -> int:
        """Ids before ``at`` that go on at the next level."""
        block = at // BLOCK
        before = int(np.frombuffer(self._bytes(f"ranks_{level}", 8 * block, 8 * block + 8), "<i8")[0])
        bits = np.frombuffer(self._bytes(f"more_{level}", BLOCK // 8 * block, (at + 7) // 8), np.uint8)
        return before + int(np.unpackbits(bits, bitorder="little")[: at % BLOCK].sum())

    def tokens(self, first: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``first`` up to ``end``, counted within the file."""
        ids = np.frombuffer(self._bytes(f"chunks_{level}", first, end), np.uint8).astype(np.uint32)
        bits = np.frombuffer(self._bytes(f"more_{level}", first // 8, (end + 7) // 8), np.uint8)
        more = np.unpackbits(bits, bitorder="little")[first % 8 :][: end - first].astype(bool)
        if more.any():
            start = self._rank(level, first)
            ids[more] |= self.tokens(start, start + int(more.sum()), level + 1) << 8
        return ids


def write_token_file(path: str, doc_ids: list, lengths: list[int], ids: np.ndarray) -> None:
    sections = {
        "doc_ids": json.dumps([None if x is None else str(x) for x in doc_ids]).encode(),
        "doc_starts": np.concatenate([[0], np.cumsum(lengths)]).astype("<i8"),
    }
    for level, parts in enumerate(code_levels(ids)):
        sections |= {f"{name}_{level}": part for name, part in zip(("chunks", "more", "ranks"), parts)}
    store, inner = open_store(path)
    places, at = {}, 0
    with store.open_output_stream(inner, compression=None) as out:
        for name, data in sections.items():
            data = memoryview(data).cast("B") if len(data) else b""
            places[name] = (at, len(data))
            out.write(data)
            at += len(data)
        footer = json.dumps(places).encode()
        out.write(footer + len(footer).to_bytes(8, "little"))


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across white space, each new word once.

    The tokenizer must drop white space. Words are remembered as they stand in
    the text, since it composes characters before it lower-cases them. Texts in
    which a special token could stand are encoded whole.
    """

    MAX_WORDS = 1 << 20

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}  # ids as 32-bit integers

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def __call__(self, text: str) -> np.ndarray:
        if "<|" in text:
            return np.frombuffer(self._encode([text])[0], np.uint32)
        words = text.encode().split()  # at ASCII white space
        found = list(map(self._known.get, words))
        if None in found:
            if len(self._known) > self.MAX_WORDS:
                self._known.clear()
            self._learn([word.decode() for word in {*words}.difference(self._known)])
            found = [self._known[word] for word in words]
        return np.frombuffer(b"".join(found), np.uint32)

    def _learn(self, words: list[str]) -> None:
        # A letter run always ends before a full stop or comma, so both parts can be looked up by themselves.
        parts = [(w[:-1], w[-1]) if w[-1] in ".," and w[:-1].isalpha() else (w,) for w in words]
        missing = list({p for part in parts for p in part if p.encode() not in self._known})
        self._known.update(zip([p.encode() for p in missing], self._encode(missing)))
        for word, part in zip(words, parts):
            if len(part) == 2:
                self._known[word.encode()] = self._known[part[0].encode()] + self._known[part[1].encode()]


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text and write token files below ``folder``, in ascending order of the ids (null first).

    ``end_id`` follows each document; a null text has no other token. Returns
    the list of files, one row each: ``file, first_token, documents, tokens``,
    with ``first_token`` counted over all files before. Rows that repeat an id
    are written one after the other. Other columns are not read.
    """
    make_folder(folder)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer), np.array([end_id], np.uint32)
        task, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, parts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = join(folder, f"{uuid.uuid4().hex}.tokens")
            write_token_file(name, doc_ids, lengths, np.concatenate(parts))
            row = {"file": [name], "task": [task], "number": [number], "documents": [len(lengths)], "tokens": [sum(lengths)]}
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = encode(text.as_py())
                doc_ids.append(doc_id.as_py())
                lengths.append(len(ids) + 1)
                parts += [ids, end]
                held += len(ids) + 1
                if held >= FILE_TOKENS:
                    yield close()
                    doc_ids, lengths, parts, number, held = [], [], [], number + 1, 0
        if lengths:
            yield close()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = stage(
        ordered.mapInArrow(write, "file string, task long, number long, documents long, tokens long"), "token-files"
    )
    before = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    first = F.coalesce(F.sum("tokens").over(before), F.lit(0))
    return files.select("file", first.alias("first_token"), "documents", "tokens")


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the given files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(*(column.to_pylist() for column in batch.columns)):
                source = TokenFile(name)
                starts = source.doc_starts
                ids = source.tokens(0, int(starts[-1])).astype("<u4")
                sums = [zlib.crc32(ids[a:b].data) for a, b in zip(starts, starts[1:])]
                columns = [source.doc_ids, starts[:-1] + first, np.diff(starts), sums]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = files.select("file", "first_token").repartition(tasks, "file")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
