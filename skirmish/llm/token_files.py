"""Token ids as Arrow stream files whose batches hold fixed-size lists.

Each file is one complete Arrow stream of equal-length sequences:

- ``ids``: fixed-size list of token ids (16 bits when the vocabulary allows it, else 32);
- ``mask``: fixed-size list of booleans, false for the padding after the file's last token;
- ``ends``: fixed-size list of booleans, true at the last token of a row, which is a document or a part of one;
- ``doc_ids``: the documents of the rows that end in the sequence, in order.

All rows of a file have the same width, so a memory-mapped file gives sequence ``k`` and its
masks as slices without copying or decoding. Documents follow each other in ascending
``doc_id``; files continue each other in the order of their ``part`` and ``shard`` numbers,
which the stream's schema carries as metadata. The files are written by Spark's own text
writer, one stream per file: it commits only the output of finished tasks, on any file system
that Spark can write. The writer adds one newline after the end-of-stream mark, where Arrow
readers have stopped, and its own file name suffix.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skirmish.llm.tables import run_folder, table

SEQUENCE = 1024
SHARD_TOKENS = 1 << 22
BATCH_ROWS = 1024
REMEMBERED_LETTERS = 2_000_000  # of each kind of string; with their ids they take about 25 times as many bytes


PLAIN = re.compile(r"[\t-\r -~\u00A1-\u00FF]*")  # characters that have one form and one small letter
# How a byte-level vocabulary writes bytes: as the character of the same number, or from 256 on if that isn't printable.
BYTES = str.maketrans({b: chr(256 + k) for k, b in enumerate([*range(33), *range(127, 161), 173])})


class Remembered(dict):
    """Ids of strings as bytes, encoded when they are first asked for; all are forgotten beyond ``most_letters``."""

    def __init__(self, encode: Callable[[str], bytes], most_letters: int):
        super().__init__()
        self.encode, self.most_letters, self.letters = encode, most_letters, 0

    def __missing__(self, text: str) -> bytes:
        self.letters += len(text)
        if self.letters > self.most_letters:
            self.clear()
            self.letters = len(text)
        self[text] = found = self.encode(text)
        return found


class WordEncoder:
    """Encodes texts word by word, remembering words already seen.

    The vocabulary's pre-tokenizer never joins characters across a blank or newline, so a text's ids are those of its
    blank-separated words in turn. In plain text, a new word is cut further by the pre-tokenizer's own pattern; most
    of its pieces are known from other words. Words of other texts are encoded by the tokenizer itself.
    """

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str, most_letters: int = REMEMBERED_LETTERS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.split, self.model = self._pattern(), self.tokenizer.model
        self.pieces = Remembered(self._piece, most_letters)
        self.plain_words = Remembered(lambda word: b"".join(map(self.pieces.__getitem__, self.split.findall(word.lower()))), most_letters)
        self.words = Remembered(lambda word: self._bytes(self.tokenizer.encode(word, add_special_tokens=False).ids), most_letters)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _pattern(self) -> regex.Pattern | None:
        """The pattern that finds the pieces of a text, if the vocabulary lower-cases texts and keeps just what the pattern finds."""
        spec = json.loads(self.tokenizer.to_str())
        kinds = lambda name, parts: [p["type"] for p in (spec[name] or {}).get(parts, [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if (kinds("normalizer", "normalizers") != ["NFC", "Replace", "Lowercase"] or kinds("pre_tokenizer", "pretokenizers") != ["Split", "ByteLevel"]
                or (steps[0]["behavior"], steps[0]["invert"]) != ("Removed", True) or steps[1]["add_prefix_space"] or steps[1]["use_regex"]):
            return None
        return regex.compile(steps[0]["pattern"]["Regex"])

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder for a file, kept as long as the worker process lives."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _bytes(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype == np.uint16 else "I", ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTES)
        return self._bytes([t.id for t in self.model.tokenize(piece)])

    def encode(self, text: str | None) -> np.ndarray:
        text = (text or "").replace("\n", " ")
        plain = self.split and PLAIN.fullmatch(text) and not any(s in text for s in self.special)
        known = self.plain_words if plain else self.words
        return np.frombuffer(b"".join(map(known.__getitem__, text.split(" "))), self.dtype)


def build_stream(doc_ids: list[int], ids: list[np.ndarray], sequence: int, metadata: dict[str, str]) -> bytes:
    """One Arrow stream with the given documents' ids packed into sequences."""
    lengths = np.array([len(x) for x in ids])
    flat = np.concatenate(ids)
    rows = -(-len(flat) // sequence)
    padded = np.zeros(rows * sequence, flat.dtype)
    padded[:len(flat)] = flat
    last = np.cumsum(lengths) - 1
    mask, ends = np.zeros((2, rows * sequence), bool)
    mask[:len(flat)] = True
    ends[last] = True
    offsets = np.searchsorted(last, np.arange(rows + 1) * sequence)
    columns = {
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), sequence),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence),
        "ends": pa.FixedSizeListArray.from_arrays(pa.array(ends), sequence),
        "doc_ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(doc_ids, pa.int64())),
    }
    out = pa.table(columns).replace_schema_metadata(metadata)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, out.schema) as writer:
        writer.write_table(out, max_chunksize=BATCH_ROWS)
    return sink.getvalue().to_pybytes()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                      sequence: int = SEQUENCE, shard_tokens: int = SHARD_TOKENS, by_id: bool = True) -> None:
    """Encode every document and write the token files to the new folder ``folder``.

    The documents are ordered by ``doc_id``, or stay in the order in which ``docs`` has them
    when ``by_id`` is false, as after mixing. A mix has parts of documents: a text that ends with white space goes on in another
    row, so it gets no end id then.

    ``tokenizer`` is the path of a vocabulary file that every machine can open. ``end_id`` is
    appended to each document. A NULL text counts as empty, so every document has at least its
    end id; documents with equal ids stay neighbours; an empty table gives no Arrow file.
    A file holds whole documents, about ``shard_tokens`` ids, or one longer document.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        end = np.array([end_id], encoder.dtype)
        part, shard, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []

        def stream() -> pa.RecordBatch:
            data = build_stream(doc_ids, ids, sequence, {"part": str(part), "shard": str(shard)})
            return pa.RecordBatch.from_pydict({"stream": pa.array([data], pa.binary())})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                own = encoder.encode(text)
                if by_id or not text or not text[-1].isspace():
                    own = np.append(own, end)
                elif not len(own):
                    continue
                ids.append(own)
                doc_ids.append(doc_id)
                size += len(ids[-1])
                if size >= shard_tokens:
                    yield stream()
                    shard, size = shard + 1, 0
                    doc_ids.clear()
                    ids.clear()
        if ids:
            yield stream()

    docs = docs.select("doc_id", "text")
    if by_id:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (docs.mapInArrow(pack, "stream binary").select(F.col("stream").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(folder))


def open_stream(content: bytes | pa.Buffer) -> pa.Table:
    """The sequences of one token file, as views of ``content``."""
    return pa.ipc.open_stream(pa.py_buffer(content)).read_all()


def documents_of(content: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The documents of one token file with their ids, end id included."""
    rows = open_stream(content)
    flat = {c: rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("ids", "ends")}
    start = 0
    for doc_id, last in zip(rows["doc_ids"].combine_chunks().flatten().to_pylist(), np.flatnonzero(flat["ends"]), strict=True):
        yield doc_id, flat["ids"][start:last + 1]
        start = last + 1


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the documents in the token files of ``folder``.

    One row per document: ``doc_id``, ``start`` (ids before it over all files), ``n_tokens``,
    ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers), and where it lies:
    ``part``, ``shard`` and ``shard_start`` (ids before it in its file).
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data = content.as_py()
                if len(data) < 8:
                    continue  # Spark's writer leaves an empty file for an empty table
                meta = open_stream(data).schema.metadata
                found = [(doc_id, len(ids), zlib.crc32(ids.astype("<u4").tobytes())) for doc_id, ids in documents_of(data)]
                doc_ids, sizes, sums = zip(*found, strict=True)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array(sizes, pa.int64()),
                    "ids_crc32": pa.array(sums, pa.int64()),
                    "part": pa.array([int(meta[b"part"])] * len(found), pa.int64()),
                    "shard": pa.array([int(meta[b"shard"])] * len(found), pa.int64()),
                    "shard_start": pa.array(np.cumsum((0, *sizes[:-1])), pa.int64())})

    files = spark.read.format("binaryFile").load(folder).select("content")
    found = files.mapInArrow(index, "doc_id long, n_tokens long, ids_crc32 long, part long, shard long, shard_start long")
    found = found.checkpoint()  # the files are read once, not again for the totals
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy("part", "shard").agg(F.sum("n_tokens").alias("_n"))  # one row per file
    starts = totals.select("part", "shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("_before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32",
        "part", "shard", "shard_start")


def write_and_index(docs: DataFrame, tokenizer: str | None = None, by_id: bool = True) -> DataFrame:
    """Write token files to a new run folder, read them back and index their documents.

    Without ``tokenizer``, a vocabulary file in the folder that TOKENIZER_DIR names is taken.
    """
    out = run_folder(docs.sparkSession, "tokens")
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, out, path, by_id=by_id)
    return read_token_files(docs.sparkSession, out)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of table ``documents``."""
    return write_and_index(table(spark, folder, "documents"))
