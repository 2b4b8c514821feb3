"""Token files: documents' ids in independent zstandard frames with a seek table at the end.

A file holds one frame for each document, in order, then two skippable frames, so any zstandard
tool can also read it from start to end:

* the documents' ids, as little-endian signed 64-bit integers;
* the seek table of the zstandard seekable format: for every frame its compressed size, its
  decompressed size and the low 32 bits of the XXH64 of its content.

A reader fetches the table, then only the frames of the documents it wants, and checks each.

Tasks write files under names of their own and report them. The list of reported files is stored
beside them as ``manifest``. Files of failed or repeated attempts are never listed, so losing an
executor at any time does no harm.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.bpe import PATTERN
from linkrank.llm.word_hashes import batched

SEEK_FRAME, SEEK_END, IDS_FRAME = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
_ENTRY = np.dtype([("size", "<u4"), ("content", "<u4"), ("check", "<u4")])
_MANIFEST = "path string, task int, file int, first_id long, last_id long, n_docs long, n_tokens long"
# Characters of the texts that are encoded together.
_BATCH = 8_000_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for letters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Remembered(dict):
    """Results of a function by its argument, about ``most`` at a time.

    When half of them are new, the older half is dropped, except for what was asked for since. So
    frequent arguments stay, however many rare ones come between.
    """

    def __init__(self, compute: Callable[[str], bytes], most: int = 1_000_000) -> None:
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, key: str) -> bytes:
        if 2 * len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.compute(key) if value is None else value
        return value


class TextEncoder:
    """Encodes texts with a byte-level BPE tokenizer, so that frequent words are encoded once.

    Such a tokenizer always starts a new word at a space after a visible character, and at the
    last space before one. Cut there, a text's parts have the ids they have within it. Texts that hold
    one of the tokenizer's added tokens, which may span such cuts, are encoded whole by the tokenizer.
    """

    _wide_gap = re.compile(r"\s (?:\s|\Z)")
    _cuts = re.compile(r"(?<!\s) | (?=\S)")

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        if tokenizer.normalizer is not None:
            raise ValueError("a tokenizer that changes texts before splitting them is not supported")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.added = tokenizer, [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        model, letters, words = tokenizer.model, _byte_letters(), regex.compile(PATTERN).findall

        def word_ids(word: str) -> bytes:
            tokens = model.tokenize(word.encode().decode("latin-1").translate(letters))
            return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

        ids = _Remembered(word_ids).__getitem__

        def later_ids(part: str) -> bytes:
            # Letters after a space are one word.
            return ids(" " + part) if part.isalpha() else b"".join(map(ids, words(" " + part)))

        self.first = _Remembered(lambda part: b"".join(map(ids, words(part))))
        self.later = _Remembered(later_ids)

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, without special tokens around the text."""
        if any(token in text for token in self.added):
            return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        parts = self._cuts.split(text) if self._wide_gap.search(text) else text.split(" ")
        return self.first[parts[0]] + b"".join(map(self.later.__getitem__, parts[1:]))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text. Every different part of the texts is looked up once a batch."""
        for part in batched(texts, _BATCH):
            yield from self._encode_batch(texts[part])

    def _encode_batch(self, texts: list[str]) -> list[bytes]:
        import pyarrow as pa
        import pyarrow.compute as pc

        whole = {i: self(t) for i, t in enumerate(texts) if self._wide_gap.search(t) or any(a in t for a in self.added)}
        split = pc.split_pattern(pa.array(["" if i in whole else t for i, t in enumerate(texts)], pa.large_string()), " ")
        offsets = split.offsets.to_numpy()
        parts = split.values.dictionary_encode()
        # The first part of a text has no space before it, so it has an entry of its own.
        codes = parts.indices.to_numpy().astype(np.int64)
        codes[offsets[:-1]] = len(parts.dictionary) + np.arange(len(texts))
        entries = [*map(self.later.__getitem__, parts.dictionary.to_pylist())]
        entries += map(self.first.__getitem__, split.values.take(pa.array(offsets[:-1])).to_pylist())
        lengths = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        begins, counts = np.cumsum(lengths) - lengths, lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        where = np.repeat(begins[codes] - ends[:-1], counts) + np.arange(ends[-1])
        ids, cuts = np.frombuffer(b"".join(entries), "<u4")[where], ends[offsets].tolist()
        return [whole[i] if i in whole else ids[a:b].tobytes() for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


class _Writer:
    """One token file being written."""

    def __init__(self, files, path: str) -> None:
        import zstandard

        self.path, self.out = path, files.open_output_stream(path, compression=None)
        self.compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.tokens = 0
        self.size = 0

    def add(self, doc_id: int, content: bytes) -> None:
        import xxhash

        frame = self.compress(content)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.entries.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.tokens += len(content) // 4
        self.size += len(frame)

    def close(self) -> tuple[str, int, int, int, int]:
        ids = np.asarray(self.ids, "<i8").tobytes()
        table = np.array(self.entries, _ENTRY).tobytes()
        self.out.write(struct.pack("<II", IDS_FRAME, len(ids)) + ids)
        self.out.write(struct.pack("<II", SEEK_FRAME, len(table) + 9) + table)
        self.out.write(struct.pack("<IBI", len(self.ids), 0x80, SEEK_END))
        self.out.close()
        return self.path, self.ids[0], self.ids[-1], len(self.ids), self.tokens


def write(
    documents: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    file_size: int = 256 << 20,
) -> DataFrame:
    """Encode all documents into files in ascending id order; returns the manifest.

    ``folder`` must be one that all executors and the driver share, and must not exist. ``tokenizer``
    is the JSON file of a byte-level BPE tokenizer. ``end_id`` is appended to every document. A null text is
    empty, so it has that id only. Document ids must not be null; those that repeat stay side by
    side. An empty table writes no file. The table is shuffled once, as text.
    """
    spark = documents.sparkSession
    ordered = (
        documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )

    def write_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        files, root = fs.FileSystem.from_uri(folder)
        encode, end = _encoder(tokenizer).encode_all, struct.pack("<I", end_id)
        task, written, writer = TaskContext.get().partitionId(), [], None
        for batch in batches:
            for doc_id, ids in zip(batch["id"].tolist(), encode(batch["text"].tolist())):
                writer = writer or _Writer(files, f"{root}/{uuid.uuid4().hex}.tokens.zst")
                writer.add(doc_id, ids + end)
                if writer.size > file_size:
                    written.append(writer.close())
                    writer = None
        if writer:
            written.append(writer.close())
        rows = [(os.path.basename(path), task, i, *rest) for i, (path, *rest) in enumerate(written)]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _MANIFEST.split(", ")])

    make_folder(spark, folder)
    ordered.mapInPandas(write_files, _MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def make_folder(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def _tables(source) -> tuple[np.ndarray, np.ndarray]:
    """A file's document ids and seek table."""
    size = source.size()
    source.seek(size - 9)
    n, flags, end = struct.unpack("<IBI", source.read(9))
    if end != SEEK_END or flags != 0x80:
        raise ValueError("not a token file: no seek table at its end")
    table_start = size - 9 - n * _ENTRY.itemsize
    source.seek(table_start - 8 - 8 * n)
    ids = np.frombuffer(source.read(8 * n), "<i8")
    source.seek(table_start)
    return ids, np.frombuffer(source.read(n * _ENTRY.itemsize), _ENTRY)


def read(spark: SparkSession, folder: str, wanted: Sequence[int] | None = None) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` and ``ids``.

    ``start`` is the number of ids before the document in the whole folder. With ``wanted``, only
    those documents' frames are fetched and decompressed. The manifest, one row a file, is
    read on the driver.
    """
    manifest = spark.read.parquet(f"{folder}/manifest").orderBy("task", "file").collect()
    files, start = [], 0
    for r in manifest:
        if wanted is None or any(r["first_id"] <= w <= r["last_id"] for w in wanted):
            files.append((r["path"], start))
        start += r["n_tokens"]
    chosen = None if wanted is None else np.asarray(sorted(wanted), "<i8")

    def read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash
        import zstandard
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(folder)
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for name, before in zip(batch["path"], batch["start"]):
                with store.open_input_file(f"{root}/{name}") as source:
                    ids, table = _tables(source)
                    offsets = np.concatenate([[0], np.cumsum(table["size"], dtype="i8")])
                    starts = before + np.concatenate([[0], np.cumsum(table["content"], dtype="i8")]) // 4
                    picked = np.arange(len(ids)) if chosen is None else np.flatnonzero(np.isin(ids, chosen))
                    rows, size = [], 0
                    for i in picked.tolist():
                        source.seek(int(offsets[i]))
                        content = decompress(source.read(int(table["size"][i])))
                        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != table["check"][i]:
                            raise ValueError(f"damaged frame {i} in {name}")
                        rows.append((int(ids[i]), int(starts[i]), content))
                        size += len(content)
                        if size > 8 << 20:
                            yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"])

    listed = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)), "path")
    return listed.mapInPandas(read_files, "doc_id long, start long, ids binary")
