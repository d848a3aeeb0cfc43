"""Files of token ids that give single documents back without reading the rest.

A store is a folder of a shared dictionary and token files. Every document is compressed on its
own with the dictionary, so short ones compress well and any one can be read alone:

    <store>/<dictionary hash>.dict    zstandard dictionary
    <store>/<unique name>.ids         frames | index | length of index | dictionary hash | magic

A frame holds a document's ids as little-endian unsigned 32-bit integers. The index is an Arrow
stream with the columns ``key, offset, size, n_tokens``, one row per document in file order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from agriflux.llm.tokens import ID, encoder
from agriflux.session import materialize

MAGIC = b"IDS1"
FOOTER = "<QQ4s"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a store; a plain path is a local or mounted folder."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def train_dictionary(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                     documents: int = 2000, characters: int = 4000, size: int = 112_640) -> bytes:
    """Train a zstandard dictionary on the serialized ids of a bounded sample.

    The sample is the ``documents`` texts of 1 to ``characters`` characters whose keys have the
    smallest hashes; a dictionary helps short documents only. Too small a sample for a dictionary
    gives an empty one, and documents are then compressed without.
    """
    sample = (df.filter(F.length(text).between(1, characters)).orderBy(F.xxhash64(key), text)
              .limit(documents).select(text).toArrow().column(0).to_pylist())
    try:
        return zstandard.train_dictionary(size, encoder(vocabulary).encode(sample)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_store(df: DataFrame, uri: str, vocabulary: str, end_id: int = 0, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Encode whole texts and write them to a new store in ascending key order.

    Returns the list of files, in key order: ``file``, ``first_key``, ``documents``,
    ``tokens`` and ``start``, the tokens of all earlier files. ``end_id`` ends every document; a null text counts as empty, null
    keys come first and repeated keys are all kept. Each task writes a file of its own name, and
    only the list says which ones count, so files of tasks that failed or ran twice do no harm.
    """
    spark = df.sparkSession
    dictionary = train_dictionary(df, vocabulary, key, text)
    mark = xxhash.xxh64_intdigest(dictionary)
    where, path = open_store(uri)
    where.create_dir(path, recursive=True)
    with where.open_output_stream(f"{path}/{mark:016x}.dict") as out:
        out.write(dictionary)
    schema = StructType([StructField("first_key", df.schema[key].dataType), StructField("tokens", LongType()),
                         StructField("documents", LongType()), StructField("file", StringType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(vocabulary).encode, np.array([end_id], ID).tobytes()
        squeeze = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        store, folder = open_store(uri)
        name, keys, sizes, tokens = f"{uuid.uuid4().hex}.ids", [], [], []
        out = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            out = out or store.open_output_stream(f"{folder}/{name}")
            keys.append(batch.column(0))
            for ids in encode([t or "" for t in batch.column(1).to_pylist()]):
                sizes.append(out.write(frame := squeeze(ids + end)) or len(frame))
                tokens.append(len(ids) // ID.itemsize + 1)
        if out is None:
            return
        keys = pa.concat_arrays(keys)
        index = pa.table({"key": keys, "offset": np.cumsum([0, *sizes[:-1]]), "size": sizes, "n_tokens": tokens})
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, index.schema) as stream:
            stream.write_table(index)
        packed = packed.getvalue()
        out.write(packed)
        out.write(struct.pack(FOOTER, len(packed), mark, MAGIC))
        out.close()
        yield pa.RecordBatch.from_arrays([keys[:1], pa.array([sum(tokens)]), pa.array([len(tokens)]), pa.array([name])],
                                         names=schema.names)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = materialize(df.select(key, text).repartitionByRange(parts, key).sortWithinPartitions(key, text)
                        .mapInArrow(write, schema))
    earlier = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "first_key", "documents", "tokens",
                        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))


class TokenFile:
    """Random access to one token file: reads its index, then any document alone."""

    def __init__(self, uri: str, name: str):
        where, folder = open_store(uri)
        self.file = where.open_input_file(f"{folder}/{name}")
        end = self.file.size() - struct.calcsize(FOOTER)
        length, mark, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), end))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        with where.open_input_stream(f"{folder}/{mark:016x}.dict") as stored:
            dictionary = stored.read()
        if xxhash.xxh64_intdigest(dictionary) != mark:
            raise ValueError(f"{name} was written with another dictionary than {mark:016x}")
        self.index = pa.ipc.open_stream(self.file.read_at(length, end - length)).read_all()
        self._offsets, self._sizes = self.index["offset"].to_numpy(), self.index["size"].to_numpy()
        self._expand = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress

    def __len__(self) -> int:
        return self.index.num_rows

    def ids(self, row: int) -> bytes:
        """The ids of the document at ``row`` of the index, as they were encoded."""
        return self._expand(self.file.read_at(int(self._sizes[row]), int(self._offsets[row])))


def read_store(files: DataFrame, uri: str, key: str = "doc_id", batch_bytes: int = 8_000_000) -> DataFrame:
    """Every document of the listed files: key, ``start`` (tokens of all documents before it), ``ids``."""
    schema = StructType([StructField(key, files.schema["first_key"].dataType), StructField("start", LongType()),
                         StructField("ids", BinaryType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                opened = TokenFile(uri, name)
                keys = opened.index["key"].combine_chunks()
                starts = start + np.cumsum([0, *opened.index["n_tokens"].to_pylist()])
                first, ids, held = 0, [], 0
                for row in range(len(opened)):
                    ids.append(opened.ids(row))
                    held += len(ids[-1])
                    if held >= batch_bytes or row == len(opened) - 1:
                        yield pa.RecordBatch.from_arrays(
                            [keys[first:row + 1], pa.array(starts[first:row + 1]), pa.array(ids, pa.binary())],
                            names=schema.names)
                        first, ids, held = row + 1, [], 0

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(parts, "file").mapInArrow(read, schema)
