"""Token-id files: every document compressed on its own, with one shared dictionary.

A folder holds ``manifest.json``, the dictionary and one file per shard of
ascending ``doc_id``. A shard file is:

* one zstandard frame per document: its ids as little-endian integers of
  ``width`` bytes, compressed with the shared dictionary;
* the index: for all documents their ids (int64), null flags (uint8), frame
  offsets (uint64) and token counts (uint32);
* the footer: number of documents (uint64), width (uint8) and the SHA-256 of
  the dictionary, which readers compare before they decompress.

Short documents gain most from a dictionary, and the index lets a reader fetch
one of them without touching the rest of the shard.

Defined cases: a null text is an empty document, which still gets the end id;
rows with a null ``doc_id`` come first; repeated ids are kept, ordered by
content; an empty table gives a manifest without shards; further columns are
ignored.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circulation.llm.encoding import END_ID, encoder_of, read_spec
from circulation.llm.ranges import range_bounds, shard_count
from circulation.llm.storage import new_file, open_store, read_manifest, write_manifest

# Documents, id width and dictionary hash.
FOOTER = "<QB32s"
DICTIONARY = "ids.zdict"


def _index_type(documents: int) -> list[tuple[str, int]]:
    return [("<i8", documents), ("u1", documents), ("<u8", documents), ("<u4", documents)]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A dictionary for the serialized id arrays.

    Too few or too small samples for training give a dictionary of their raw
    content, and no samples an empty one.
    """
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _dictionary(data: bytes):
    return zstandard.ZstdCompressionDict(data) if len(data) >= 8 else None


def _texts(batch: pa.RecordBatch) -> Iterator[str | None]:
    return (text.as_py() for text in batch.column("text"))


def _sample_ids(documents: DataFrame, spec, width: int, count: int) -> list[bytes]:
    """Serialized ids of ``count`` documents, spread evenly by a hash of their id."""
    chosen = (documents.select("doc_id").where("doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(count))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec.value)
        for batch in batches:
            ids = [np.frombuffer(ids, "<u4")[:8192].astype(f"<u{width}").tobytes()
                   for ids in encoder.encode_all(_texts(batch))]
            yield pa.RecordBatch.from_pydict({"ids": pa.array(ids, pa.binary())})

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")
            .mapInArrow(encode, "ids binary").limit(count).collect())
    return sorted(bytes(r[0]) for r in rows if r[0])


def write_token_ids(documents: DataFrame, folder: str, tokenizer: str,
                    documents_per_shard: int = 50_000, dictionary_documents: int = 1_000,
                    dictionary_bytes: int = 64 << 10, level: int = 3) -> dict:
    """Encode the whole texts of ``documents(doc_id, text)`` into ``folder``.

    ``tokenizer`` is the path of a tokenizer file. Each document's ids end with
    ``END_ID``. The dictionary is trained on at most ``dictionary_documents``
    documents, the first 8,192 ids of each. Returns the manifest.
    """
    spark = documents.sparkSession
    text_of_spec = read_spec(tokenizer)
    vocabulary = json.loads(text_of_spec)["model"]["vocab"]
    width = 2 if max(vocabulary.values(), default=0) < 1 << 16 else 4
    spec = spark.sparkContext.broadcast(text_of_spec)
    dictionary = train_dictionary(
        _sample_ids(documents, spec, width, dictionary_documents), dictionary_bytes)
    digest = hashlib.sha256(dictionary).digest()
    count = shard_count(documents.select("doc_id").count(), documents_per_shard)
    bounds = range_bounds(documents, "doc_id", count)
    count = len(bounds) + 1

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(spec.value)
        compressor = zstandard.ZstdCompressor(level=level, dict_data=_dictionary(dictionary))
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column("doc_id").cast(pa.int64())
            shard = np.searchsorted(bounds, doc_ids.fill_null(-(1 << 63)).to_numpy(), "right")
            lengths, frames = [], []
            for ids in encoder.encode_all(_texts(batch)):
                ids = np.frombuffer(ids + end, "<u4")
                lengths.append(len(ids))
                frames.append(compressor.compress(ids.astype(f"<u{width}").tobytes()))
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(shard, pa.int32()), "doc_id": doc_ids,
                "n_tokens": pa.array(lengths, pa.int64()), "frame": pa.array(frames, pa.binary())})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        shard = first.column("shard")[0].as_py()
        name, position, index = f"ids-{shard:06d}.bin", 0, [[], [], [], []]
        with new_file(store, f"{root}/{name}") as out:
            batch = first
            while batch is not None:
                frames = batch.column("frame").to_pylist()
                sizes = np.fromiter(map(len, frames), np.int64, len(frames))
                ids = batch.column("doc_id")
                index[0].append(ids.fill_null(0).to_numpy())
                index[1].append(ids.is_null().to_numpy(zero_copy_only=False))
                index[2].append(position + np.cumsum(sizes) - sizes)
                index[3].append(batch.column("n_tokens").to_numpy())
                position += int(sizes.sum())
                out.write(b"".join(frames))
                batch = next(batches, None)
            columns = [np.concatenate(c) for c in index]
            documents_here = len(columns[0])
            for column, (kind, _) in zip(columns, _index_type(documents_here)):
                out.write(column.astype(kind).tobytes())
            out.write(struct.pack(FOOTER, documents_here, width, digest))
        named = columns[0][~columns[1].astype(bool)]
        yield pa.RecordBatch.from_pylist([{
            "shard": shard, "name": name, "documents": documents_here,
            "tokens": int(columns[3].sum()),
            "first": int(named.min()) if len(named) else None,
            "last": int(named.max()) if len(named) else None}], schema=shard_schema)

    shard_schema = pa.schema([("shard", pa.int32()), ("name", pa.string()),
                              ("documents", pa.int64()), ("tokens", pa.int64()),
                              ("first", pa.int64()), ("last", pa.int64())])
    store, root = open_store(folder)
    with new_file(store, f"{root}/{DICTIONARY}") as out:
        out.write(dictionary)
    shards = (documents.select("doc_id", "text")
              .mapInArrow(compress, "shard int, doc_id long, n_tokens long, frame binary")
              .repartitionById(count, F.col("shard"))
              .sortWithinPartitions("doc_id", "n_tokens", "frame")
              .mapInArrow(write, "shard int, name string, documents long, tokens long, "
                                 "first long, last long"))
    listed, start = [], 0
    for row in sorted(shards.collect(), key=lambda r: r.shard):
        listed.append(row.asDict() | {"start": start})
        start += row.tokens
    manifest = {"dictionary": digest.hex(), "width": width, "tokens": start, "shards": listed}
    write_manifest(folder, manifest)
    return manifest


class ShardReader:
    """One shard file: its index, and any document's ids by position."""

    def __init__(self, folder: str, name: str):
        store, root = open_store(folder)
        with store.open_input_stream(f"{root}/{DICTIONARY}", compression=None) as file:
            dictionary = file.read()
        self._file = store.open_input_file(f"{root}/{name}")
        size = self._file.size()
        self._file.seek(size - struct.calcsize(FOOTER))
        count, self.width, digest = struct.unpack(FOOTER, self._file.read(struct.calcsize(FOOTER)))
        if digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{name} was written with another dictionary")
        layout = _index_type(count)
        self._end = size - struct.calcsize(FOOTER) - sum(np.dtype(k).itemsize * n for k, n in layout)
        self._file.seek(self._end)
        self.doc_ids, self.nulls, self.offsets, self.lengths = (
            np.frombuffer(self._file.read(np.dtype(k).itemsize * n), k) for k, n in layout)
        self._decompressor = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary))

    def __enter__(self) -> "ShardReader":
        return self

    def __exit__(self, *exc) -> None:
        self._file.close()

    def ids(self, position: int) -> np.ndarray:
        """Token ids of the document at a position of the index."""
        start = int(self.offsets[position])
        end = int(self.offsets[position + 1]) if position + 1 < len(self.offsets) else self._end
        self._file.seek(start)
        data = self._decompressor.decompress(self._file.read(end - start))
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


def read_document(folder: str, doc_id: int) -> np.ndarray | None:
    """Ids of one document, read through the index; None if there is none."""
    for shard in read_manifest(folder)["shards"]:
        if shard["first"] is not None and shard["first"] <= doc_id <= shard["last"]:
            with ShardReader(folder, shard["name"]) as reader:
                found = np.flatnonzero((reader.doc_ids == doc_id) & (reader.nulls == 0))
                if len(found):
                    return reader.ids(int(found[0]))
    return None


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds its ids
    as little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(folder)["shards"]
    out = "doc_id long, start long, n_tokens long, ids binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                with ShardReader(folder, shard["name"]) as reader:
                    starts = shard["start"] + np.cumsum(reader.lengths, dtype=np.int64)
                    starts -= reader.lengths
                    for low in range(0, len(starts), 500):
                        part = slice(low, low + 500)
                        ids = [reader.ids(i).tobytes() for i in range(*part.indices(len(starts)))]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(reader.doc_ids[part], pa.int64(),
                                               mask=reader.nulls[part].astype(bool)),
                            "start": pa.array(starts[part], pa.int64()),
                            "n_tokens": pa.array(reader.lengths[part], pa.int64()),
                            "ids": pa.array(ids, pa.binary())})

    rows = [(i, s["name"], s["start"]) for i, s in enumerate(shards)]
    return (spark.createDataFrame(rows, "task int, name string, start long")
            .repartitionById(max(1, len(rows)), F.col("task")).mapInArrow(read, out))
