"""A tokenized corpus stored as raw binary shards, with constant-time lookup by document key.

A store is a directory containing:

- `shard-*.bin`: raw little-endian token ids, with documents concatenated in ascending `doc_id` order;
- `index-*.bin`: the pilots of a minimal perfect hash function, then one `RECORD_DTYPE` record per slot. Keys are not
  stored; a 64-bit fingerprint distinguishes an indexed key from any other that hashes to the same slot;
- `entries/`: every document's location, as Parquet;
- `manifest.json`: the committed files, written last. Each task attempt uses a unique file name, so a failed or
  repeated attempt can leave an orphan file but never corrupts the store.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby
from typing import NamedTuple, Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest, xxh64_digest

from wardworks.llm.arrays import batch_slices, to_list_array, sizes_to_offsets
from wardworks.llm.documents import sanitize_text
from wardworks.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    bucket_indices,
    find_pilots,
    slot_indices,
)
from wardworks.llm.presplit import ID_LISTS, CachingEncoder, PreSplitter, read_tokenizer
from wardworks.llm.workers import SLICE_BYTES, map_slices
from wardworks.storage import paths
from wardworks.storage.shipping import ship_package

KEYS_PER_PART = 250_000
RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)

_LOCATION_COLUMNS = ["shard", "offset", "n_tokens"]
_SPARK_HASH_SEED = 42
_ENCODE_BATCH_SIZE = 2000


class Shard(NamedTuple):
    """A file of token ids and the global offset of its first token."""

    file: str
    first_token: int


class IndexPart(NamedTuple):
    """One hash partition of the key index."""

    file: str
    n_keys: int


@dataclass(frozen=True)
class TokenStore:
    """The manifest of a token store. A document's key is its `doc_id` cast to string."""

    folder: str
    id_type: str
    shards: dict[int, Shard]
    n_parts: int
    parts: dict[int, IndexPart]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        keys_per_part: int = KEYS_PER_PART,
    ) -> Self:
        """Encode every text with the tokenizers library, append `end_id`, and write a store to a new directory.

        A null or empty text encodes to just `end_id`. Every row is stored. Rows with a null `doc_id` sort first and
        are not indexed. Rows sharing a `doc_id` are ordered by a hash of their text, and only the first is indexed.
        There is one shard per shuffle partition. `folder` must be accessible to both Spark and PyArrow.
        """
        spark = docs.sparkSession
        folder, tokenizer_json = paths.to_uri(spark, folder), read_tokenizer(
            spark, tokenizer_file
        )
        tokenizer = Tokenizer.from_str(tokenizer_json)
        id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        encode = partial(_encode_with_tokenizer, tokenizer)
        encode = (
            CachingEncoder(encode)
            if PreSplitter.of(json.loads(tokenizer_json))
            else partial(_encode_full_texts, encode)
        )

        sorted_docs = docs.select("doc_id", sanitize_text()).orderBy(
            "doc_id", xxhash64("text")
        )
        write_shard = partial(
            _write_shard, folder, spark.sparkContext.broadcast(encode), end_id, id_type
        )
        locations = map_slices(
            sorted_docs,
            write_shard,
            _schema(docs, "shard long, offset long, n_tokens long, file string"),
        )
        locations.write.parquet(_entries_path(folder))

        entries = _read_entries(spark, folder)
        shard_stats = sorted(
            entries.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), F.count("*"))
            .collect()
        )
        offsets = accumulate((n_tokens for _, _, n_tokens, _ in shard_stats), initial=0)
        shards = {
            shard: Shard(file, offset)
            for (shard, file, _, _), offset in zip(shard_stats, offsets, strict=False)
        }

        n_parts = max(
            1,
            len(shards),
            math.ceil(sum(n_rows for *_, n_rows in shard_stats) / keys_per_part),
        )
        index_entries = _first_entry_per_key(entries).select(
            _key(), _part(n_parts), *_LOCATION_COLUMNS
        )
        index_files = index_entries.groupBy("part").applyInArrow(
            lambda group: _write_index_part(folder, group),
            "part long, file string, n_keys long",
        )
        store = cls(
            folder,
            id_type,
            shards,
            n_parts,
            {part: IndexPart(*rest) for part, *rest in index_files.collect()},
        )
        with _open_output_stream(folder, "manifest.json") as manifest:
            manifest.write(
                json.dumps(
                    {name: x for name, x in asdict(store).items() if name != "folder"}
                ).encode()
            )
        return store

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at a URI or absolute local path. Neither this method nor `get` requires Spark."""
        with _open(folder, "manifest.json") as file:
            manifest = json.loads(file.read())
        shards = {
            int(shard_id): Shard(*shard)
            for shard_id, shard in manifest["shards"].items()
        }
        parts = {
            int(part_id): IndexPart(*part)
            for part_id, part in manifest["parts"].items()
        }
        return cls(folder, manifest["id_type"], shards, manifest["n_parts"], parts)

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, or None for an unknown key. Takes three small reads at any store size."""
        key_bytes = str(key).encode()
        part = self.parts.get(
            int.from_bytes(xxh64_digest(key_bytes, _SPARK_HASH_SEED), signed=True)
            % self.n_parts
        )
        if part is None:
            return None
        hashes = _hashes([key_bytes])
        with _open(self.folder, part.file) as index:
            pilot = _read_array(
                index, PILOT_DTYPE, bucket_indices(hashes, part.n_keys)[0], 1
            )
            slot = slot_indices(hashes, pilot, part.n_keys)[0]
            (record,) = _read_array(
                index,
                RECORD_DTYPE,
                slot,
                1,
                after=bucket_count(part.n_keys) * PILOT_DTYPE.itemsize,
            )
        if record["fingerprint"] != hashes[0, 0]:
            return None
        with _open(self.folder, self.shards[record["shard"]].file) as shard:
            return _read_array(
                shard, np.dtype(self.id_type), record["offset"], record["n_tokens"]
            )

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return the global token offset `start`, `n_tokens` and `ids` for each distinct stored `doc_id` in `keys`.

        `ids` is an array, or a binary value of little-endian 32-bit integers if `packed` is set.
        """
        return self._payloads(self._locate(keys), packed)

    def read_all(self, spark: SparkSession, packed: bool = False) -> DataFrame:
        """Read every row in the format of `fetch`, including unindexed rows with a null or duplicate `doc_id`."""
        entries = _read_entries(spark, self.folder).select("doc_id", *_LOCATION_COLUMNS)
        return self._payloads(
            self._locate(entries).unionByName(
                entries.exceptAll(_first_entry_per_key(entries))
            ),
            packed,
        )

    def _locate(self, keys: DataFrame) -> DataFrame:
        ship_package(keys.sparkSession)
        lookup_keys = (
            keys.select("doc_id")
            .dropna()
            .distinct()
            .select("doc_id", _key(), _part(self.n_parts))
        )
        by_part = lookup_keys.repartitionById(self.n_parts, col("part").cast("int"))
        return by_part.mapInArrow(
            self._look_up, _schema(keys, "shard long, offset long, n_tokens long")
        )

    def _look_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_id, group in groupby(batches, lambda batch: batch["part"][0].as_py()):
            if part_id not in self.parts:
                continue
            file, n_keys = self.parts[part_id]
            with _open(self.folder, file) as index:
                pilots = _read_array(index, PILOT_DTYPE, 0, bucket_count(n_keys))
                records = _read_array(
                    index, RECORD_DTYPE, 0, n_keys, after=pilots.nbytes
                )
            for batch in group:
                hashes = _hashes(batch["key"].to_pylist())
                candidates = records[
                    slot_indices(hashes, pilots[bucket_indices(hashes, n_keys)], n_keys)
                ]
                locations = pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **{
                            c: candidates[c].astype(np.int64) for c in _LOCATION_COLUMNS
                        },
                    }
                )
                yield locations.filter(candidates["fingerprint"] == hashes[:, 0])

    def _payloads(self, locations: DataFrame, packed: bool) -> DataFrame:
        by_shard = locations.repartitionById(
            max(self.shards, default=0) + 1, col("shard").cast("int")
        )
        schema = _schema(
            locations,
            f"start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
        )
        return by_shard.sortWithinPartitions("offset").mapInArrow(
            partial(self._read_ids, packed), schema
        )

    def _read_ids(
        self, packed: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        id_type = np.dtype(self.id_type)
        for batch in batches:
            file, first_token = self.shards[batch["shard"][0].as_py()]
            with _open(self.folder, file) as shard:
                for chunk in batch_slices(
                    batch["n_tokens"].to_numpy(), SLICE_BYTES // 4
                ):
                    offsets, sizes = (
                        batch["offset"][chunk].to_numpy(),
                        batch["n_tokens"][chunk].to_numpy(),
                    )
                    ids = [
                        _read_array(shard, id_type, *span).astype("<i4")
                        for span in zip(offsets, sizes, strict=True)
                    ]
                    ids = (
                        list(map(np.ndarray.tobytes, ids))
                        if packed
                        else to_list_array(np.hstack(ids), sizes_to_offsets(sizes))
                    )
                    columns = [
                        batch["doc_id"][chunk],
                        first_token + offsets,
                        sizes,
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )


def _write_shard(
    folder: str,
    encode: Broadcast,
    end_id: int,
    id_type: str,
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(slices, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    file = f"shard-{shard:06d}-{uuid.uuid4().hex}.bin"
    with _open_output_stream(folder, file) as stream:
        for docs in chain([first_batch], slices):
            ids = encode.value(docs["text"])
            sizes = ids.value_lengths().to_numpy().astype(np.int64)
            stream.write(
                np.insert(ids.flatten().to_numpy(), np.cumsum(sizes), end_id).astype(
                    id_type
                )
            )
            offsets = tokens_written + sizes_to_offsets(sizes + 1)
            tokens_written = offsets[-1]
            columns = [
                docs["doc_id"],
                pa.repeat(shard, len(docs)),
                offsets[:-1],
                sizes + 1,
                pa.repeat(file, len(docs)),
            ]
            yield pa.record_batch(columns, ["doc_id", *_LOCATION_COLUMNS, "file"])


def _write_index_part(folder: str, entries: pa.Table) -> pa.Table:
    hashes = _hashes(entries["key"].to_pylist())
    pilots = find_pilots(hashes)
    slots = slot_indices(
        hashes, pilots[bucket_indices(hashes, len(entries))], len(entries)
    )
    records = np.zeros(len(entries), RECORD_DTYPE)
    records["fingerprint"][slots] = hashes[:, 0]
    for name in _LOCATION_COLUMNS:
        records[name][slots] = entries[name].to_numpy()
    part = entries["part"][0].as_py()
    file = f"index-{part:06d}-{uuid.uuid4().hex}.bin"
    with _open_output_stream(folder, file) as stream:
        stream.write(pilots.tobytes() + records.tobytes())
    return pa.table({"part": [part], "file": [file], "n_keys": [len(entries)]})


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return pa.array(
        [
            encoding.ids
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in encode(batch)
        ],
        ID_LISTS,
    )


def _encode_full_texts(
    encode: Callable[[list[str]], pa.ListArray], texts: pa.Array
) -> pa.ListArray:
    return encode(texts.to_pylist())


def _key() -> Column:
    return col("doc_id").cast("string").cast("binary").alias("key")


def _part(n_parts: int) -> Column:
    return pmod(xxhash64(_key()), lit(n_parts)).alias("part")


def _hashes(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _first_entry_per_key(entries: DataFrame) -> DataFrame:
    first_entries = (
        entries.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(struct(*_LOCATION_COLUMNS)).alias("place"))
    )
    return first_entries.select("doc_id", "place.*")


def _entries_path(folder: str) -> str:
    return f"{unquote(folder) if ':' in folder else folder}/entries"


def _read_entries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(paths.literal(_entries_path(folder)))


def _schema(rows: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [rows.select("doc_id").schema[0], *StructType.fromDDL(fields_ddl)]
    )


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(folder)
    return file_system.open_output_stream(f"{path}/{name}")


def _open(folder: str, name: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{path}/{name}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, after: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, after + int(start) * dtype.itemsize),
        dtype,
        int(count),
    )
