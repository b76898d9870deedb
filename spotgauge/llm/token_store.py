"""Token ids in raw binary shards, with a minimal perfect hash index for constant-time access by `doc_id`.

A store is a folder containing:

- `shard-NNNNNN.ids`: raw little-endian ids, 16 bits wide if the vocabulary allows, in ascending `doc_id` order.
- `index-NNNNNN.mph`: one index partition: the perfect hash seeds, then one `_INDEX_ENTRY_DTYPE` record per key.
- `catalog/`: the address of every document as Parquet, for scans.
- `store.json`: the manifest, written last, with the id dtype, shard start offsets and key count per index partition.

Tasks read and write the files directly, so the folder must be on a file system that PyArrow can access.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Self
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, struct, xxhash64
from xxhash import xxh64_digest

from spotgauge.llm import perfect_hash
from spotgauge.llm.rows import ROW_KEY, row_key
from spotgauge.llm.tokenizing import load_encoder
from spotgauge.operators.skew import shuffle_partitions
from spotgauge.shipping import ship_package
from spotgauge.sources.files import Location

# The fingerprint is a one-to-one hash of the key, so lookups have no false positives.
_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<i8")]
)
_ADDRESS_FIELDS = ("shard", "offset", "n_tokens")
_CATALOG_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_IDS_PER_READ = 1 << 19
_SPARK_HASH_SEED = 42


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_file_system(uri)
    return file_system.open_input_file(path)


@contextmanager
def _atomic_write(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file, then rename it. All attempts of a task write the same bytes, so retries are safe."""
    file_system, path = _resolve_file_system(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)


def _read_records(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int, base_offset: int = 0
) -> np.ndarray:
    """Read records [`start`, `end`) of the array at byte `base_offset`, in a single range read."""
    return np.frombuffer(
        file.read_at(
            (end - start) * dtype.itemsize, base_offset + start * dtype.itemsize
        ),
        dtype,
    )


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06}.ids"


def _index_uri(folder: str, partition: int) -> str:
    return f"{folder}/index-{partition:06}.mph"


def _index_partition(num_partitions: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_partitions))


def _lookup_keys(
    index: pa.NativeFile, key_count: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys found in this index partition, and their entries."""

    def read_at(positions: np.ndarray, dtype: np.dtype, offset: int) -> np.ndarray:
        return _read_records(
            index, dtype, positions.min(), positions.max() + 1, offset
        )[positions - positions.min()]

    seeds = read_at(
        perfect_hash.get_buckets(keys, key_count), perfect_hash.SEED_TYPE, 0
    )
    entries_offset = perfect_hash.bucket_count(key_count) * seeds.itemsize
    entries = read_at(
        perfect_hash.get_slots(keys, seeds, key_count),
        _INDEX_ENTRY_DTYPE,
        entries_offset,
    )
    is_stored = entries["fingerprint"] == perfect_hash.hash_keys(keys)
    return keys[is_stored], entries[is_stored]


@dataclass(frozen=True)
class TokenStore:
    """A handle to a fully written store. It holds no SparkSession, so it can be passed to a data loader."""

    folder: str
    id_type: str
    shard_starts: list[int]
    part_sizes: list[int]

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        keys_per_partition: int = 200_000,
    ) -> Self:
        """Tokenize each document, append `end_id`, and write the store to a new or empty `folder`.

        An empty text is stored as just `end_id`. Rows with a null `doc_id` come first, and rows with the same `doc_id`
        are adjacent, in a deterministic order. Scans return all rows, but a key lookup returns only the first match.
        """
        spark = documents.sparkSession
        location = Location(spark, folder)
        if location.names():
            raise FileExistsError(f"{folder} is not empty")
        ship_package(spark)
        _write_shards(documents, location.uri, tokenizer_file, end_id).write.parquet(
            f"{folder}/catalog"
        )
        catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{folder}/catalog")
        shards = (
            catalog.groupBy("shard")
            .agg(F.sum("n_tokens").alias("ids"), count("doc_id").alias("keys"))
            .collect()
        )
        lengths = {shard.shard: shard.ids for shard in shards}
        starts = accumulate(
            (lengths.get(shard, 0) for shard in range(max(lengths, default=0))),
            initial=0,
        )
        num_partitions = max(
            shuffle_partitions(spark),
            math.ceil(sum(shard["keys"] for shard in shards) / keys_per_partition),
        )
        manifest = {
            "id_type": load_encoder(tokenizer_file, end_id).id_type.str,
            "shard_starts": list(starts),
            "part_sizes": _write_index(catalog, location.uri, num_partitions),
        }
        (location / "store.json").create_json(manifest)
        return cls(location.uri, **manifest)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        location = Location(spark, folder)
        return cls(location.uri, **(location / "store.json").read_json())

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three small reads regardless of store size."""
        key = np.array([doc_id], "<i8")
        partition = int.from_bytes(
            xxh64_digest(key.tobytes(), _SPARK_HASH_SEED), signed=True
        ) % len(self.part_sizes)
        if not self.part_sizes[partition]:
            return None
        with _open(_index_uri(self.folder, partition)) as index:
            _, entries = _lookup_keys(index, self.part_sizes[partition], key)
        if not len(entries):
            return None
        _, shard, offset, n_tokens = entries[0].tolist()
        with _open(_shard_uri(self.folder, shard)) as shard_file:
            return _read_records(
                shard_file, np.dtype(self.id_type), offset, offset + n_tokens
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one row for each distinct `doc_id` in `keys` that exists in the store.

        Columns: `doc_id`, `start` (the total token count of all preceding documents), `n_tokens`, and `ids` as
        little-endian unsigned 32-bit integers.
        """
        return self._read(self._locate(keys))

    def fetch_all(self, spark: SparkSession) -> DataFrame:
        """Return all rows with the schema of `fetch`. Unindexed rows (null or duplicate ids) use catalog addresses."""
        catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(
            f"{unquote(self.folder)}/catalog"
        )
        unindexed = catalog.join(
            _deduplicate_catalog(catalog), ["shard", "offset"], "left_anti"
        )
        return self._read(self._locate(catalog).unionByName(unindexed))

    def _locate(self, keys: DataFrame) -> DataFrame:
        def lookup(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            partition = group_key[0].as_py()
            if not self.part_sizes[partition]:
                return
            with _open(_index_uri(self.folder, partition)) as file:
                index = pa.BufferReader(file.read_buffer())
            for batch in batches:
                found_keys, entries = _lookup_keys(
                    index, self.part_sizes[partition], batch["doc_id"].to_numpy()
                )
                yield pa.record_batch(
                    {"doc_id": found_keys}
                    | {name: entries[name].copy() for name in _ADDRESS_FIELDS}
                )

        ship_package(keys.sparkSession)
        distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
        by_partition = distinct_keys.withColumn(
            "part", _index_partition(len(self.part_sizes))
        ).groupBy("part")
        return by_partition.applyInArrow(lookup, _CATALOG_SCHEMA)

    def _read(self, addresses: DataFrame) -> DataFrame:
        def read_block(block: pa.Table) -> pa.Table:
            shard = block["shard"][0].as_py()
            offsets = block["offset"].to_numpy()
            ends = offsets + block["n_tokens"].to_numpy()
            base = offsets.min()
            with _open(_shard_uri(self.folder, shard)) as shard_file:
                ids = _read_records(
                    shard_file, np.dtype(self.id_type), base, ends.max()
                ).astype("<u4")
            blobs = pa.array(
                (
                    ids[start:end].tobytes()
                    for start, end in zip(offsets - base, ends - base)
                ),
                pa.binary(),
            )
            starts = offsets + self.shard_starts[shard]
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "start": starts,
                    "n_tokens": block["n_tokens"],
                    "ids": blobs,
                }
            )

        blocks = addresses.withColumn(
            "block", floor(col("offset") / _IDS_PER_READ)
        ).groupBy("shard", "block")
        return blocks.applyInArrow(
            read_block, "doc_id long, start long, n_tokens long, ids binary"
        )


def _write_shards(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Return the catalog DataFrame. Evaluating it writes one shard per `doc_id` range as a side effect."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with _atomic_write(_shard_uri(folder, shard)) as shard_file:
            for rows, ids, offsets in load_encoder(
                tokenizer_file, end_id
            ).encode_batches(batches):
                shard_file.write(ids)
                address = [
                    np.full(len(rows), shard, np.int32),
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    [rows[ROW_KEY].field("doc_id"), *address],
                    ["doc_id", *_ADDRESS_FIELDS],
                )
                tokens_written += len(ids)

    keyed = documents.select(row_key().alias(ROW_KEY), "text")
    return (
        keyed.repartitionByRange(ROW_KEY)
        .sortWithinPartitions(ROW_KEY)
        .mapInArrow(write_shard, _CATALOG_SCHEMA)
    )


def _deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    first = (
        catalog.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min(struct(*_ADDRESS_FIELDS)).alias("address"))
    )
    return first.select("doc_id", "address.*")


def _write_index(catalog: DataFrame, folder: str, num_partitions: int) -> list[int]:
    """Write a perfect hash index for each key partition, and return the key count of each partition."""

    def write_partition(rows: pa.Table) -> pa.Table:
        partition = rows["part"][0].as_py()
        keys = rows["doc_id"].to_numpy()
        seeds = perfect_hash.find_seeds(keys)
        slots = perfect_hash.get_slots(
            keys, seeds[perfect_hash.get_buckets(keys, len(keys))], len(keys)
        )
        entries = np.empty(len(keys), _INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = perfect_hash.hash_keys(keys)
        for name in _ADDRESS_FIELDS:
            entries[name][slots] = rows[name].to_numpy()
        with _atomic_write(_index_uri(folder, partition)) as index:
            index.write(seeds.tobytes() + entries.tobytes())
        return pa.table({"part": [partition], "keys": [len(keys)]})

    by_partition = (
        _deduplicate_catalog(catalog)
        .withColumn("part", _index_partition(num_partitions))
        .groupBy("part")
    )
    sizes = dict(
        by_partition.applyInArrow(write_partition, "part long, keys long").collect()
    )
    return [sizes.get(partition, 0) for partition in range(num_partitions)]
