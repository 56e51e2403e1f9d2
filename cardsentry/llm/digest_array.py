"""A read-only map from strings to small integers, stored as sorted 64-bit xxhash digests in memory-mapped files.

All Python workers on a machine share one copy through the page cache, and load only the pages that their
binary searches access. Full keys are stored alongside the digests, so hash collisions never affect the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from xxhash import xxh64_intdigest

from cardsentry.functions.numbers import sum_or_zero
from cardsentry.llm.workers import prepare_workers
from cardsentry.sources.files import Folder
from cardsentry.sources.scratch import process_scoped_path

MISSING = -1

# Must match the seed used by Spark's ``xxhash64``.
_SEED = 42
# Fixed size per entry: digest, value and string offset.
_ENTRY_BYTES = 16
_SHARD_FILE_SCHEMA = "shard long, content binary"
# Spark's text writer writes each value's bytes unchanged on any file system, followed by this line separator.
_LINE_END = "\n"


@dataclass(frozen=True)
class DigestArray:
    """A sharded lookup index. ``files`` maps shard ids to file names; a digest's shard is ``digest % n_shards``."""

    n_shards: int
    files: dict[int, str]

    @classmethod
    def build(cls, entries: DataFrame, n_shards: int) -> "DigestArray":
        """Build the index and distribute its files to the executors.

        ``entries`` must be materialized, with a unique ``key`` and a non-negative ``value`` per row.
        Tasks sort the shards and write them to shared storage, so executors added later can fetch them too.
        Every executor stores all shards on local disk, so check ``array_bytes`` first.
        """
        spark = entries.sparkSession
        prepare_workers(spark)
        digests = entries.select(
            xxhash64("key").alias("digest"), "key", col("value").cast("int")
        )
        partitioned = digests.withColumn(
            "shard", pmod("digest", lit(n_shards))
        ).repartition(n_shards, "shard")
        shards = partitioned.groupBy("shard").applyInArrow(
            _serialize_sorted_shard, _SHARD_FILE_SCHEMA
        )
        output_dir = Folder(spark, process_scoped_path(spark))
        files = {}
        writer = shards.withColumn(
            "content", col("content").cast("string")
        ).write.partitionBy("shard")
        writer.text(output_dir.path, compression="none", lineSep=_LINE_END)
        for part_file in output_dir.list("shard=*/part-*"):
            # SparkFiles resolves files by name only, and shards written by the same task have the same file name.
            path = process_scoped_path(spark, ".shard")
            (output_dir / part_file).move_to(Folder(spark, path))
            spark.sparkContext.addFile(path)
            files[int(part_file.partition("/")[0].removeprefix("shard="))] = (
                path.rpartition("/")[2]
            )
        return cls(n_shards, files)

    def get(self, keys: Sequence[str]) -> np.ndarray:
        """Return the value for each key, or ``MISSING`` if the key is not found."""
        digests = np.fromiter(
            (xxh64_intdigest(key.encode(), _SEED) for key in keys), np.uint64, len(keys)
        )
        digests = digests.view(np.int64)
        key_array = pa.array(keys, pa.string())
        values = np.full(len(keys), MISSING)
        shard_ids = digests % self.n_shards
        for shard_id, file_name in self.files.items():
            indices = np.flatnonzero(shard_ids == shard_id)
            with pa.memory_map(SparkFiles.get(file_name)) as mapped_file:
                content = mapped_file.read_buffer(mapped_file.size() - len(_LINE_END))
                values[indices] = probe_shard(
                    pa.ipc.open_file(content).get_batch(0),
                    digests[indices],
                    key_array.take(indices),
                )
        return values


def array_bytes(entries: DataFrame) -> int:
    """Estimate the size in bytes of a ``DigestArray`` built from ``entries``."""
    return entries.select(sum_or_zero(octet_length("key") + _ENTRY_BYTES)).first()[0]


def probe_shard(
    shard: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> np.ndarray:
    """Look up ``digests`` in a shard with a vectorised binary search, resolving collisions by comparing full keys."""
    shard_digests = shard["digest"].to_numpy()
    values = np.full(len(keys), MISSING)
    pending = np.arange(len(keys))
    positions = shard_digests.searchsorted(digests)
    while len(pending):
        digest_matches = (positions < len(shard_digests)) & (
            shard_digests.take(positions, mode="clip") == digests[pending]
        )
        pending = pending[digest_matches]
        positions = positions[digest_matches]
        key_matches = pc.equal(
            shard["key"].take(positions), keys.take(pending)
        ).to_numpy(zero_copy_only=False)
        values[pending[key_matches]] = shard["value"].to_numpy()[positions[key_matches]]
        pending = pending[~key_matches]
        positions = positions[~key_matches] + 1
    return values


def _serialize_sorted_shard(entries: pa.Table) -> pa.Table:
    shard = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, shard.schema) as writer:
        writer.write_table(shard)
    return pa.table(
        {"shard": entries["shard"][:1], "content": [sink.getvalue().to_pybytes()]}
    )
