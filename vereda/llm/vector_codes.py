"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a learned codebook.

The codebooks are learned by Lloyd's method with resident members.  The parts of
the vectors are partitioned by their position in the vector, their entry and a
salt, which splits popular entries.  In each round the owners sum their members,
which gives the new entries; then only those parts that are nearer to another
entry now move to its owner.
"""

from __future__ import annotations

import hashlib
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vereda.llm.texts import stored
from vereda.sources.tables import read_table

#: Components are multiplied by this and rounded down to integers.
SCALE = 4096
#: Larger integers count as this, so that no sum of squares overflows.
LARGEST = 1 << 27


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def integer_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, cut into equal parts: an array by vector, part and component."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("float64")
    whole = np.clip(np.floor(flat * SCALE), -LARGEST, LARGEST).astype("int64")
    return whole.reshape(len(vectors), parts, len(flat) // max(1, len(vectors) * parts))


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member the index of its nearest entry, the lowest of equally near ones, and the squared distance."""
    far = np.stack([np.square(members - e).sum(1) for e in entries], 1)
    index = far.argmin(1)
    return index, far[np.arange(len(members)), index]


def by_owner(owner: int) -> int:
    """The partition of an owner; all steps deal by this one function, so that residents stay where they are."""
    return owner


def sums(codebooks: np.ndarray, blocks: Iterator[tuple[int, np.ndarray]]) -> np.ndarray:
    """Per part and entry: the number of its members, then the sums of their components."""
    found = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), "int64")
    for owner, members in blocks:
        own = found.reshape(-1, found.shape[2])[owner % (found.shape[0] * found.shape[1])]
        own += [len(members), *members.sum(0, dtype="int64")]
    return found


def reassigned(codebooks: np.ndarray, blocks: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[bool, int, np.ndarray]]:
    """The members of each owner by their nearest entry now: whether they leave, their owner, and they."""
    entries = codebooks.shape[1]
    for owner, members in blocks:
        index, _ = nearest(members, codebooks[owner // entries % len(codebooks)])
        for entry in np.unique(index).tolist():
            to = owner - owner % entries + entry
            yield to != owner, to, members[index == entry]


def first_entries(vectors: DataFrame, order: str, vector: str, parts: int, entries: int) -> np.ndarray:
    """The codebooks to start from: the parts of the first vectors."""
    rows = vectors.orderBy(F.col(order).asc_nulls_last(), vector).limit(entries).select(vector).toArrow()
    return integer_parts(rows.column(0).combine_chunks(), parts).transpose(1, 0, 2)


def learned_codebooks(vectors: DataFrame, order: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for the column ``vector``: an integer array by part, entry and component.

    They start as the parts of the rows first in ``order`` (nulls last, ties by
    the vector), so fewer rows than ``entries`` give as many entries as there are
    rows.  All vectors have one length, a multiple of ``parts``.  Rows with an
    unusable vector are left out; repeated rows count as often as they occur.
    Without rows the codebooks are empty.  An entry without members stays as it is.
    """
    vectors = vectors.where(usable(F.col(vector)))
    codebooks = first_entries(vectors, order, vector, parts, entries)
    if not codebooks.size:
        return codebooks
    count = codebooks.shape[1]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            cut = integer_parts(batch.column(0), parts)
            owners, blocks = [], []
            for part in range(parts):
                index, _ = nearest(cut[:, part], codebooks[part])
                for entry in np.unique(index).tolist():
                    turn += 1
                    owners.append((turn % tasks * parts + part) * count + entry)
                    blocks.append(cut[index == entry, part].astype("<i4").tobytes())
            yield pa.RecordBatch.from_pydict({"owner": pa.array(owners, pa.int64()), "members": pa.array(blocks, pa.binary())})

    width = codebooks.shape[2]
    blocks = vectors.select(vector).mapInArrow(dealt, "owner long, members binary").rdd
    held: RDD = blocks.map(lambda r: (r.owner, np.frombuffer(r.members, "<i4").reshape(-1, width))).partitionBy(tasks, by_owner)
    kept: list[RDD] = []
    for turn in range(rounds):
        found = held.mapPartitions(lambda b, c=codebooks: [sums(c, b)]).treeReduce(operator.add)
        members = found[:, :, :1]
        codebooks = np.where(members > 0, found[:, :, 1:] // np.maximum(members, 1), codebooks)
        for old in kept[:-1]:
            old.unpersist()
        if turn + 1 < rounds:
            moves = held.mapPartitions(lambda b, c=codebooks: reassigned(c, b), preservesPartitioning=True)
            kept = [*kept[-1:], moves.persist(StorageLevel.DISK_ONLY)]
            stay = moves.mapPartitions(lambda b: (m[1:] for m in b if not m[0]), preservesPartitioning=True)
            leave = moves.mapPartitions(lambda b: (m[1:] for m in b if m[0])).partitionBy(tasks, by_owner)
            held = stay.union(leave)
    for old in kept:
        old.unpersist()
    return codebooks


def with_codes(vectors: DataFrame, vector: str, codebooks: np.ndarray) -> DataFrame:
    """Add ``code``, two hex digits for each part of the vector, and ``error``, its squared distance from the vector.

    Both are null for an unusable vector.  Input columns of these names are replaced.
    """

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encode(column: pa.Array) -> pa.Array:
        there = column.drop_null()
        cut = integer_parts(there, len(codebooks))
        found = [nearest(cut[:, p], book) for p, book in enumerate(codebooks)] if len(there) else []
        digits = np.stack([index for index, _ in found], 1).astype("uint8").tobytes().hex() if found else ""
        size = 2 * len(codebooks)
        codes = pa.array([digits[i : i + size] for i in range(0, len(digits), size)], pa.string())
        errors = pa.array(sum(error for _, error in found) if found else [], pa.int64())
        place = np.cumsum(column.is_valid().to_numpy(zero_copy_only=False)) - 1
        take = pa.array(place, mask=column.is_null().to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([codes.take(take), errors.take(take)], ["code", "error"])

    found = encode(F.when(usable(F.col(vector)), F.col(vector)))
    rest = [c for c in vectors.columns if c not in ("code", "error")]
    return vectors.withColumn("_code", found).select(*rest, "_code.code", "_code.error")


def digest(codebooks: np.ndarray) -> str:
    """A checksum of all entries: their components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per usable embedding: its code and error, the error of all embeddings with its label, and a checksum of the codebooks."""
    rows = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    codebooks = learned_codebooks(rows, "vec_id", "embedding")
    coded = stored(with_codes(rows.where(usable(F.col("embedding"))), "embedding", codebooks).drop("embedding"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    coded = coded.join(labels, coded.label.eqNullSafe(labels.of))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
