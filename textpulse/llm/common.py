"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textpulse.workspace import new_run_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, job: str) -> str:
    """Path of ``df`` written as Parquet under the session's shared folder.

    The shuffle files behind the table are freed once it is written.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return path


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written under the session's shared folder and read back.

    Later steps then start from files that survive lost executors, and nothing upstream runs twice.
    """
    return df.sparkSession.read.schema(df.schema).parquet(written(df, job))


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``written`` made in this run, once nothing reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def id_fold(doc_id: Column, folds: int = 5) -> Column:
    """The document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def utf8_values(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased."""
    return text.lower().split()


# Letters A-Z in lower case, ASCII punctuation and controls as spaces, other bytes unchanged.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, with only A-Z lower-cased."""
    return text.translate(FOLDED).split()


def hash_words(words: Iterable[bytes], count: int) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` so that no group is cut between two tables.

    Many small groups travel in one table, which avoids a Python call and an Arrow stream for
    each; the caller splits them at changes of the key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.argmax(keys == keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    cuts = [0, *edges.tolist(), len(keys)]
    return list(zip(cuts, cuts[1:])) if len(keys) else []
