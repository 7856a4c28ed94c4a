"""Token ids of a corpus in compact files, in the order of document ids.

A file row holds the ids of consecutive documents, coded with Simple-8b: the
documents' ids and lengths, the 64-bit words, the first word of each block and
the escapes.  The files are Parquet, so any storage that Spark reaches will do
and a task that is lost writes its file again.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workgauge.llm import simple8b, words
from workgauge.llm.distinct import DistinctRows
from workgauge.llm.tables import PART_BYTES, part_count, table
from workgauge.session import work_dir

ROW = ("part int, start long, total long, doc_ids array<long>, lengths array<int>, "
       "words binary, offsets array<int>, escapes binary")

_loaded: dict[int, DistinctRows] = {}


def vocabulary(spark: SparkSession, path: str | None = None):
    """The text of a tokenizer file, shared with all tasks; by default the 49k file in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def word_ids(text: str) -> DistinctRows:
    """Ids of distinct words; made once per worker.

    The tokenizer drops white space and never joins characters across it, so
    the ids of a text are those of its words in a row.
    """
    if (key := hash(text)) not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(text)
        tokenizer.no_padding()
        tokenizer.no_truncation()

        def encode(many: list[bytes]) -> list[list[int]]:
            out = []
            for i in range(0, len(many), 10_000):
                batch = [w.decode() for w in many[i:i + 10_000]]
                out += [e.ids for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            return out

        _loaded.clear()
        _loaded[key] = DistinctRows(encode, limit=1_000_000)
    return _loaded[key]


def write_token_files(docs: DataFrame, path: str, shared, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", part_bytes: int = PART_BYTES) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending order of document id.

    Null and empty texts hold the end id only.  Documents without an id come
    first; rows with the same id follow each other in the order of a hash of
    their text.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (source.repartitionByRange(part_count(source, "text", part_bytes), *order)
               .sortWithinPartitions(*order).withColumn("part", F.spark_partition_id()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, start = word_ids(shared.value), 0
        for batch in batches:
            for i, piece in words.chunks(batch.column("text")):
                raw, offsets = words.text_bytes(piece)
                starts, ends = words.word_edges(raw, offsets)
                slots = rows.slots_of(raw, words.hash_bytes(raw, starts, ends), starts, ends)
                ids, begins = rows.gather(slots)
                stops = begins[np.searchsorted(starts, offsets)]
                ids = np.insert(ids, stops[1:], end_id)
                coded, first, escapes = simple8b.encode(ids)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([batch.column("part")[i].as_py()], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "total": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.array([batch.column("doc_id").slice(i, len(piece)).to_pylist()], pa.list_(pa.int64())),
                    "lengths": pa.array([np.diff(stops) + 1], pa.list_(pa.int32())),
                    "words": pa.array([coded.tobytes()], pa.binary()),
                    "offsets": pa.array([first], pa.list_(pa.int32())),
                    "escapes": pa.array([escapes.tobytes()], pa.binary()),
                })
                start += len(ids)

    ordered.mapInArrow(pack, ROW).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds its own
    as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(ROW).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per written part, so this table is as small as the list of files.
    bases = (files.groupBy("part").agg(F.sum("total").alias("own"))
             .select("part", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("base")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.decode(np.frombuffer(row["words"], np.uint64), np.array(row["offsets"], np.int64),
                                      np.frombuffer(row["escapes"], np.uint64), row["total"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["base"] + row["start"] + ends - row["lengths"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary()),
                })

    return files.join(F.broadcast(bases), "part").mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` to compact files and report what is read back.

    Per document: where its ids start, how many there are, and their CRC-32.
    """
    path = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_files(table(spark, tables_dir, "documents"), path, vocabulary(spark))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
