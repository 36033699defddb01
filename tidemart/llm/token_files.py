"""Token files: a corpus as flat files of unsigned ids, for trainers that memory-map them.

Ids take 16 bits each if the tokenizer's vocabulary allows that, else 32. Documents are sorted by id over the shards. Each shard is a file of ids and a file of (document
id, offset) pairs, both 64-bit. Offsets count from the shard's own start. The shard table gives
each shard's size, and a prefix sum over it gives the shard's base in the whole corpus, so no shard
waits for another. A shard's files carry the task attempt in their names and count only once the
shard table names them, so a repeated or lost task leaves no half-written shard behind.

NULL and empty texts hold just the end id. Documents with a NULL id come first. Repeated ids stay
separate documents, in any order among themselves. Other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.llm.encoding import encoder, slices
from tidemart.llm.storage import documents, shared_files
from tidemart.session import scratch_path

_NO_ID = np.iinfo(np.int64).min  # stands for a NULL document id
_READ_DOCUMENTS = 1024


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes (doc_id, text) of ``docs`` as token files to the new folder ``folder``."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encode = TaskContext.get(), encoder(tokenizer).batch
        width = 2 if max(encoder(tokenizer).vocabulary - 1, end_id) < 1 << 16 else 4
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        files, path = shared_files(f"{folder}/files")
        files.create_dir(path)
        n_docs = n_tokens = 0
        with files.open_output_stream(f"{path}/{name}.ids") as ids_file, files.open_output_stream(f"{path}/{name}.docs") as docs_file:
            for batch in slices(batches, "text"):
                ids, ends = encode(batch.column("text"), end_id)
                doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
                starts = n_tokens + np.concatenate(([0], ends[:-1]))
                ids_file.write(ids.astype(f"<u{width}").tobytes())
                docs_file.write(np.stack([doc_ids, starts], axis=1).astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(ends), n_tokens + len(ids)
        if n_docs:
            shard = {"shard": task.partitionId(), "name": name, "documents": n_docs, "tokens": int(n_tokens), "width": width}
            yield pa.RecordBatch.from_pylist([shard])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = rows.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    shards.mapInArrow(write, "shard long, name string, documents long, tokens long, width long").write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document: doc_id, start (ids of all documents before it) and ids (binary,
    little-endian 32-bit), in ascending doc_id order within and between partitions."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/shards").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    listed = [tuple(r) for r in shards.select("name", "documents", "tokens", "base", "width").collect()]  # one for each shard

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k in (k for batch in batches for k in batch.column("id").to_pylist()):
            name, n_docs, n_tokens, base, width = listed[k]
            files, path = shared_files(f"{folder}/files/{name}")
            with files.open_input_file(f"{path}.docs") as docs_file, files.open_input_file(f"{path}.ids") as ids_file:
                index = np.frombuffer(docs_file.read_buffer(), "<i8").reshape(n_docs, 2)
                bounds = np.append(index[:, 1], n_tokens)
                for a in range(0, n_docs, _READ_DOCUMENTS):
                    b = min(a + _READ_DOCUMENTS, n_docs)
                    ids_file.seek(int(bounds[a]) * width)
                    ids = np.frombuffer(ids_file.read_buffer(int(bounds[b] - bounds[a]) * width), f"<u{width}").astype("<u4")
                    cuts = pa.py_buffer(((bounds[a : b + 1] - bounds[a]) * 4).astype(np.int64).tobytes())
                    ids = pa.Array.from_buffers(pa.large_binary(), b - a, [None, cuts, pa.py_buffer(ids)]).cast(pa.binary())
                    doc_ids = pa.array(index[a:b, 0], mask=index[a:b, 0] == _NO_ID)
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(base + bounds[a:b]), ids], ["doc_id", "start", "ids"])

    return spark.range(0, len(listed), 1, max(1, len(listed))).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as token files and lists, from the files, where each document lies."""
    path = scratch_path(spark, "token-files")
    write_token_files(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return read_token_files(spark, path).select("doc_id", "start", tokens, F.crc32("ids").alias("ids_crc32"))
