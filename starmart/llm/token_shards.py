"""Token sequences stored in training order, in shards of fixed-size records.

Texts are encoded, joined with an end token and cut into sequences of equal length. A
keyed Feistel network permutes the sequence numbers 0..n-1; values outside the range
are sent through it again until they fall inside (cycle-walking). That gives every
sequence a slot of its own without a table of the order. Shards hold consecutive slots
in order, so a reader starts at any slot by arithmetic and reads on sequentially.
Shards grow with the data up to about 270 MB, and a task writes several when there are many.

A shard is named by its first slot. A record is the sequence's ids as little-endian 16-bit numbers and one line feed.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import mix
from starmart.sources.workspace import cut_lineage, run_folder

LENGTH = 2048
STRIDE = 2 * LENGTH + 1
# Sequences to a shard, at least and at most; in between there are about this many shards.
LEAST_PER_SHARD, MOST_PER_SHARD = 1 << 12, 1 << 16
SHARDS = 10_000
MOST_TASKS = 50_000
KEY = 20240601
ROUNDS = 6
# Sequences wait for their slot in compressed form; the dictionary comes from this many texts.
SAMPLED = 100
DICTIONARY_BYTES = 1 << 16
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and their ranks."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def permuted(numbers: np.ndarray, size: int, key: int = KEY) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 sends each number."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in range(ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64(key * ROUNDS + k)) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shard_size(total: int) -> int:
    """Sequences to a shard when ``total`` are stored."""
    return min(MOST_PER_SHARD, max(LEAST_PER_SHARD, -(-total // SHARDS)))


def _common_tokens(docs: DataFrame, ranks: bytes) -> bytes:
    """Tokens of SAMPLED opening passages, as a dictionary that makes stored sequences smaller; contents never depend on it."""
    passages = docs.where("text is not null").select(F.substring("text", 1, 2000)).limit(SAMPLED).collect()
    ids = [i for (text,) in passages for i in _encoding(ranks).encode_ordinary(text)]
    return np.array([0] * 4 + ids, np.uint16).tobytes()[-DICTIONARY_BYTES:]


def _dictionary(common: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(common, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _sequences(ranks: bytes, common: bytes):
    """Encode a partition's texts and cut them into compressed sequences with the ids of their documents."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        known = _dictionary(common)
        known.precompute_compress(level=6)
        pack = zstandard.ZstdCompressor(level=6, dict_data=known).compress
        end = np.array([encoding.n_vocab], np.uint16)
        held: list[np.ndarray] = []
        owners: list[int | None] = []
        size = 0

        def record(ids: np.ndarray, docs: list[int | None], used: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([pack(ids.tobytes())]), pa.array([docs], pa.list_(pa.int64())), pa.array([used], pa.int32())],
                ["packed", "doc_ids", "n_tokens"],
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = array("H", encoding.encode_ordinary(text.as_py() or ""))
                held += [np.frombuffer(ids, np.uint16), end]
                owners.append(doc_id)
                size += len(ids) + 1
                if size >= LENGTH:
                    flat = np.concatenate(held)
                    for at in range(0, size - LENGTH + 1, LENGTH):
                        yield record(flat[at : at + LENGTH], owners, LENGTH)
                        owners = [doc_id]
                    held = [flat[size // LENGTH * LENGTH :]]
                    size %= LENGTH
                    owners = [doc_id] if size else []
        if size:
            flat = np.concatenate(held)
            yield record(np.concatenate([flat, np.repeat(end, LENGTH - size)]), owners, size)

    return cut


def write_token_shards(docs: DataFrame, ranks_file: str, folder: str, *, key: int = KEY, per_shard: int | None = None) -> DataFrame:
    """Store the tokens of ``docs`` (doc_id, text) below ``folder``, which must be new.

    Returns one row per sequence: slot, shard (the first slot of its shard), offset (the record's
    first byte there), n_tokens (without padding) and doc_ids (the documents it has tokens of).
    A null or empty text adds its end token only, and an empty table stores nothing. The
    vocabulary must leave a 16-bit id free. ``per_shard`` sets the sequences to a shard.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    if _encoding(ranks).n_vocab >= 1 << 16:
        raise ValueError("token ids must fit in 16 bits")
    common = _common_tokens(docs, ranks)
    cut = docs.select("doc_id", "text").mapInArrow(_sequences(ranks, common), "packed binary, doc_ids array<long>, n_tokens int")
    made = cut_lineage(cut.withColumn("_id", F.monotonically_increasing_id()))
    task = F.shiftright("_id", 33)
    # One row per task that cut sequences.
    sizes = made.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0

    def slots(numbers: pa.Array) -> pa.Array:
        return pa.array(permuted(numbers.to_numpy(), total, key))

    def unpacked(packed: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(common)).decompress
        return pa.array([unpack(x.as_py()) for x in packed], pa.binary())

    number = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)
    slot = F.arrow_udf(slots, "long")(number)
    placed = made.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn("slot", slot)
    size = per_shard or shard_size(total)
    placed = placed.withColumn("shard", F.col("slot") - F.col("slot") % size)
    tasks = min(MOST_TASKS, max(1, -(-total // size)))
    record = F.arrow_udf(unpacked, "binary")("packed").cast("string").alias("value")
    ordered = placed.select("shard", "slot", "packed").repartitionByRange(tasks, "shard").sortWithinPartitions("shard", "slot")
    ordered.select(record, "shard").write.partitionBy("shard").option("lineSep", "\n").text(folder)
    return placed.select("slot", "shard", ((F.col("slot") - F.col("shard")) * STRIDE).alias("offset"), "n_tokens", "doc_ids")


def read_token_shards(spark: SparkSession, folder: str, first: int = 0) -> DataFrame:
    """The stored sequences (slot, tokens) from slot ``first`` on; earlier shards are not read."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch["shard"].to_pylist(), batch["content"], strict=True):
                lines = np.frombuffer(content.as_buffer(), np.uint8).reshape(-1, STRIDE)
                start = max(0, first - shard)
                ids = np.ascontiguousarray(lines[start:, :-1]).view("<u2").astype(np.int32)
                slots = np.arange(start, len(lines)) + shard
                yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(list(ids), pa.list_(pa.int32()))], ["slot", "tokens"])

    files = spark.read.format("binaryFile").load(folder)
    if "shard" not in files.columns:
        # An empty table left no shards.
        return spark.createDataFrame([], "slot long, tokens array<int>")
    files = files.where(F.col("shard") + F.col("length") / STRIDE > first)
    return files.select(F.col("shard").cast("long"), "content").mapInArrow(records, "slot long, tokens array<int>")


def store_document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Store the tokens of all documents in training order; returns where each sequence lies and what it holds."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return write_token_shards(docs, ranks, run_folder(spark, "token-shards"))
