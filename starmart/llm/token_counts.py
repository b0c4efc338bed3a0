"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text longer than a chunk is cut into chunks that overlap. Neighbouring chunks are
spliced where both encodings agree: at white space where a token starts in both and the
tokens on either side are the same. What a chunk's artificial edge changed thus never
counts. When an overlap holds no such place it is doubled, in the end to the whole text.

Shorter texts are encoded as they are. For tokenizers whose tokens never reach across
white space, each distinct run of characters between spaces is encoded once for many texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 32_768
OVERLAP = 512
# Characters whose words are held in memory at once.
RUN = 8_000_000
# Tokens that must agree on each side of a splice.
AGREE = 4
LIMIT = 2048

# Encodes one text into token ids and the characters where each token starts.
Encode = Callable[[str], tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=2)
def _library(name: str, content: bytes) -> tuple[Encode, Callable[[list[str]], list[int]]]:
    """How to encode a text with offsets, and how to count the tokens of many texts."""
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)

        def pieces(text: str) -> tuple[np.ndarray, np.ndarray]:
            found = model.encode(text, return_type="proto").pieces
            # Pieces begin at bytes; the number of characters up to each byte turns that into characters.
            raw = np.frombuffer(text.encode(), np.uint8)
            characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
            begins = np.array([p.begin for p in found], np.int64)
            return np.array([p.id for p in found], np.int64), characters[begins]

        return pieces, lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        made = tokenizer.encode(text, add_special_tokens=False)
        return np.array(made.ids, np.int64), np.array([a for a, _ in made.offsets], np.int64)

    return encode, lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def splice(text: str, left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[int, int] | None:
    """Positions in two encodings, with starts counted in ``text``, from which both go on alike."""
    starts, at, to = np.intersect1d(left[1], right[1], return_indices=True)
    for k in range(len(starts) // 2, len(starts)):
        i, j, p = int(at[k]), int(to[k]), int(starts[k])
        if not (text[p : p + 1].isspace() or text[p - 1 : p].isspace()) or min(i, j) < AGREE:
            continue
        same = slice(i - AGREE, i + AGREE), slice(j - AGREE, j + AGREE)
        whole = len(left[0][same[0]]) == len(right[0][same[1]]) == 2 * AGREE
        if whole and all(np.array_equal(left[n][same[0]], right[n][same[1]]) for n in (0, 1)):
            return i, j
    return None


def count_huge(text: str, encode: Encode, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text of any length, from chunks spliced where their encodings agree."""
    ids, starts = encode(text[:chunk])
    end, counted = min(chunk, len(text)), 0
    while end < len(text):
        width, joint = overlap, None
        while joint is None:
            begin = max(0, end - width)
            stop = min(len(text), end + chunk)
            following, at = encode(text[begin:stop])
            joint = splice(text, (ids, starts), (following, at + begin))
            if joint is None and (width >= chunk or begin == 0):
                # No stable place anywhere near: the text so far and the next chunk are one piece.
                return len(encode(text)[0])
            width *= 2
        counted += joint[0]
        ids, starts = following[joint[1] :], (at + begin)[joint[1] :]
        end = stop
    return counted + len(ids)


def _runs(texts: list[str]) -> Iterator[list[int]]:
    """Positions of the texts up to a chunk long, in runs of about RUN characters."""
    run, size = [], 0
    for i, text in enumerate(texts):
        if len(text) <= CHUNK:
            run.append(i)
            size += len(text)
            if size >= RUN:
                yield run
                run, size = [], 0
    if run:
        yield run


def _count_by_words(texts: list[str], count: Callable[[list[str]], list[int]]) -> list[int]:
    """Tokens of each text, encoding every distinct run of characters between spaces once."""
    words = [text.replace("\n", " ").split(" ") for text in texts]
    distinct = list(set(chain.from_iterable(words)))
    known = dict(zip(distinct, count(distinct), strict=True))
    return [sum(map(known.__getitem__, w)) for w in words]


def count_tokens(text: str | Column, tokenizer: str, *, white_space_splits: bool = False) -> Column:
    """Tokens of each text as the tokenizer's library gives them, without added special tokens.

    ``tokenizer`` is the path of a .json file for tokenizers or a .model file for
    sentencepiece; it is read once, here, and travels with the tasks. A null text has no tokens.
    Set ``white_space_splits`` only for tokenizers that drop white space and never
    join what it separates; counts are the same, found several times faster.
    """
    with open(tokenizer, "rb") as file:
        content = file.read()

    def counted(texts: pa.Array) -> pa.Array:
        encode, count = _library(os.path.basename(tokenizer), content)
        rows = [x or "" for x in texts.to_pylist()]
        counts = np.zeros(len(rows), np.int64)
        for short in _runs(rows):
            texts = [rows[i] for i in short]
            counts[short] = _count_by_words(texts, count) if white_space_splits else count(texts)
        for i, x in enumerate(rows):
            if len(x) > CHUNK:
                counts[i] = count_huge(x, encode)
        return pa.array(counts)

    return F.arrow_udf(counted, "long")(text)


def count_document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and word-BPE tokens of every stored document, and whether they exceed 2,048 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    counts = count_tokens("text", tokenizer, white_space_splits=True)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), counts.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
