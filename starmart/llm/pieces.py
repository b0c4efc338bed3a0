"""SentencePiece encoding and decoding of whole texts, with a table of last tokens.

For a vocabulary built by merges, the encoding of a text's beginning is the beginning of
its encoding. So every prefix of a text has one last token. An automaton over the
vocabulary lists the tokens that end at a place; the right one is the token that can stand
after the last token of what precedes it, which merging just the two of them tells. The
table is filled from the left in one pass, and the tokens are then read off it from the
right, so time grows with the length of a text, however long.

No token reaches from other characters into a space that follows them, or joins a letter with
a comma. Texts are therefore cut into runs of characters that tokens of the vocabulary chain
together, with the spaces in front, and the ids of short runs are remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
# Runs up to this long are remembered, and about this many at a time.
SHORT_RUN = 48
REMEMBERED = 150_000
# Characters of a text that are cut into runs at once.
PART = 1 << 20
# Kinds of pieces in a vocabulary file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def _one_mark_each(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_each", _one_mark_each)


class Remembered(dict):
    """Values worked out when first asked for; what was not asked for lately is forgotten."""

    def __init__(self, make: Callable, most: int) -> None:
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= SHORT_RUN:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


def joined_characters(pieces: Iterable[str]) -> list[set[str]]:
    """Sets of characters that pieces chain together, the largest first; none joins two sets."""
    sets: dict[str, set[str]] = {}
    for piece in pieces:
        letters = piece.lstrip(SPACE)
        found = {id(s): s for c in letters if (s := sets.get(c)) is not None}
        if len(piece) > 1 and letters:
            whole = set(letters).union(*found.values())
            largest = max(found.values(), key=len, default=whole)
            largest |= whole
            for c in whole:
                sets[c] = largest
    return sorted({id(s): s for s in sets.values()}.values(), key=len, reverse=True)


class Pieces:
    """A merge vocabulary: pieces, their ids, and which of them win when merged."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(content)
        rules, trained, kinds = model.normalizer_spec, model.trainer_spec, {p.type for p in model.pieces}
        plain = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        merges = trained.model_type == trained.BPE and trained.byte_fallback and not trained.treat_whitespace_as_suffix
        if not (plain and merges and kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}):
            raise ValueError("only merge vocabularies with byte pieces and texts left as they are can be used")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece has a space after other characters")
        chains = joined_characters(self.ids)
        alone = {c for chain in chains for c in chain if len(chain) == 1}
        chains = [*(c for c in chains if len(c) > 1), *([alone] if alone else [])]
        classes = "".join(f"{SPACE}*[{re.escape(''.join(sorted(c)))}]+|" for c in chains)
        self.run = re.compile(f"{classes}{SPACE}+|.", re.DOTALL)
        self.bytes = [0] * 256
        self.written: list[bytes] = []
        for i, p in enumerate(model.pieces):
            text = b""
            if p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
                text = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                text = p.piece.replace(SPACE, " ").encode()
            elif p.type == UNKNOWN:
                text = trained.unk_surface.encode()
            self.written.append(text)
        self.controls = {i for i, p in enumerate(model.pieces) if p.type == CONTROL}
        self.opens_with_space = [p.type == NORMAL and p.piece.startswith(SPACE) for p in model.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.pairs = Remembered(self.stay_apart, REMEMBERED)
        self.coded = Remembered(self.token_ids, REMEMBERED)
        self.runs = Remembered(self.run_ids, REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, the best piece first and of equals the leftmost, until none is left."""
        parts, scores = list(text), self.scores
        while len(parts) > 1:
            made = [scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((s for s in made if s is not None), default=None)
            if best is None:
                break
            at = made.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens side by side are left as they are; the first may be empty."""
        return self.merged("".join(pair)) == [t for t in pair if t]

    def tokens(self, run: str) -> list[str]:
        """The tokens of a run, from a table that holds the last token of each of its prefixes.

        Exactly one token can end each prefix, so where no longer one fits, it is a single character.
        """
        last, pairs = ["", *run], self.pairs
        filled = 0
        for at, piece in self.automaton.iter(run):
            if at >= filled and pairs[last[at + 1 - len(piece)], piece]:
                filled = at + 1
                last[filled] = piece
        found, end = [], len(run)
        while end:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def run_ids(self, run: str) -> bytes:
        """The ids of a run as 32-bit numbers."""
        return b"".join(map(self.coded.__getitem__, self.tokens(run)))

    def token_ids(self, token: str) -> bytes:
        """The id of a token, or for a character without one the ids of its bytes."""
        known = self.ids.get(token)
        return np.array([self.bytes[b] for b in token.encode()] if known is None else [known], np.int32).tobytes()

    def encoded(self, text: str) -> Iterator[bytes]:
        """The ids of a text, part by part, as 32-bit numbers; an empty text has none."""
        text = SPACE + text.replace(" ", SPACE) if text else ""
        begin = 0
        while begin < len(text):
            cut = self.run.match(text, begin + PART)
            end = cut.end() if cut else len(text)
            yield b"".join(map(self.runs.__getitem__, self.run.findall(text, begin, end)))
            begin = end

    def decoded(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts in front; broken bytes become U+FFFD."""
        parts = [ids]
        if not self.controls.isdisjoint(ids):
            # Nothing is written for them, but the bytes of a character do not reach across.
            parts = [list(p) for control, p in groupby(ids, self.controls.__contains__) if not control]
        texts = [b"".join(map(self.written.__getitem__, p)) for p in parts]
        if texts and parts[0] and self.opens_with_space[parts[0][0]]:
            texts[0] = texts[0][1:]
        return "".join(t.decode(errors="one_mark_each") for t in texts)


@lru_cache(maxsize=2)
def _pieces(content: bytes) -> Pieces:
    return Pieces(content)


def _read(model: str) -> bytes:
    with open(model, "rb") as file:
        return file.read()


def encode(text: str | Column, model: str) -> Column:
    """The piece ids of each text, an array of int, without ids for its begin and end.

    ``model`` is the path of a sentencepiece .model file; it is read once, here, and travels
    with the tasks. Null and empty texts have no ids.
    """
    content = _read(model)

    def ids(texts: pa.Array) -> pa.Array:
        pieces, parts, ends = _pieces(content), [], [0]
        for text in texts:
            size = 0
            for part in pieces.encoded(text.as_py() or ""):
                parts.append(part)
                size += len(part) // 4
            ends.append(ends[-1] + size)
        values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(parts))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return F.arrow_udf(ids, "array<int>")(text)


def decode(ids: str | Column, model: str) -> Column:
    """The text of each array of piece ids; null and empty arrays give an empty text."""
    content = _read(model)

    def texts(arrays: pa.Array) -> pa.Array:
        pieces, ids = _pieces(content), arrays.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array([pieces.decoded(a.tolist()) for a in np.split(ids, ends)[:-1]], pa.string())

    return F.arrow_udf(texts, "string")(ids)


def round_trip_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every stored document and decode it again: the number of ids, and digests of ids and text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    # Tied to the task's partition id, the ids are not worked out a second time for decoding.
    ids = F.when(F.spark_partition_id() >= 0, encode("text", model))
    coded = docs.select("doc_id", ids.alias("ids"))
    both = coded.select("doc_id", "ids", decode("ids", model).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
