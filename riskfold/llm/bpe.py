"""BPE encoding by tree concatenation, and decoding.

A text longer than a leaf is cut into leaves that are encoded in parallel on
different tasks. Neighbouring encodings are then concatenated pairwise up a
tree: only a window around each join is encoded again, and it grows until it
agrees with both sides, so the result equals encoding the whole text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfold.llm.vocabulary import Bpe, bpe, read_ranks

# Characters that one task encodes at once; a longer text is cut.
LEAF_CHARS = 32768
# Bytes before a cut within which a side may still depend on what follows the
# cut: longer than the end-of-text mark and any contraction.
MARGIN = 16
FIRST_WINDOW = 32


def _starts_character(codec: Bpe, token: int) -> bool:
    return codec.token_bytes[token][0] & 0xC0 != 0x80


def concatenate(left: np.ndarray, right: np.ndarray, codec: Bpe) -> np.ndarray:
    """The encoding of two neighbouring texts' concatenation, from theirs.

    A window reaching into both sides is encoded again. Where it has a token
    in common with a side, at the same place, everything beyond that token is
    the side's own encoding. Until both sides have one, the window doubles; at
    the latest it covers both sides whole."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    reach = FIRST_WINDOW
    while True:
        first, last = max(0, len(left) - reach), min(len(right), reach)
        while first and not _starts_character(codec, left[first]):
            first -= 1
        while last < len(right) and not _starts_character(codec, right[last]):
            last += 1
        window = codec.encode(codec.decode(np.concatenate([left[first:], right[:last]])))
        ends = np.cumsum(codec.token_length[window])
        join = int(codec.token_length[left[first:]].sum())
        left_ends = np.cumsum(codec.token_length[left[first:]])
        right_ends = join + np.cumsum(codec.token_length[right[:last]])

        head, window_from = first, 0  # left[:head] stays
        if first:
            head, window_from = _last_common(left[first:], left_ends, window, ends, 0, join - MARGIN)
            head += first
        tail, window_to = last, len(window)  # right[tail:] stays
        if last < len(right):
            tail, window_to = _last_common(
                right[:last], right_ends, window, ends, join + MARGIN, int(ends[-1]) - MARGIN
            )
        if window_from is not None and window_to is not None:
            return np.concatenate([left[:head], window[window_from:window_to], right[tail:]])
        reach *= 2


def _last_common(side, side_ends, window, ends, low: int, high: int):
    """Indexes just after the last two tokens in a row that both encodings
    have between two places; (0, None) if there are none."""
    _, i, j = np.intersect1d(side_ends, ends, assume_unique=True, return_indices=True)
    same = (side[i] == window[j]) & (_start(side_ends, i) == _start(ends, j))
    inside = (_start(side_ends, i) >= low) & (side_ends[i] <= high)
    both = same & inside
    both[1:] &= both[:-1] & (np.diff(i) == 1) & (np.diff(j) == 1)
    both[:1] = False
    found = np.flatnonzero(both)
    return (int(i[found[-1]]) + 1, int(j[found[-1]]) + 1) if len(found) else (0, None)


def _start(ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the tokens ``at`` begin, given where all tokens end."""
    return np.where(at > 0, ends[at - 1], 0)


def concatenate_all(parts: list[np.ndarray], codec: Bpe) -> np.ndarray:
    """Join neighbours pairwise, level by level, up to one encoding."""
    while len(parts) > 1:
        joined = [concatenate(a, b, codec) for a, b in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(parts) - len(parts) % 2 :]
    return parts[0]


def encode_whole(text: str, codec: Bpe, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """The ids of a text of any length, by leaves. Beyond some length the split
    pattern fails on a long run of white space."""
    return concatenate_all([codec.encode(text[i : i + leaf_chars]) for i in range(0, max(1, len(text)), leaf_chars)], codec)


def encode_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Token ids of every ``text``: ``doc_id, n_tokens, ids``, where ``ids``
    holds unsigned 32-bit little-endian integers.

    A NULL text counts as empty and has no ids. Rows are independent, so
    repeated rows and NULL or repeated ids each give their own row; other
    columns are ignored."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe(ranks.value)
        for b in batches:
            ids = [codec.encode(t.as_py()).tobytes() for t in b["text"]]
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in b.schema.names if c != "text"), pa.array(ids, pa.binary())],
                names=[*(c for c in b.schema.names if c != "text"), "ids"],
            )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc_id, row, text in zip(b["doc_id"], b["row"], b["text"]):
                text = text.as_py()
                leaves = [text[i : i + leaf_chars] for i in range(0, len(text), leaf_chars)]
                n = len(leaves)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([doc_id.as_py()] * n, b["doc_id"].type),
                        pa.array([row.as_py()] * n, pa.int64()),
                        pa.array(range(n), pa.int32()),
                        pa.array(leaves, pa.string()),
                    ],
                    names=["doc_id", "row", "leaf", "text"],
                )

    def join_leaves(table: pa.Table) -> pa.Table:
        table = table.sort_by("leaf")
        parts = [np.frombuffer(x.as_py(), "<u4") for x in table["ids"]]
        ids = concatenate_all(parts, bpe(ranks.value)).tobytes()
        return pa.table({"doc_id": table["doc_id"][:1], "ids": pa.array([ids], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.where(F.length("text") <= leaf_chars).mapInArrow(encode_rows, f"doc_id {kind}, ids binary")
    leaves = (
        rows.where(F.length("text") > leaf_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(cut, f"doc_id {kind}, row long, leaf int, text string")
        .repartition("row", "leaf")
        .mapInArrow(encode_rows, f"doc_id {kind}, row long, leaf int, ids binary")
    )
    joined = leaves.groupBy("row").applyInArrow(join_leaves, f"doc_id {kind}, ids binary")
    return whole.unionByName(joined).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe(ranks.value)
        for b in batches:
            texts = [codec.decode(np.frombuffer(x.as_py(), "<u4")) for x in b["ids"]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=[*b.schema.names, "text"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode_rows, f"{schema}, text string")
