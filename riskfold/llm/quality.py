"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from its own features and its neighbours'.
The chain carries evidence along the document, and a document's quality is the
mean probability of its lines being good, weighted by their length."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds of the sample that the field is fitted on: labelled documents, taken
# in order of a hash of their id, and the lines that they have together.
FIT_DOCUMENTS = 6000
FIT_LINES = 200_000
FIT_STEPS = 250
PENALTY = 1e-4
# Lines whose features are held at once when a document is scored.
FEATURE_LINES = 1 << 15
# Lines, padding included, that go through the chain at once.
CHAIN_LINES = 1 << 20

_LOWER = b"abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()
_DIGITS = b"0123456789"
_SPACES = b" \t\r\x0b\x0c"
_PROSE_MARKS = b".,;:'\"-()?"
_OTHER_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _PROSE_MARKS)
FEATURES = 14


def line_features(line: bytes) -> tuple:
    """Shape of one line: shares of character classes, word lengths, and how
    much its words repeat."""
    n = len(line)
    words = line.split()
    if not words:
        return (1.0, *(0.0,) * (FEATURES - 1))
    m = len(words)
    left = line.translate(None, _LOWER)
    upper = len(left) - len(left := left.translate(None, _UPPER))
    digits = len(left) - len(left := left.translate(None, _DIGITS))
    left = left.translate(None, _SPACES)
    prose = len(left) - len(left := left.translate(None, _PROSE_MARKS))
    marks = len(left) - len(left := left.translate(None, _OTHER_MARKS))
    repeats = sum(map(eq, words, words[1:]))
    alone = sum(len(w) == 1 for w in words)
    return (
        0.0,
        upper / n,
        digits / n,
        prose / n,
        marks / n,
        min(1.0, marks / m),
        len(left) / n,
        repeats / m,
        len(set(words)) / m,
        (n - m + 1) / m / 10,
        alone / m,
        min(m, 50) / 50,
        float(words[-1][-1:] in (b".", b"!", b"?")),
        float(words[0][:1].islower()),
    )


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of all lines, own and neighbours', and the lines' weights."""
    lines = text.encode().split(b"\n")
    own = np.array([line_features(x) for x in lines])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    return np.hstack([own, before, after]), np.array([len(x) + 1.0 for x in lines])


@dataclass(frozen=True)
class LineField:
    """Weights of the evidence for a good line, and the log potentials of
    going from one label to the next (bad 0, good 1)."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def evidence(self, lines: list[bytes]) -> np.ndarray:
        """The evidence for every line of a document. The parts that a line's own
        features add to it and to its neighbours are worked out slice by slice."""
        weights = self.weights / self.scale
        own, before, after = parts = np.zeros((3, len(lines)))
        for at in range(0, len(lines), FEATURE_LINES):
            features = np.array([line_features(x) for x in lines[at : at + FEATURE_LINES]])
            parts[:, at : at + FEATURE_LINES] = weights.reshape(3, FEATURES) @ features.T
        own[1:] += before[:-1]
        own[:-1] += after[1:]
        return np.clip(own + self.bias - self.center @ weights, -30, 30)


def neutral_field() -> LineField:
    """Every document scores 0.5."""
    width = 3 * FEATURES
    return LineField(np.zeros(width), np.ones(width), np.zeros(width), 0.0, np.zeros((2, 2)))


def marginals(evidence: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once, whose lines follow one
    another in ``evidence``, ``sizes`` lines each: every line's probability of
    being good, and the expected number of moves between labels."""
    order = np.argsort(-sizes, kind="stable")
    steps = int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(steps), side="left")  # documents longer than t
    # Tables are laid out by step, label and document, the longest first, so
    # that each step works on one contiguous block.
    step = np.arange(len(evidence)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    column = np.repeat(np.argsort(order), sizes)
    odds = np.exp(evidence)
    emit = np.zeros((steps, 2, len(sizes)))
    emit[step, 0, column] = 1 / (1 + odds)
    emit[step, 1, column] = odds / (1 + odds)
    m = np.exp(moves)
    forward, backward = np.ones_like(emit), np.ones_like(emit)
    for t, a in enumerate(active):
        f = emit[t, :, :a] * (m.T @ forward[t - 1, :, :a] if t else 1.0)
        forward[t, :, :a] = f / (f[0] + f[1])
    expected = np.zeros((2, 2))
    for t in range(steps - 2, -1, -1):
        a = active[t + 1]
        ahead = emit[t + 1, :, :a] * backward[t + 1, :, :a]
        b = m @ ahead
        here = forward[t, :, :a]
        expected += m * (here / (here[0] * b[0] + here[1] * b[1]) @ ahead.T)
        backward[t, :, :a] = b / (b[0] + b[1])
    bad, good = (forward[step, label, column] * backward[step, label, column] for label in (0, 1))
    return good / (bad + good), expected


def fit_field(documents: list[tuple[np.ndarray, int]]) -> LineField:
    """Fit on (line features, document label) pairs, by gradient ascent on
    the likelihood of every line having its document's label."""
    x = np.vstack([f for f, _ in documents])
    center, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-6] = 1.0
    x = (x - center) / scale
    sizes = np.array([len(f) for f, _ in documents])
    y = np.concatenate([np.full(len(f), label, float) for f, label in documents])
    seen = np.zeros((2, 2))
    for f, label in documents:
        seen[label, label] += len(f) - 1
    theta = np.zeros(x.shape[1] + 5)  # weights, bias, moves
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, FIT_STEPS + 1):
        evidence = np.clip(x @ theta[:-5] + theta[-5], -30, 30)
        good, expected = marginals(evidence, sizes, theta[-4:].reshape(2, 2))
        error = y - good
        slope = np.concatenate([x.T @ error, [error.sum()], (seen - expected).ravel()]) / len(y) - PENALTY * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(center, scale, theta[:-5], float(theta[-5]), theta[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and ``quality``,
    1 for good. Rows without an id, label or matching document are skipped.
    Documents that would take the sample beyond FIT_LINES are passed over.
    Without any labelled document the field is neutral; otherwise both labels must
    occur."""
    sample = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select(F.col("doc_id").alias("label_id"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("label_id"), "label_id", "quality")
        .limit(FIT_DOCUMENTS)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    # The sample is bounded by FIT_DOCUMENTS rows of two numbers.
    labelled = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"))
    sizes = labelled.groupBy(F.xxhash64("doc_id").alias("place"), "doc_id").agg(F.sum(n_lines).alias("lines")).collect()
    fitting, room = [], FIT_LINES
    for r in sorted(sizes):
        if r.lines <= room:
            fitting.append((r.doc_id,))
            room -= r.lines
    if not sizes:
        return neutral_field()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [document_features(t.as_py())[0].astype("<f4").tobytes() for t in b["text"]]
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["quality"], pa.array(rows, pa.binary())], names=["doc_id", "quality", "lines"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.sparkSession.createDataFrame(fitting, f"fitting {kind}")
    chosen = labelled.join(F.broadcast(chosen), F.col("doc_id") == F.col("fitting"), "left_semi").select("doc_id", "quality", "text")
    rows = chosen.mapInArrow(features, f"doc_id {kind}, quality int, lines binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.lines)))
    if len({r.quality for r in rows}) < 2:
        raise ValueError("the labelled documents need both good and bad ones")
    return fit_field([(np.frombuffer(r.lines, "<f4").reshape(-1, 3 * FEATURES).astype(float), r.quality) for r in rows])


def _scores(texts: Iterator[str], field: LineField) -> Iterator[float]:
    """Quality of each text. Documents share the steps along the chain as long
    as their table, padded to the longest, stays within CHAIN_LINES."""
    evidence, weights, longest = [], [], 0

    def finish() -> Iterator[float]:
        sizes = np.array([len(w) for w in weights])
        good, _ = marginals(np.concatenate(evidence), sizes, field.moves)
        return (float(np.average(g, weights=w)) for g, w in zip(np.split(good, np.cumsum(sizes)[:-1]), weights))

    for text in texts:
        lines = text.encode().split(b"\n")
        weight = np.fromiter(map(len, lines), float, len(lines)) + 1
        if evidence and (len(evidence) + 1) * max(longest, len(weight)) > CHAIN_LINES:
            yield from finish()
            evidence, weights, longest = [], [], 0
        evidence.append(field.evidence(lines))
        weights.append(weight)
        longest = max(longest, len(weight))
    if evidence:
        yield from finish()


def score_documents(docs: DataFrame, field: LineField, name: str = "quality_score") -> DataFrame:
    """All columns of ``docs`` and the score ``name``, from 0 to 1, from the
    whole ``text``. A NULL text scores as an empty one. A column of that name
    is replaced."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = list(_scores((t.as_py() or "" for t in b.column(text)), field))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(scores, pa.float64())], names=[*b.schema.names, "score"])

    docs = docs.drop(name)
    names, text = docs.columns, docs.columns.index("text")
    # Names may hold dots, which Spark would take for fields.
    numbered = docs.toDF(*(f"c{i}" for i in range(len(names))))
    return numbered.mapInArrow(score, T.StructType([*numbered.schema, T.StructField("score", T.DoubleType())])).toDF(*names, name)
