"""Find secrets in texts: fixed patterns, and a character network for what they miss.

The patterns report assignments to words like "password", access keys and long
hexadecimal strings. Every other run of eight or more credential characters is a
candidate, unless its form is known to be harmless: words of prose, and words,
dates, numbers and parts of paths that nothing assigns. A small convolutional
network reads each candidate with the characters around it, long ones in
overlapping windows up to what follows them; the likeliest window counts. It is
trained on all that the patterns find and on all harmless forms: tasks train on
a part each, and their weights are averaged before they go on. Other candidates may be secrets of a form without a pattern, so they teach
nothing. The output is calibrated on findings kept aside, and the threshold
still finds the wanted share of those.

Defined results: a null text counts as empty and has no spans; repeated rows
are read each; without both kinds of findings to learn from, only the patterns
report; other columns are not read. Positions count code points, ends excluded.
"""

from __future__ import annotations

import copy
import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import map_slices, utf8
from exposcope.session import new_work_dir

# The order in which kinds are listed at equal starts. "model" is what the network adds.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE, MIN_ACCESS = 8, 16

# Runs of credential characters, but for words of prose, and words that follow a sign of assignment.
RUN = "[A-Za-z0-9+_-]"
CANDIDATE = re.compile(
    rf"""(?<!{RUN})(?!(?:[A-Z]{{0,2}}[a-z]++|[A-Z]++)(?!{RUN})){RUN}{{8,}}|(?<=[=:"'])\x20?["']?([A-Za-z]{{8,}})(?!{RUN})"""
)
# Words with or without a number, and numbers, alone or joined as in dates, order numbers and names of files.
HARMLESS = re.compile(r"[_+-]*(?:(?:[A-Z]{0,2}[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+|[0-9]{2}T[0-9]+Z?)(?:[_+-]+|$))+")
ASSIGNED = re.compile(r"""[:="'][\x20"']*$""")

# The network reads this many characters before a window's start, and in all.
BEFORE, WIDTH = 16, 56
# Windows of a long candidate start so far apart; the last one takes in this much of what follows.
STEP, AFTER = 24, 8
# Windows read at once, about 5 KB each.
READ_WINDOWS = 2048
KERNEL, FILTERS = 5, 24
CLASSES = 64
# Findings that one task trains on, passes over them before weights are averaged, and how often they are.
PART_FINDINGS = 8192
EPOCHS, ROUNDS = 3, 4
MIN_RECALL = 0.98

Span = tuple[int, int, int]  # start, kind, end


def pattern_spans(text: str) -> list[Span]:
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= MIN_VALUE]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every run that may be a secret."""
    return [m.span(1) if m[1] else m.span() for m in CANDIDATE.finditer(text)]


def is_harmless(text: str, start: int, end: int) -> bool:
    """Whether a candidate has a harmless form and isn't the value of anything."""
    return ASSIGNED.search(text[max(0, start - 3) : start]) is None and HARMLESS.fullmatch(text, start, end) is not None


def classes_of(text: str) -> np.ndarray:
    """Character classes with room around: ASCII letters by case, digits and marks on their own, the rest together."""
    padded = " " * BEFORE + text + " " * WIDTH
    return _CLASS[np.frombuffer(padded.encode("latin-1", "replace"), np.uint8)]


def window_starts(start: int, end: int) -> list[int]:
    last = max(start, end + AFTER - (WIDTH - BEFORE))
    return [*range(start, last, STEP), last]


def _classes() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for byte in range(33, 127):
        c = chr(byte)
        table[byte] = 1 if "g" <= c <= "z" else 2 if "G" <= c <= "Z" else 3 + "0123456789abcdefABCDEF".find(c)
        if not c.isalnum():
            table[byte] = 26 + (byte % 37)
    table[128:] = 63
    return table


_CLASS = _classes()


class CharacterNetwork:
    """Convolution over character classes, the strongest response of each filter, and a logistic output."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.kernel = rng.normal(0, 0.1, (KERNEL, CLASSES, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = rng.normal(0, 0.1, FILTERS)
        self.offset, self.slope, self.shift, self.threshold = 0.0, 1.0, 0.0, 2.0
        self.findings = 0  # how many it has learned from

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response and its position."""
        length = x.shape[1] - KERNEL + 1
        responses = self.bias + sum(self.kernel[k][x[:, k : k + length]] for k in range(KERNEL))
        return np.maximum(responses.max(axis=1), 0), responses.argmax(axis=1)

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.pooled(x)[0] @ self.out + self.offset

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.raw(x) + self.shift, -30, 30)))

    def likeliest(self, texts: list[str], found: list[list[tuple[int, int]]]) -> np.ndarray:
        """The highest probability of any window of each candidate; ``found`` lists them by text."""
        best = np.zeros(sum(map(len, found)))
        waiting, owners, first = [], [], 0

        def read() -> None:
            np.maximum.at(best, np.concatenate(owners), self.probability(np.concatenate(waiting)))
            waiting.clear()
            owners.clear()

        for text, spans in zip(texts, found, strict=True):
            if spans:
                classes = classes_of(text)
                starts = [window_starts(*span) for span in spans]
                owner = first + np.repeat(np.arange(len(spans)), [len(s) for s in starts])
                at = np.fromiter((s for part in starts for s in part), np.int64)
                for i in range(0, len(at), READ_WINDOWS):
                    waiting.append(classes[at[i : i + READ_WINDOWS, None] + np.arange(WIDTH)])
                    owners.append(owner[i : i + READ_WINDOWS])
                    if sum(map(len, waiting)) >= READ_WINDOWS:
                        read()
                first += len(spans)
        if waiting:
            read()
        return best

    def train(self, x: np.ndarray, y: np.ndarray, rate: float = 0.1, seed: int = 6) -> None:
        rng = np.random.default_rng(seed)
        for _ in range(EPOCHS):
            for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 32)):
                strongest, at = self.pooled(x[rows])
                error = (1 / (1 + np.exp(-np.clip(strongest @ self.out + self.offset, -30, 30))) - y[rows]) / len(rows)
                back = error[:, None] * self.out * (strongest > 0)
                self.out -= rate * (strongest.T @ error)
                self.offset -= rate * error.sum()
                self.bias -= rate * back.sum(axis=0)
                for k in range(KERNEL):
                    seen = np.take_along_axis(x[rows], at + k, axis=1)
                    np.subtract.at(self.kernel[k], (seen, np.arange(FILTERS)), rate * back)

    def weights(self) -> np.ndarray:
        return np.concatenate([self.kernel.ravel(), self.bias, self.out, [self.offset]])

    def set_weights(self, weights: np.ndarray) -> None:
        kernel, bias, self.out, offset = np.split(weights, np.cumsum([self.kernel.size, FILTERS, FILTERS]))
        self.kernel, self.bias = kernel.reshape(self.kernel.shape).astype(np.float32), bias.astype(np.float32)
        self.offset = float(offset[0])


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``label, window`` for pattern findings (1) and for harmless candidates apart from them (0), over all rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, seen = [], []
            for value in batch.column("data"):
                text = value.as_py().decode("utf-8", "replace")
                spans = pattern_spans(text)
                found = []
                for start, end in candidates(text):
                    inside = [e for s, _, e in spans if s < end and start < e]
                    # A pattern's value is at its end; what names the value isn't one.
                    if inside and inside[0] - end <= 1 or not inside and is_harmless(text, start, end):
                        found.append(start)
                        labels.append(int(bool(inside)))
                if found:
                    seen += classes_of(text)[np.array(found)[:, None] + np.arange(WIDTH)].tolist()
            yield pa.RecordBatch.from_pydict(
                {"label": pa.array(labels, pa.int32()), "window": pa.array([bytes(w) for w in seen], pa.binary())}
            )

    return docs.select(utf8().alias("data")).mapInArrow(run, "label int, window binary")


def stacked(windows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(windows.to_pylist()), np.uint8).reshape(-1, WIDTH).astype(np.int64)


def train_round(network: CharacterNetwork, dealt: DataFrame, seed: int) -> None:
    """Train on every ``part`` from the same weights, and give the network their mean."""
    shared = dealt.sparkSession.sparkContext.broadcast(network)

    def run(part: pa.Table) -> pa.Table:
        model, rows = copy.deepcopy(shared.value), part.sort_by([("draw", "ascending"), ("label", "ascending")])
        model.train(stacked(rows["window"]), rows["label"].to_numpy().astype(float), seed=seed)
        weights = model.weights()
        n = np.full(len(weights), len(rows))
        return pa.table({"at": np.arange(len(weights)), "weighted": weights * n, "n": n})

    trained = dealt.groupBy("part").applyInArrow(run, "at long, weighted double, n long")
    # One row per weight.
    means = trained.groupBy("at").agg((F.sum("weighted") / F.sum("n")).alias("mean"), F.sum("n").alias("n")).toPandas()
    network.set_weights(means.sort_values("at")["mean"].to_numpy())
    network.findings = int(means["n"].iloc[0])


def train(network: CharacterNetwork, findings: DataFrame) -> None:
    """Train on all ``findings`` (``label, window, draw``), dealt over tasks by hash."""
    parts = -(-findings.count() // PART_FINDINGS)
    dealt = findings.withColumn("part", F.pmod(F.hash("draw"), F.lit(parts)))
    for turn in range(ROUNDS):
        train_round(network, dealt, seed=6 + turn)


def calibrate(network: CharacterNetwork, findings: DataFrame, path: str) -> None:
    """Fit slope and shift of the output by Newton steps, then the threshold that keeps MIN_RECALL of the findings."""
    spark = findings.sparkSession
    shared = spark.sparkContext.broadcast(network)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = shared.value.raw(stacked(batch.column("window"))).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(raw)], names=["label", "raw"])

    findings.select("label", "window").mapInArrow(run, "label int, raw double").write.parquet(path)
    scored, w = spark.read.parquet(path), np.array([1.0, 0.0])

    def probability() -> Column:
        z = F.col("raw") * float(w[0]) + float(w[1])
        return 1 / (1 + F.exp(-F.greatest(F.least(z, F.lit(30.0)), F.lit(-30.0))))

    for _ in range(20):
        p, raw = probability(), F.col("raw")
        error, curve = p - F.col("label"), p * (1 - p)
        sums = scored.agg(*map(F.sum, (error * raw, error, curve * raw * raw, curve * raw, curve))).first()
        slopes = np.array(sums[:2]) + 1e-2 * (w - [1.0, 0.0])
        step = np.linalg.solve(np.array([sums[2:4], sums[3:5]]) + 1e-2 * np.eye(2), slopes)
        w = w - step
        if np.abs(step).max() < 1e-9:
            break
    network.slope, network.shift = float(w[0]), float(w[1])
    likely = scored.withColumn("p", probability())
    lowest = likely.filter("label = 1").agg(F.percentile_approx("p", 1 - MIN_RECALL, 100_000)).first()[0]
    below = likely.filter((F.col("label") == 0) & (F.col("p") < lowest)).agg(F.max("p")).first()[0]
    # Halfway to the likeliest harmless candidate, so that findings unlike the known ones have room.
    network.threshold = (lowest + (below or 0.0)) / 2


def learn_network(docs: DataFrame) -> CharacterNetwork:
    """Train on all distinct findings of either label but a fifth, which calibrates."""
    folder = new_work_dir(docs.sparkSession, "secret-findings")
    labelled_findings(docs).distinct().withColumn("draw", F.xxhash64("window")).write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.parquet(f"{folder}/found")
    aside = F.pmod("draw", F.lit(5)) == 0
    network = CharacterNetwork()
    if found.select("label", aside).distinct().count() == 4:
        train(network, found.filter(~aside))
        calibrate(network, found.filter(aside), f"{folder}/scored")
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """Per row: ``doc_id``, the count of each pattern, ``base_sha256`` of their spans, and all ``spans``.

    Spans read ``kind:start:end``, joined by commas, in order of start.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def listed(spans: list[Span]) -> str:
        return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        model, texts = shared.value, [x.decode("utf-8", "replace") for x in part.column("data").to_pylist()]
        base = [pattern_spans(t) for t in texts]
        free = [
            [(s, e) for s, e in candidates(text) if not (is_harmless(text, s, e) or any(a < e and s < b for a, _, b in spans))]
            for text, spans in zip(texts, base, strict=True)
        ]
        likely = iter(model.likeliest(texts, free) >= model.threshold)
        more = [[(s, 3, e) for s, e in found if next(likely)] for found in free]
        counts = {f"n_{KINDS[k]}": pa.array([sum(x[1] == k for x in b) for b in base], pa.int64()) for k in range(3)}
        return counts | {
            "base_sha256": pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b in base], pa.string()),
            "spans": pa.array([listed(sorted(b + m)) for b, m in zip(base, more, strict=True)], pa.string()),
        }

    added = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_slices(docs.select("doc_id", utf8().alias("data")), compute, ["doc_id"], added)
