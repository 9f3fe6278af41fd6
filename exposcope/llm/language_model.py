"""Score texts with a causal self-attention language model over subword ids.

The model predicts a text's words, A-Z lower-cased, and its end. A word is the
ids of its subwords. Self-attention over the subwords before a position yields
the shares of a few components there, and each component is a distribution
over all ids; the probability of an id is the mixture. A few drawn texts give
the weights their start. Then every training text takes part in fitting them:
each task follows the gradients of its own texts, and the tasks' changes are
averaged. The same pass sums up, for every id, which components account for it:
these sums are the components that score.

A word's probability is the product over its subwords, given that a word starts
there, times the chance that the next subword starts a new word. It is mixed
with the word's plain frequency. So the probabilities of all texts sum to at
most one.

Texts are turned into ids once and stored as such. They are read in windows of WINDOW ids. Windows overlap by half, and every id
is scored once, with at least half a window of context where the text has it.

Besides the model's score, each text gets a unigram score with add-one
smoothing from the counts of all training words. The counts of the most
frequent words go to every task; all other words meet theirs in a join.

Defined results: a null or empty text is just its end; repeated rows are scored
each; without training rows all ids are equally likely; other columns are not
read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.llm.byte_bpe import ByteBpe
from exposcope.llm.texts import draw_rows, slices, utf8
from exposcope.session import new_work_dir

WINDOW = 32
HALF = WINDOW // 2
WIDTH = 16
COMPONENTS = 24
# The weights start from this many texts, drawn by hash, and from this many ids of each at most.
FIT_TEXTS = 1500
FIT_IDS = 1500
STEPS = 2000
BATCH = 64
LEARNING_RATE = 0.03
# Windows in a step of the pass over all texts, and the size of its first step.
FIT_WINDOWS = 128
FIT_RATE = 0.01
# Weight of the subword counts of all texts in a component, in ids.
SMOOTHING = 200.0
# Share of a word's probability that comes from the subwords.
SUBWORD_SHARE = 0.7
# Words whose counts every task gets: 16 bytes each.
FREQUENT_WORDS = 500_000
# Words a task collects before it counts them, and distinct ones whose ids it remembers.
COUNTED_WORDS = 4_000_000
REMEMBERED_WORDS = 500_000
# Windows read at once: their numbers fit a core's cache.
READ_WINDOWS = 512
# Bounds exponents, so that none overflows.
LARGEST = 60

# Weights that belong to no id.
SHARED_WEIGHTS = ["query", "key", "value", "near", "here", "context", "bias"]

END = b"\n"  # no word holds white space
WORD, PIECE = 0, 1


# Factors of the ids in a word's hash, by place; they repeat after so many ids.
HASH_FACTORS = np.random.default_rng(3).integers(0, 1 << 64, 4096, np.uint64)


def words_of(data: bytes) -> list[bytes]:
    return [*data.lower().split(), END]


class Subwords:
    """Words to subword ids, remembered once found; the end of a text is an id of its own."""

    def __init__(self, rank_file: bytes):
        self.bpe = ByteBpe(rank_file)
        self.end = max(self.bpe.rank_of_piece) + 1
        self.size = self.end + 1
        self.type = np.min_scalar_type(self.end)
        # Which ids start a word: their bytes begin with its space.
        self.first = np.zeros(self.size, bool)
        self.first[[rank for token, rank in self.bpe.ranks.items() if token[:1] == b" "] + [self.end]] = True
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {END: 0}
        self.lengths, self.ids = np.array([1]), np.array([self.end], self.type)
        self.starts = np.array([0])

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of ``words``, which are distinct."""
        new = [w for w in words if w not in self.number]
        if new:
            found = self.bpe.encode_bytes([b" " + w for w in new])
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.lengths = np.append(self.lengths, np.fromiter(map(len, found), np.int64, len(found)))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), self.type))
            self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The ids of each text, given as its words."""
        if len(self.number) > REMEMBERED_WORDS:
            self.clear()
        words = pa.array(list(chain.from_iterable(texts)), pa.large_binary()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        at = np.fromiter(map(self.number.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        lengths = self.lengths[at]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends + lengths, lengths)]
        return np.split(ids, ends[np.cumsum([len(t) for t in texts])[:-1] - 1])


def word_hashes(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's ids, signed as Spark's longs are."""
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    return np.add.reduceat((ids.astype(np.uint64) + np.uint64(1)) * HASH_FACTORS[place % 4096], starts).view(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of the ``rows`` to the row of ``total`` that ``at`` names; names may repeat."""
    order = np.argsort(at, kind="stable")
    names, first = np.unique(at[order], return_index=True)
    total[names] += np.add.reduceat(rows[order], first, axis=0)


def sum_rows(at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names in ``at``, in order, and the sum of each one's ``rows``, which have an even number of columns."""
    order = np.argsort(at, kind="stable")
    in_order = at[order]
    first = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1]))
    # As complex numbers, two columns are summed at once.
    pairs = rows.take(order, axis=0).view(np.result_type(rows, np.complex64))
    return in_order[first], np.add.reduceat(pairs, first, axis=0).view(rows.dtype)


def exp_in_place(x: np.ndarray) -> np.ndarray:
    if x.max() > LARGEST or x.min() < -LARGEST:
        np.clip(x, -LARGEST, LARGEST, out=x)
    return np.exp(x, out=x)


def divide_by_sums(x: np.ndarray) -> None:
    """Divide each row by its sum."""
    x /= np.repeat(x @ np.ones(x.shape[1], x.dtype), x.shape[1]).reshape(x.shape)


def turned(x: np.ndarray) -> np.ndarray:
    """Each window's matrix transposed, and laid out as such: products with it are faster."""
    return np.ascontiguousarray(x.transpose(0, 2, 1))


class AttentionModel:
    """One head of causal self-attention whose output sets the shares of the components."""

    def __init__(self, size: int, seed: int = 11):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.size, self.start = size, size - 1  # a text follows the end of another
        self.p = {
            "embed": draw(size, WIDTH), "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH),
            "value": draw(WIDTH, WIDTH), "near": np.zeros(WINDOW, np.float32),
            "here": draw(WIDTH, COMPONENTS), "context": draw(WIDTH, COMPONENTS), "bias": np.zeros(COMPONENTS, np.float32),
        }
        self.components = rng.dirichlet(np.full(COMPONENTS, 0.5), size).astype(np.float32)
        self.components /= self.components.sum(axis=0)
        gap = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        self.mask, self.gap = gap < 0, np.maximum(gap, 0)

    def shares(self, x: np.ndarray, first: int = 0) -> tuple[np.ndarray, tuple]:
        """Component shares for what follows each position from ``first`` on, and what training needs."""
        p = self.p
        e = p["embed"][x]
        q, k, v = e[:, first:] @ p["query"], e @ p["key"], e @ p["value"]
        scores = q @ k.transpose(0, 2, 1) / np.float32(WIDTH**0.5)
        scores += np.where(self.mask, np.float32(-1e9), p["near"][self.gap])[first:]
        a = softmax(scores)
        context = a @ v
        return softmax(e[:, first:] @ p["here"] + context @ p["context"] + p["bias"]), (e, q, k, v, a, context)

    def gradients(self, x: np.ndarray, error: np.ndarray, kept: tuple) -> dict[str, np.ndarray]:
        """Gradients from the error of the shares' logits."""
        p, (e, q, k, v, a, context) = self.p, kept

        def flat(m: np.ndarray) -> np.ndarray:
            return m.reshape(-1, m.shape[-1])

        d_context = error @ p["context"].T
        d_scores = d_context @ v.transpose(0, 2, 1)
        d_scores -= np.einsum("bij,bij->bi", d_scores, a)[..., None]
        d_scores *= a
        near = np.bincount(self.gap.ravel(), np.where(self.mask, 0, d_scores.sum(axis=0)).ravel(), WINDOW)
        d_scores /= np.float32(WIDTH**0.5)
        d_q, d_k, d_v = d_scores @ k, d_scores.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_context
        d_e = error @ p["here"].T + d_q @ p["query"].T + d_k @ p["key"].T + d_v @ p["value"].T
        embed = np.zeros_like(p["embed"])
        add_rows(embed, x.ravel(), flat(d_e))
        return {
            "embed": embed, "query": flat(e).T @ flat(d_q), "key": flat(e).T @ flat(d_k), "value": flat(e).T @ flat(d_v),
            "near": near, "here": flat(e).T @ flat(error), "context": flat(context).T @ flat(error),
            "bias": flat(error).sum(axis=0),
        }

    def train(self, ids: np.ndarray, seed: int = 12) -> None:
        """Fit to a row of ids; a component's counts fade as new responsibilities come in."""
        if len(ids) <= WINDOW:
            return
        rng = np.random.default_rng(seed)
        first, second = ({n: np.zeros_like(w) for n, w in self.p.items()} for _ in range(2))
        counts = self.components * np.float32(1000)
        for step in range(1, STEPS + 1):
            at = rng.integers(0, len(ids) - WINDOW, BATCH)[:, None] + np.arange(WINDOW)
            x, y = ids[at], ids[at + 1]
            shares, kept = self.shares(x)
            responsible = shares * (self.components[y] + 1e-9)
            responsible /= responsible.sum(axis=-1, keepdims=True)
            rate = LEARNING_RATE * (1 - 0.9 * step / STEPS)
            for name, g in self.gradients(x, (shares - responsible) / np.float32(x.size), kept).items():
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                self.p[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
            fade = max(0.002, 1 / (step + 10))
            counts *= np.float32(1 - fade)
            add_rows(counts, y.ravel(), np.float32(fade * 300) * responsible.reshape(-1, COMPONENTS))
            if step % 5 == 0:
                self.components = (counts + 1e-4) / (counts + 1e-4).sum(axis=0)
        self.counts = counts
        # Ids that the sample lacks know nothing yet: as context they are neutral, and no component prefers them.
        seen = np.bincount(ids, minlength=self.size)
        self.p["embed"][seen == 0] = seen @ self.p["embed"] / len(ids)
        self.counts[seen == 0] = 0

    def smooth(self, pieces: np.ndarray) -> None:
        """Mix the subword frequencies of all texts into every component."""
        common = (pieces + 0.1) / (pieces + 0.1).sum()
        counts = getattr(self, "counts", np.zeros((self.size, COMPONENTS)))
        counts = counts + SMOOTHING * common[:, None]
        self.components = (counts / counts.sum(axis=0)).astype(np.float32)

    def prepare(self, first: np.ndarray) -> None:
        """Lay the weights out for reading; ``first`` tells which ids start a word."""
        # A last column of ones carries the bias and sums up the attention.
        self.table = np.hstack([self.p["embed"], np.ones((self.size, 1), np.float32)])
        self.sums = np.vstack([np.ones(COMPONENTS, np.float32), self.components[first].sum(axis=0)]).T.copy()
        self.lay_out()

    def lay_out(self) -> None:
        """Lay out the weights that all ids share."""
        p = self.p

        def with_row(name: str, last: np.ndarray | float = 0, columns: int = 0) -> np.ndarray:
            rows, width = p[name].shape
            out = np.zeros((rows + 1, width + columns), np.float32)
            out[:rows, :width], out[rows, :width] = p[name], last
            return out

        self.query, self.key, self.context = with_row("query"), with_row("key"), with_row("context")
        self.query *= np.float32(WIDTH**-0.5)
        self.value = with_row("value", columns=1)
        self.value[WIDTH, WIDTH] = 1
        self.here = with_row("here", p["bias"])
        self.weights = np.exp(p["near"])[self.gap]
        self.weights[self.mask] = 0

    def mixture(self, x: np.ndarray) -> np.ndarray:
        """For each position, the components' shares, not yet divided by their sum."""
        return self.read(x)[0]

    def read(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The shares of :meth:`mixture`, and what their gradients need."""
        e = self.table.take(x.ravel(), axis=0)
        queries, keys, values = ((e @ w).reshape(*x.shape, -1) for w in (self.query, self.key, self.value))
        shares, kept = self.attend(queries, keys, values, e @ self.here)
        return shares, (e, queries, keys, values, *kept)

    def attend(
        self, queries: np.ndarray, keys: np.ndarray, values: np.ndarray, here: np.ndarray, alone: np.ndarray | None = None
    ) -> tuple[np.ndarray, tuple]:
        """The shares at the last positions of windows, which have ``queries``, from the windows' ``keys`` and ``values``.

        In windows that are ``alone``, the first half is another text's and has no part.
        """
        a = exp_in_place(queries @ turned(keys))
        a *= self.weights[-queries.shape[1] :]
        if alone is not None:
            a[alone, :, :HALF] = 0
        # The last column sums up the attention.
        mean = (a @ values).reshape(-1, WIDTH + 1)
        inverse = np.repeat(1 / mean[:, WIDTH], WIDTH + 1).reshape(mean.shape)
        mean *= inverse
        shares = mean @ self.context
        shares += here
        return exp_in_place(shares), (a, inverse, mean)

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each id's probability given those before it in its text, and of that of any id that starts a word.

        ``lengths`` are the texts' numbers of ids.
        """
        # A window is two halves: the second is scored, the first is context. Each text begins a half of its own.
        halves = np.maximum(1, -(-lengths // HALF))
        begins, offsets = np.cumsum(halves) - halves, np.cumsum(lengths) - lengths
        place = np.arange(len(ids)) + np.repeat(begins * HALF - offsets, lengths)
        n = int(halves.sum())
        target = np.full(n * HALF, self.start)
        target[place] = ids
        # What precedes each id; a text is preceded by a start. One more half comes before all.
        x = np.concatenate([np.full(HALF + 1, self.start), target[:-1]])
        x[(begins + 1) * HALF] = self.start
        alone = np.zeros(n, bool)
        alone[begins] = True
        out = np.empty((2, n * HALF), np.float32)
        for i in range(0, n, READ_WINDOWS):
            part = slice(i * HALF, min(i + READ_WINDOWS, n) * HALF)
            e = self.table.take(x[part.start : part.stop + HALF], axis=0)
            keys, values = (sliding_window_view(e @ w, WINDOW, axis=0)[::HALF].transpose(0, 2, 1) for w in (self.key, self.value))
            queries = (e[HALF:] @ self.query).reshape(-1, HALF, WIDTH)
            shares, _ = self.attend(queries, keys, values, e[HALF:] @ self.here, alone[i : i + READ_WINDOWS])
            total, start = (shares @ self.sums).T
            out[0, part] = np.einsum("ij,ij->i", shares, self.components.take(target[part], axis=0)) / total
            out[1, part] = start / total
        return tuple(np.log10(np.maximum(out[:, place], 1e-37)))


class TextFit:
    """A task's part in fitting a model to all texts: its own weights, and the sums that it returns."""

    def __init__(self, model: AttentionModel):
        # The broadcast model is shared by the tasks of a worker and stays as it is.
        self.start, self.model = model, copy(model)
        self.model.p = {name: w.copy() for name, w in model.p.items()}
        # A change of an id's weights changes the table.
        self.model.table = model.table.copy()
        self.model.p["embed"] = self.model.table[:, :WIDTH]
        self.squares = {name: np.zeros_like(w) for name, w in model.p.items()}
        self.counts = np.zeros((model.size, COMPONENTS))
        self.n = 0

    def step(self, ids: np.ndarray) -> None:
        """Share each id after the first out to the components, and follow the gradients."""
        m, n = self.model, len(ids) - 1
        padded = np.pad(ids, (0, -n % WINDOW), constant_values=m.start)
        x = padded[:-1].reshape(-1, WINDOW)
        shares, (e, queries, keys, values, a, inverse, mean) = m.read(x)
        responsible = shares * m.components.take(padded[1:], axis=0)
        divide_by_sums(responsible)
        divide_by_sums(shares)
        error = shares - responsible
        error[n:] = 0

        # Back through the attention, whose weights ``a`` are not yet divided by their sum.
        slope = error @ m.context.T
        slope *= inverse
        slope[:, WIDTH] = -np.einsum("ij,ij->i", slope, mean)
        slope = slope.reshape(values.shape)
        d_scores = slope @ turned(values)
        d_scores *= a
        # What each position passes back through the weights of each of these names, side by side.
        names = ["query", "key", "value", "here"]
        back = np.empty((*x.shape, 3 * WIDTH + COMPONENTS), np.float32)
        np.matmul(d_scores, keys, out=back[..., :WIDTH])
        np.matmul(d_scores.transpose(0, 2, 1), queries, out=back[..., WIDTH : 2 * WIDTH])
        np.matmul(a.transpose(0, 2, 1), slope[..., :WIDTH], out=back[..., 2 * WIDTH : 3 * WIDTH])
        back[..., 3 * WIDTH :] = error.reshape(*x.shape, COMPONENTS)
        back = back.reshape(len(e), -1)
        by_weight = e.T @ back
        found = dict(zip(names, np.split(by_weight[:WIDTH], [WIDTH, 2 * WIDTH, 3 * WIDTH], axis=1), strict=True))
        found["query"] *= np.float32(WIDTH**-0.5)
        found["bias"] = by_weight[WIDTH, 3 * WIDTH :]
        found["context"] = (mean.T @ error)[:WIDTH]
        found["near"] = np.bincount(m.gap.ravel(), d_scores.sum(axis=0).ravel(), WINDOW).astype(np.float32)

        # An id is what one position reads and the one before it predicts.
        rows = np.zeros((n + 1, COMPONENTS + WIDTH), np.float32)
        rows[1:, :COMPONENTS] = responsible[:n]
        weights = np.hstack([m.query, m.key, m.value[:, :WIDTH], m.here])[:WIDTH]
        np.matmul(back[:n], weights.T, out=rows[:n, COMPONENTS:])
        used, sums = sum_rows(ids, rows)
        self.counts[used] += sums[:, :COMPONENTS]
        self.n += n
        self.follow("embed", sums[:, COMPONENTS:] / np.float32(n), used)
        for name, gradient in found.items():
            self.follow(name, gradient / np.float32(n))
        m.lay_out()

    def follow(self, name: str, gradient: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        """Change weights against their gradient, by less the more they have changed."""
        squares = self.squares[name][at] + gradient * gradient
        self.squares[name][at] = squares
        self.model.p[name][at] -= FIT_RATE * gradient / (np.sqrt(squares) + np.float32(1e-8))

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and rows that add up over tasks: by id its counts and weighted change, then the other weights' changes."""
        seen = np.flatnonzero(self.counts.any(axis=1))
        counts = self.counts[seen]
        change = (self.model.p["embed"] - self.start.p["embed"])[seen] * counts.sum(axis=1, keepdims=True)
        others = np.concatenate([(self.model.p[name] - self.start.p[name]).ravel() for name in SHARED_WEIGHTS])
        others = np.append(others, 1) * self.n
        others = np.pad(others, (0, -len(others) % (COMPONENTS + WIDTH))).reshape(-1, COMPONENTS + WIDTH)
        keys = np.concatenate([seen, self.start.size + np.arange(len(others))])
        return keys, np.vstack([np.hstack([counts, change]), others])


def encode_texts(docs: DataFrame, training: Column, rank_file: bytes, path: str) -> None:
    """Store ``doc_id``, whether the text is for ``training``, and its ids as bytes."""
    # The tasks of a worker share the words that it remembers.
    shared = docs.sparkSession.sparkContext.broadcast(Subwords(rank_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = shared.value
        for batch in slices(batches):
            ids = subwords.encode([words_of(data) for data in batch.column("data").to_pylist()])
            stored = pa.array([part.tobytes() for part in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], stored], names=["doc_id", "training", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.select("doc_id", F.coalesce(training, F.lit(False)).alias("training"), utf8().alias("data"))
    chosen.mapInArrow(run, f"doc_id {kind}, training boolean, ids binary").write.parquet(path)


def joined_ids(column: pa.Array, subwords: Subwords) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several texts in one row, and how many each has."""
    parts = column.to_pylist()
    sizes = np.array([len(part) for part in parts]) // np.dtype(subwords.type).itemsize
    return np.frombuffer(b"".join(parts), subwords.type), sizes


def count_training(texts: DataFrame, subwords: Subwords) -> DataFrame:
    """``kind, key, n``: how often each word (by hash) and each subword id occurs in all texts."""
    shared = texts.sparkSession.sparkContext.broadcast(subwords)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = shared.value
        pieces, words, waiting = np.zeros(subwords.size, np.int64), [], 0

        def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"kind": np.full(len(keys), kind, np.int32), "key": keys, "n": n})

        for batch in slices(batches):
            ids, _ = joined_ids(batch.column("ids"), subwords)
            pieces += np.bincount(ids, minlength=subwords.size)
            words.append(word_hashes(ids, np.flatnonzero(subwords.first[ids])))
            waiting += len(words[-1])
            if waiting > COUNTED_WORDS:
                yield rows(WORD, *np.unique(np.concatenate(words), return_counts=True))
                words, waiting = [], 0
        if words:
            yield rows(WORD, *np.unique(np.concatenate(words), return_counts=True))
        seen = np.flatnonzero(pieces)
        yield rows(PIECE, seen, pieces[seen])

    counts = texts.select("ids").mapInArrow(run, "kind int, key long, n long")
    return counts.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def learn_texts(texts: DataFrame, subwords: Subwords, model: AttentionModel) -> None:
    """Fit the weights to all texts, and make the sums of how far each component accounts for each id the model's."""
    shared = texts.sparkSession.sparkContext.broadcast((subwords, model))
    columns = [f"c{i}" for i in range(COMPONENTS + WIDTH)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, model = shared.value
        fit, step = TextFit(model), FIT_WINDOWS * WINDOW
        waiting = np.array([model.start], subwords.type)
        for batch in slices(batches):
            waiting = np.concatenate([waiting, joined_ids(batch.column("ids"), subwords)[0]])
            while len(waiting) > step:
                fit.step(waiting[: step + 1])
                waiting = waiting[step:]
        if len(waiting) > 1:
            fit.step(waiting)
        if fit.n:
            keys, rows = fit.sums()
            yield pa.RecordBatch.from_arrays([pa.array(keys), *map(pa.array, rows.T.copy())], names=["key", *columns])

    fields = ", ".join(["key long", *(f"{c} double" for c in columns)])
    learned = texts.select("ids").mapInArrow(run, fields)
    # One row per subword id, and a few for the weights that all ids share.
    sums = learned.groupBy("key").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().sort_values("key")
    keys, rows = sums["key"].to_numpy(), sums[columns].to_numpy()
    seen, counts = keys[keys < model.size], rows[keys < model.size, :COMPONENTS]
    model.counts = np.zeros((model.size, COMPONENTS))
    model.counts[seen] = counts
    # The tasks' changes are averaged: an id's by how often each task had it, the others by the tasks' ids.
    change = rows[keys < model.size, COMPONENTS:] / counts.sum(axis=1, keepdims=True)
    model.p["embed"][seen] += change.astype(np.float32)
    others = rows[keys >= model.size].ravel()
    ends = np.cumsum([model.p[name].size for name in SHARED_WEIGHTS])
    changes = np.split(others[: ends[-1]] / others[ends[-1]], ends[:-1])
    for name, change in zip(SHARED_WEIGHTS, changes, strict=True):
        model.p[name] += change.reshape(model.p[name].shape).astype(np.float32)


def train_model(texts: DataFrame, subwords: Subwords, pieces: np.ndarray) -> AttentionModel:
    """Fit a model to all texts, from a start that a few of them give; ``pieces`` are their subword counts."""
    width = np.dtype(subwords.type).itemsize
    begins = texts.select("doc_id", F.substring("ids", 1, FIT_IDS * width).alias("ids"))
    sample = [np.frombuffer(bytes(row.ids), subwords.type) for row in draw_rows(begins, FIT_TEXTS)]
    model = AttentionModel(subwords.size)
    if sample:
        model.train(np.concatenate(sample))
    model.smooth(pieces)
    model.prepare(subwords.first)
    if sample:
        learn_texts(texts, subwords, model)
        model.smooth(pieces)
        model.prepare(subwords.first)
    return model


def frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the most frequent words, FREQUENT_WORDS at most."""
    # Words by the size of their counts, a few thousand rows: they tell from which count on all words fit.
    size = F.floor(F.log2("n") * 100)
    sizes = words.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toPandas()
    fitting = sizes["size"][sizes["count"].cumsum() <= FREQUENT_WORDS]
    chosen = words.filter(size >= F.lit(int(fitting.min()) if len(fitting) else 1 << 40)).toPandas().sort_values("key")
    return chosen["key"].to_numpy(np.int64), chosen["n"].to_numpy(np.int64)


def score_documents(docs: DataFrame, training: Column, rank_path: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    The models learn from the rows for which ``training`` is true. Both scores
    are log10 probabilities; ``n_known`` counts the tokens that the training
    texts have, ``train_tokens`` all of theirs.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "language-model")
    with open(rank_path, "rb") as file:
        rank_file = file.read()
    encode_texts(docs, training, rank_file, f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    learned = texts.filter("training")
    subwords = Subwords(rank_file)
    # Only its tables are needed from here on.
    subwords.bpe = None

    count_training(learned, subwords).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.filter(F.col("kind") == WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    pieces = np.zeros(subwords.size)
    for row in counts.filter(F.col("kind") == PIECE).toLocalIterator():  # at most one row per id
        pieces[row.key] = row.n
    model = train_model(learned, subwords, pieces)
    shared = spark.sparkContext.broadcast((subwords, model, *frequent_words(words)))
    everything = float(total + distinct + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, model, known, known_counts = shared.value
        known = np.append(known, np.iinfo(np.int64).max)
        # The last place stands for all words that aren't frequent.
        known_counts = np.append(known_counts, 0)
        for batch in slices(batches):
            ids, lengths = joined_ids(batch.column("ids"), subwords)
            first = np.flatnonzero(subwords.first[ids])
            keys = word_hashes(ids, first)
            ends = np.searchsorted(first, np.cumsum(lengths))
            sizes = np.diff(ends, prepend=0)
            starts = ends - sizes
            by_id, any_start = model.log_probabilities(ids, lengths)
            # Given that a word starts here, its subwords and then the start of another word; nothing follows an end.
            any_start = any_start[first]
            by_word = np.add.reduceat(by_id, first, dtype=np.float64) - any_start
            followed = np.ones(len(by_word), bool)
            followed[np.cumsum(sizes) - 1] = False
            by_word[followed] += any_start[np.flatnonzero(followed) + 1]
            at = np.searchsorted(known, keys)
            n = np.where(known[at] == keys, known_counts[at], 0)
            by_word = np.log10(SUBWORD_SHARE) + by_word
            mixed = np.log10(10.0 ** np.maximum(by_word, -300) + (1 - SUBWORD_SHARE) * n / max(total, 1))
            base = np.where(n > 0, np.log10((n + 1) / everything), 0.0)
            rare = n == 0
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(rare.astype(np.int64), starts))])
            words_left = pa.StructArray.from_arrays(
                [pa.array(keys[rare]), pa.array(by_word[rare].astype(np.float32))], names=["key", "by_subwords"]
            )
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": sizes,
                    "known": np.add.reduceat((n > 0).astype(np.int64), starts),
                    "base": np.add.reduceat(base, starts),
                    "score": np.add.reduceat(np.where(rare, by_word, mixed), starts),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words_left),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, n_tokens long, known long, base double, score double, rare array<struct<key:long,by_subwords:float>>"
    scored = texts.select("doc_id", "ids").mapInArrow(run, fields)
    scored.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scored")
    rows = spark.read.parquet(f"{folder}/scored")

    # Words that aren't frequent: each meets its count, and one that has none counts as new.
    rare = rows.select("row", F.inline("rare")).join(words, "key")
    by_subwords = F.greatest(F.col("by_subwords").cast("double"), F.lit(-300.0))
    plain = F.col("n") * ((1 - SUBWORD_SHARE) / max(total, 1))
    found = rare.groupBy("row").agg(
        F.count(F.lit(1)).alias("found"),
        F.sum(F.log10(F.col("n") + 1)).alias("gain"),
        F.sum(F.log10(F.pow(F.lit(10.0), by_subwords) + plain) - F.col("by_subwords")).alias("more"),
    )
    new = F.size("rare") * F.lit(float(-np.log10(everything)))
    return rows.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + new + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )
