"""Fill-in-the-middle: move the middle of a text to its end, so that a model learns to write it from both sides.

A text is cut only between units: runs of ASCII letters, or single other
characters. Where units end is kept as a compressed set of offsets, in
containers of 65,536 offsets each: a sorted array, a bitmap or a list of runs,
whichever is smallest. With the containers' sizes added up, the k-th unit's end
takes one search for its container and a selection inside it.

Each document's cuts and form are drawn from a hash of its id, so reruns agree.

Defined results: a null text is empty; an empty text, or one that holds a
marker itself, stays plain; rows with equal ids get equal draws; a null id is
drawn from as an empty one; other columns are not read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exposcope.llm.texts import map_slices, utf8

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER = 1 << 16
# Sizes in bytes of what each container kind stores: two an offset, the whole bitmap, four a run.
BITMAP_BYTES = CONTAINER // 8


@dataclass
class ArrayContainer:
    """Sorted offsets."""

    offsets: np.ndarray

    def select(self, k: int) -> int:
        return int(self.offsets[k])


@dataclass
class BitmapContainer:
    """One bit an offset, in 64-bit words with the number of bits set up to the end of each."""

    words: np.ndarray
    up_to: np.ndarray

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.up_to, k, side="right"))
        before = int(self.up_to[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[k - before])


@dataclass
class RunContainer:
    """First offsets of unbroken runs, with the number of offsets up to the end of each run."""

    starts: np.ndarray
    up_to: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.up_to, k, side="right"))
        return int(self.starts[run]) + k - (int(self.up_to[run - 1]) if run else 0)


def container(member: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the offsets at which ``member`` is true."""
    edges = np.flatnonzero(np.diff(member, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    if 4 * len(starts) < min(2 * int(lengths.sum()), BITMAP_BYTES):
        return RunContainer(starts.astype(np.uint16), np.cumsum(lengths))
    offsets = np.flatnonzero(member)
    if 2 * len(offsets) <= BITMAP_BYTES:
        return ArrayContainer(offsets.astype(np.uint16))
    bits = np.zeros(CONTAINER, bool)
    bits[: len(member)] = member
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    return BitmapContainer(words, np.cumsum(np.bitwise_count(words), dtype=np.int64))


class BoundarySet:
    """The offsets at which units end, as containers with their sizes added up."""

    def __init__(self, ends: np.ndarray):
        """``ends[i]``: whether a unit ends after character i."""
        parts = [ends[at : at + CONTAINER] for at in range(0, len(ends), CONTAINER)]
        self.containers = [container(part) for part in parts]
        self.up_to = np.cumsum([0, *map(np.count_nonzero, parts)])

    def __len__(self) -> int:
        return int(self.up_to[-1])

    def after(self, units: int) -> int:
        """How many characters the first ``units`` units have."""
        if units == 0:
            return 0
        at = int(np.searchsorted(self.up_to, units, side="left")) - 1
        return CONTAINER * at + self.containers[at].select(units - 1 - int(self.up_to[at])) + 1


def unit_ends(text: str) -> np.ndarray:
    """For each character, whether a unit ends after it."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    folded = points | 32
    letter = (folded >= ord("a")) & (folded <= ord("z"))
    ends = np.ones(len(points), bool)
    ends[:-1] = ~(letter[:-1] & letter[1:])
    return ends


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four numbers from 0 to 2**32 - 1 for a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12))


def rearrange(text: str, drawn: tuple[int, int, int, int], moved_percent: int, suffix_first_percent: int) -> tuple:
    """Number of units, form, characters before and in the middle (None if plain), and the output."""
    units = BoundarySet(unit_ends(text))
    n = len(units)
    if not text or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)) or drawn[2] % 100 >= moved_percent:
        return n, "plain", None, None, text
    first, second = (units.after(k) for k in sorted((drawn[0] % (n + 1), drawn[1] % (n + 1))))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if drawn[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(
    docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20
) -> DataFrame:
    """Each document rearranged: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``moved_percent`` of the texts have their middle moved; of these,
    ``suffix_first_percent`` start with the suffix (form ``spm``), the others
    with the prefix (``psm``).
    """

    def compute(part: pa.RecordBatch) -> dict[str, object]:
        # Bytes that are no valid UTF-8 pass through unchanged.
        texts = [value.decode("utf-8", "surrogateescape") for value in part.column("data").to_pylist()]
        rows = [
            rearrange(text, draws(doc_id, seed), moved_percent, suffix_first_percent)
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts, strict=True)
        ]
        n, form, prefix_chars, middle_chars, output = zip(*rows, strict=True)
        return {
            "n": pa.array(n, pa.int64()),
            "form": pa.array(form, pa.string()),
            "prefix_chars": pa.array(prefix_chars, pa.int64()),
            "middle_chars": pa.array(middle_chars, pa.int64()),
            "output": pa.array([o.encode("utf-8", "surrogateescape") for o in output], pa.binary()),
        }

    added = "n long, form string, prefix_chars long, middle_chars long, output binary"
    moved = map_slices(docs.select("doc_id", utf8().alias("data")), compute, ["doc_id"], added)
    return moved.withColumn("output", F.col("output").cast("string"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, from the output and its form alone.

    A marker cannot arise where two parts meet, as it starts and ends with
    characters that it holds only there.
    """
    text = F.col(output)
    last = F.substring_index(text, MIDDLE, -1)
    before = F.substring_index(text, MIDDLE, 1)

    def part(first: str, second: str) -> tuple[Column, Column]:
        return (
            F.substring_index(F.substring_index(before, second, 1), first, -1),
            F.substring_index(before, second, -1),
        )

    prefix, suffix = part(PREFIX, SUFFIX)
    late_suffix, late_prefix = part(SUFFIX, PREFIX)
    return (
        F.when(F.col(form) == "psm", F.concat(prefix, last, suffix))
        .when(F.col(form) == "spm", F.concat(late_prefix, last, late_suffix))
        .otherwise(text)
    )
