"""Fill-in-the-middle training texts, cut at the boundaries of words or characters.

The places where a text may be cut form a compressed set of byte offsets: every
65,536 offsets share a container, which is an array, a bitmap or a list of runs,
whichever is smallest.  The running count of offsets per container finds the
container of the n-th boundary, and a local search finds its place inside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.hashing import SPACE, pieces

#: Offsets of one container.
SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]


class ArrayContainer:
    """Few offsets, in order."""

    def __init__(self, marks: np.ndarray):
        self.places = np.flatnonzero(marks).astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.places[rank])


class BitmapContainer:
    """One bit for each offset, and how many are set before each 64 bytes."""

    def __init__(self, marks: np.ndarray):
        self.bits = np.packbits(np.pad(marks, (0, -len(marks) % 512))).reshape(-1, 64)
        self.ends = np.bitwise_count(self.bits).sum(1, dtype=np.int64).cumsum()

    def select(self, rank: int) -> int:
        row = int(np.searchsorted(self.ends, rank, "right"))
        before = int(self.ends[row - 1]) if row else 0
        return row * 512 + int(np.flatnonzero(np.unpackbits(self.bits[row]))[rank - before])


class RunContainer:
    """Runs of neighbouring offsets, and how many offsets end with each run."""

    def __init__(self, marks: np.ndarray):
        edges = np.flatnonzero(np.diff(np.pad(marks.view(np.int8), 1)))
        self.starts = edges[::2].astype(np.uint16)
        self.ends = (edges[1::2] - edges[::2]).cumsum()

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.ends, rank, "right"))
        before = int(self.ends[run - 1]) if run else 0
        return int(self.starts[run]) + rank - before


def container(marks: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form of the marked offsets."""
    runs = int(marks[0]) + int(np.count_nonzero(marks[1:] > marks[:-1]))
    sizes = {ArrayContainer: 2 * int(np.count_nonzero(marks)), BitmapContainer: SPAN // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(marks)


class Boundaries:
    """A set of offsets that finds its n-th member; built from a mark for every offset."""

    def __init__(self, marks: np.ndarray):
        parts = [marks[at:at + SPAN] for at in range(0, len(marks), SPAN)]
        self.containers = [container(part) for part in parts]
        self.ends = np.cumsum([np.count_nonzero(part) for part in parts])

    def __len__(self) -> int:
        return int(self.ends[-1])

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.ends, rank, "right"))
        before = int(self.ends[at - 1]) if at else 0
        return at * SPAN + self.containers[at].select(rank - before)


def boundaries(text: np.ndarray, unit: str = "word") -> Boundaries:
    """Where a text, given as UTF-8 bytes, may be cut, its start and end included.

    A word holds the white space before it; white space at the end is a unit of its own.
    """
    marks = np.ones(len(text) + 1, bool)
    if unit == "word":
        space = SPACE[text]
        marks[1:-1] = space[1:] & ~space[:-1]
    elif unit == "character":
        marks[:-1] = (text & 0xC0) != 0x80
    else:
        raise ValueError(f"no such unit: {unit}")
    return Boundaries(marks)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of ``docs(doc_id, text)``.

    ``percent`` of the texts are cut into a prefix, a middle and a suffix at two
    boundaries drawn from the document's id, and put together with markers so that
    a model learns to write the middle last.  Of these, ``suffix_first`` percent have
    the form ``spm`` (suffix, prefix, middle), the others ``psm``.  The rest stay
    ``plain``: also texts that are null or empty, hold a marker themselves, or have no
    id.  ``n`` counts the units of the text; the character counts are null if it is plain.
    The same ids and seed always give the same cuts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = batch["draw"].to_pylist()
            for begin, data, offsets in pieces(batch["text"]):
                rows = [arrange(data[a:b], draws[begin + i], percent, suffix_first, unit)
                        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True))]
                n, form, prefix, middle, output = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, len(rows)), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", draw.alias("draw")).mapInArrow(
        run, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def arrange(text: np.ndarray, draw: str | None, percent: int, suffix_first: int, unit: str) -> tuple:
    """Units, form, characters of prefix and middle, and the bytes of one text's output."""
    whole = text.tobytes()
    if not whole:
        return 0, "plain", None, None, whole
    cuts = boundaries(text, unit)
    n = len(cuts) - 1
    if draw is None or any(marker in whole for marker in MARKERS):
        return n, "plain", None, None, whole
    one, two, cut, order = (int(draw[i:i + 8], 16) for i in range(0, 32, 8))
    if cut % 100 >= percent:
        return n, "plain", None, None, whole
    a, b = (cuts.select(rank) for rank in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = whole[:a], whole[a:b], whole[b:]
    p, s, m = MARKERS
    suffix_leads = order % 100 < suffix_first
    output = s + suffix + p + prefix + m + middle if suffix_leads else p + prefix + s + suffix + m + middle
    return n, "spm" if suffix_leads else "psm", len(prefix.decode()), len(middle.decode()), output


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))
