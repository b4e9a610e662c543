"""Turn texts into fill-in-the-middle examples, and turn examples back into texts.

A text is cut into prefix, middle and suffix at two unit borders drawn from its id,
and the middle moves behind the suffix. All texts of a run are moved at once: each
part of a text has one displacement, a difference array marks where it changes, its
running sum gives every byte its place in the output, and one scatter fills the
output. The way back finds the marks in the output and gathers by the same sums.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propgraph.llm.text_arrays import Words, runs

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARK = len(PREFIX)
#: Bytes moved at once.
_BLOCK = 1 << 20


def _displaced(source: np.ndarray, size: int, start: np.ndarray, shift: np.ndarray, gather: bool = False) -> np.ndarray:
    """Move every byte from place ``p`` to ``p`` plus the shift of the part it is in.

    Parts follow one another without gaps; part ``i`` begins at ``start[i]``. With
    ``gather``, parts are those of the output, and each of its bytes comes from its
    place plus the shift.
    """
    out = np.zeros(size, np.uint8)
    change = np.diff(shift, prepend=0)
    moved, current = len(out) if gather else len(source), 0
    for first in range(0, moved, _BLOCK):
        last = min(first + _BLOCK, moved)
        a, b = np.searchsorted(start, (first, last))
        steps = np.zeros(last - first, np.int64)
        np.add.at(steps, start[a:b] - first, change[a:b])
        steps[0] += current
        place = np.cumsum(steps)
        current = place[-1]
        place += np.arange(first, last)
        if gather:
            out[first:last] = source[place]
        else:
            out[place] = source[first:last]
    return out


def _strings(data: np.ndarray, start: np.ndarray) -> pa.Array:
    """Texts from their bytes, where each is followed by one closing byte."""
    texts = pa.array([data[a : b - 1].tobytes() for a, b in zip(start[:-1].tolist(), start[1:].tolist(), strict=True)], pa.binary())
    return texts.view(pa.string())


def _characters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[int]:
    return [int(np.count_nonzero((data[a:b] & 0xC0) != 0x80)) for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def _per_run(texts: pa.Array, work: Callable[[int, list[bytes]], pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([work(first, run) for first, run in runs(texts)] or [pa.array([], kind)])


_EXAMPLE = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _examples(text: pa.Array, one: pa.Array, other: pa.Array, plain: pa.Array, suffix_first: pa.Array) -> pa.Array:
    draws = [c.to_numpy(zero_copy_only=False) for c in (one, other, plain, suffix_first)]

    def work(first: int, run: list[bytes]) -> pa.Array:
        one, other, plain, suffix_first = (d[first : first + len(run)] for d in draws)
        words = Words(run)
        start, close = words.text_start[:-1], words.text_start[1:] - 1
        n_words = np.diff(words.bounds)
        ends = np.concatenate((words.end, [0]))
        last = np.where(n_words > 0, ends[words.bounds[1:] - 1], start)
        n = n_words + (close > last)

        def border(units: np.ndarray) -> np.ndarray:
            inside = ends[np.minimum(words.bounds[:-1] + np.maximum(units, 1) - 1, len(ends) - 1)]
            return np.where(units == 0, start, np.where(units > n_words, close, inside))

        one, other = one % (n + 1), other % (n + 1)
        cut, second = border(np.minimum(one, other)), border(np.maximum(one, other))
        plain = plain | (close == start) | np.array([PREFIX in t or SUFFIX in t or MIDDLE in t for t in run])
        cut, second = np.where(plain, close, cut), np.where(plain, close, second)

        # Where prefix, middle, suffix and the closing byte of each text go.
        marks = np.where(plain, 0, _MARK)
        out_start = np.concatenate(([0], np.cumsum(np.diff(words.text_start) + 3 * marks)))
        at, first_part, suffix = out_start[:-1], cut - start, close - second
        prefix_to = at + marks + np.where(suffix_first, suffix + marks, 0)
        suffix_to = at + marks + np.where(suffix_first, 0, first_part + marks)
        middle_to = at + 3 * marks + first_part + suffix
        target = np.stack((prefix_to, middle_to, suffix_to, out_start[1:] - 1), 1).ravel()
        begin = np.stack((start, cut, second, close), 1).ravel()
        out = _displaced(words.data, int(out_start[-1]), begin, target - begin)
        for mark, place in ((PREFIX, prefix_to), (SUFFIX, suffix_to), (MIDDLE, middle_to)):
            for j, byte in enumerate(mark):
                out[place[~plain] - _MARK + j] = byte

        form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
        chars = [pa.array(_characters(words.data, a, b), pa.int64(), mask=plain) for a, b in ((start, cut), (cut, second))]
        return pa.StructArray.from_arrays([pa.array(n), pa.array(form.tolist(), pa.string()), *chars, _strings(out, out_start)], fields=list(_EXAMPLE))

    return _per_run(text, work, _EXAMPLE)


def _restored(output: pa.Array, form: pa.Array) -> pa.Array:
    forms = form.to_pylist()

    def work(first: int, run: list[bytes]) -> pa.Array:
        sizes = np.fromiter(map(len, run), np.int64, len(run))
        source_start = np.concatenate(([0], np.cumsum(sizes + 1)))
        begin, origin, size = [], [], 0
        restored_start = [0]
        for text, form, at in zip(run, forms[first : first + len(run)], source_start.tolist(), strict=False):
            if form in ("psm", "spm"):
                left, right = (PREFIX, SUFFIX) if form == "psm" else (SUFFIX, PREFIX)
                border = text.index(right, _MARK)
                middle = text.index(MIDDLE, border + _MARK)
                parts = [(_MARK, border), (border + _MARK, middle)]
                prefix, suffix = parts if left == PREFIX else reversed(parts)
                parts = [prefix, (middle + _MARK, len(text)), suffix]
            else:
                parts = [(0, len(text))]
            for a, b in (*parts, (len(text), len(text) + 1)):
                begin.append(size)
                origin.append(at + a)
                size += b - a
            restored_start.append(size)
        source = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
        start = np.array(begin, np.int64)
        return _strings(_displaced(source, size, start, np.array(origin, np.int64) - start, gather=True), np.array(restored_start))

    return _per_run(output, work, pa.string())


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """One row per document: ``id, n, form, prefix_chars, middle_chars, output``.

    A text's ``n`` units are its words with the blanks before them, and blanks at its
    end. ``percent`` of the texts are rearranged, most of them with the suffix first
    (``spm``) and the others with the prefix first (``psm``). The draws depend on the
    seed and the id alone, so repeated rows give equal examples; a null id draws like
    an empty one. Texts that are null, empty or hold one of the marks stay as they
    are (``plain``), with null counts of characters. Texts are moved in blocks, so a
    long one takes little more memory than its own bytes a few times over.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    examples = F.arrow_udf(_examples, "struct<n:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    example = examples(F.col(text_col), draw[0], draw[1], draw[2] % 100 >= percent, draw[3] % 100 < suffix_first_percent)
    return docs.select(F.col(id_col).alias("id"), example.alias("example")).select("id", "example.*")


def restored_text(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    return F.arrow_udf(_restored, "string")(output, form)
