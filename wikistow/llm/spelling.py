"""Spelling variants: words that differ by one letter, and the common form of each.

Two words that differ by one inserted, deleted or replaced letter share their
first or their last half.  So the vocabulary is dealt out by halves, and only
words with a common half are compared, many at a time: a bitset per position
and letter says which words have that letter there.  Reading a word letter by
letter, two sets of words are kept up to date at once, those that agree so far
and those with one difference so far; after an inserted letter the second
set goes on with positions shifted by one.

Halves that very many words share are split into cells of bounded size, one
for every pair of parts, so that no task grows with the vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikistow.llm import hashing, runs
from wikistow.session import ship_package, stage

#: Letters of the words that are compared at once at most, and words that are, if their halves are rare.
CELL_LETTERS, TOGETHER = 1 << 17, 1024
_ROW = pa.schema([("size", pa.int32()), ("cell", pa.string()), ("role", pa.int32()), ("word", pa.string()), ("n", pa.int64())])
_BOTH, _INDEX, _QUERY = range(3)


def vocabulary(documents: DataFrame, least_letters: int = 5, least: int = 3, slip: int = 97) -> DataFrame:
    """Words of at least ``least_letters`` letters and ``least`` occurrences: ``word, n``.

    Words are runs of letters A-Z and U+00C0 to U+00FF, with only A-Z lower-cased.  Each
    word of a document whose checksum with the document's id is a multiple of ``slip``
    loses one letter, as a slip of the pen would; 0 leaves all words as they are.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, _, data, offsets in hashing.text_blocks(batch.column(1)):
                words, n = _block_words(hashing.lowered(data), offsets, ids[first:], least_letters, slip)
                yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])

    ids = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    found = documents.select(ids.alias("id"), "text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _block_words(data: np.ndarray, offsets: np.ndarray, ids: list[str], least_letters: int,
                 slip: int) -> tuple[pa.Array, np.ndarray]:
    """The words of some texts and how often each occurs; those that lost a letter come one by one."""
    starts, ends, rows = runs.runs(runs.latin_letters(data), offsets)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = letters[ends] - letters[starts] >= least_letters
    starts, ends, rows = starts[long], ends[long], rows[long]
    lost, slips = np.zeros(len(starts), dtype=bool), []
    if slip:
        begun = np.array([zlib.crc32(f"{i}:".encode()) for i in ids[:len(offsets) - 1]], dtype=np.uint32)
        codes = runs.checksums(data, starts, ends, begun[rows])
        lost = codes % slip == 0
        for a, b, code in zip(starts[lost].tolist(), ends[lost].tolist(), codes[lost].tolist()):
            word = data[a:b].tobytes().decode()
            slips.append(word[:code % len(word)] + word[code % len(word) + 1:])
    starts, ends = starts[~lost], ends[~lost]
    _, first, times = np.unique(runs.run_hashes(data, starts, ends), return_index=True, return_counts=True)
    slips = [word for word in slips if len(word) >= least_letters]
    words = pa.concat_arrays([runs.strings(data, starts[first], ends[first]), pa.array(slips, pa.string())])
    return words, np.concatenate([times, np.ones(len(slips), dtype=np.int64)])


def _cells(words: DataFrame) -> DataFrame:
    """Every word under each half that a near word of its own or the next length would share."""
    size = F.char_length("word")

    def halves(length):
        first = F.floor(length / 2).cast("int")
        return [F.struct(length.alias("size"), F.concat(F.lit("first "), F.substring("word", F.lit(1), first)).alias("half")),
                F.struct(length.alias("size"), F.concat(F.lit("last "), F.right("word", length - first)).alias("half"))]

    shared = words.select("word", "n", F.explode(F.array(*halves(size), *halves(size + 1))).alias("_h")).select("word", "n", "_h.*")
    parts = F.least("_count", F.ceil(F.col("_count") * F.col("size") / CELL_LETTERS)).cast("int")
    crowded = (shared.groupBy("size", "half").agg(F.count("*").alias("_count"))
               .where(F.col("_count") * F.col("size") > CELL_LETTERS).select("size", "half", parts.alias("_parts")))
    own = F.pmod(F.xxhash64("word"), F.col("_parts")).cast("int")
    # A split half has a cell for every pair of parts: one part is the index, the other one asks.
    others = F.transform(F.sequence(F.lit(0), F.col("_parts") - 1), lambda i: F.struct(i.alias("i"), own.alias("own")))
    asked = F.transform(others, lambda x: F.struct(x["own"].alias("index"), x["i"].alias("query"),
                                                   F.when(x["own"] == x["i"], _BOTH).otherwise(_INDEX).alias("role")))
    asks = F.transform(F.filter(others, lambda x: x["i"] != x["own"]),
                       lambda x: F.struct(x["i"].alias("index"), x["own"].alias("query"), F.lit(_QUERY).alias("role")))
    dealt = (shared.join(crowded, ["size", "half"], "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
             .withColumn("_cell", F.explode(F.concat(asked, asks))))
    return dealt.select("size", F.concat_ws(" ", "half", "_cell.index", "_cell.query").alias("cell"), "_cell.role", "word", "n")


class _Index:
    """Bitsets over words of one length: which have a letter at a position, and which are in a cell."""

    def __init__(self, letters: np.ndarray, cells: np.ndarray, n_letters: int, n_cells: int):
        n, size = letters.shape
        self.blocks = max(1, -(-n // 64))
        self.has = np.zeros((size, n_letters, self.blocks), dtype=np.uint64)
        self.within = np.zeros((n_cells, self.blocks), dtype=np.uint64)
        places = np.arange(size)[:, None]
        for bit in range(min(64, n)):
            block = np.arange(len(range(bit, n, 64)))
            self.has[places, letters[bit::64].T, block] |= np.uint64(1 << bit)
            self.within[cells[bit::64], block] |= np.uint64(1 << bit)


def _members(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The (row, word) pairs of rows of bitsets."""
    row, block = np.nonzero(sets)
    bits = np.unpackbits(sets[row, block].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return row[at], block[at] * 64 + bit


def _one_replaced(query: np.ndarray, cells: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """Words of the index with exactly one letter replaced."""
    same = index.within[cells]
    one = np.zeros_like(same)
    for i in range(query.shape[1]):
        here = index.has[i, query[:, i]]
        one = (one & here) | (same & ~here)
        same &= here
    return _members(one)


def _one_lost(query: np.ndarray, cells: np.ndarray, index: _Index) -> tuple[np.ndarray, np.ndarray]:
    """Words of the index, one letter shorter, that a query gives by losing one letter."""
    same = index.within[cells]
    one = np.zeros_like(same)
    for i in range(query.shape[1]):
        one = same | (one & index.has[i - 1, query[:, i]]) if i else same.copy()
        if i < query.shape[1] - 1:
            same &= index.has[i, query[:, i]]
    return _members(one)


def _spelled(words: list[str], size: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), size)


def _near_words(rows: pa.Table) -> pa.RecordBatch:
    """Per word of some whole cells of one size: how many near words it has there, and the most frequent one."""
    size = rows["size"][0].as_py()
    words, n, role = rows["word"].to_pylist(), rows["n"].to_numpy(), rows["role"].to_numpy()
    cell = np.cumsum(np.append(0, _changes(rows["cell"])))
    full = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) == size
    asks, same, short = np.flatnonzero(full & (role != _INDEX)), np.flatnonzero(full & (role != _QUERY)), np.flatnonzero(~full & (role != _QUERY))
    asked, compared, shorter = (_spelled([words[i] for i in which], length)
                                for which, length in ((asks, size), (same, size), (short, size - 1)))
    letters = np.unique(np.concatenate([asked.ravel(), compared.ravel(), shorter.ravel()]))
    asked, compared, shorter = (np.searchsorted(letters, x) for x in (asked, compared, shorter))
    mine, others = [], []
    for found, codes, which in ((_one_replaced, compared, same), (_one_lost, shorter, short)):
        if not len(which) or not len(asks):
            continue
        index = _Index(codes, cell[which], len(letters), int(cell[-1]) + 1)
        step = max(1, (1 << 15) // index.blocks)
        for start in range(0, len(asks), step):
            a, b = found(asked[start:start + step], cell[asks[start:start + step]], index)
            a = a + start
            if found is _one_lost:
                # Words that share both halves meet twice; the meeting by first halves counts.
                last = np.fromiter((c.startswith("last") for c in rows["cell"].take(pa.array(asks[a])).to_pylist()), dtype=bool, count=len(a))
                half = size // 2
                kept = ~last | (asked[a, :half] != codes[b, :half]).any(axis=1)
                a, b = a[kept], b[kept]
                mine.append(which[b])
                others.append(asks[a])
            mine.append(asks[a])
            others.append(which[b])
    a = np.concatenate([*mine, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    b = np.concatenate([*others, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    rank = np.empty(len(words), dtype=np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words[i] for i in a[first]], pa.string()), "n_near": pa.array(np.diff(np.append(first, len(a))), pa.int64()),
        "form": pa.array([words[i] for i in b[first]], pa.string()), "form_n": pa.array(n[b[first]], pa.int64())})


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    """Where a column's value differs from the one before, from the second row on."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through rows in order of size and cell, taking whole cells of one size together."""
    rest = _ROW.empty_table()
    for batch in _then_end(batches):
        rows = rest if batch is None else pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(_ROW)]).combine_chunks()
        if not len(rows):
            continue
        sized = _changes(rows["size"])
        borders = np.flatnonzero(_changes(rows["cell"]) | sized) + 1
        if batch is None:
            borders = np.append(borders, len(rows))
        forced, start = set((np.flatnonzero(sized) + 1).tolist()), 0
        for end in borders.tolist():
            if end - start >= TOGETHER or end in forced or end == len(rows):
                yield _near_words(rows[start:end])
                start = end
        rest = rows[start:]


def _then_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_words(words: DataFrame) -> DataFrame:
    """Per word with near words: their number, and the most frequent (then the smallest) one: ``word, n_near, form, form_n``."""
    ship_package(words.sparkSession)
    cells = _cells(words)
    dealt = cells.repartition("size", "cell").sortWithinPartitions("size", "cell")
    found = dealt.mapInArrow(_compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.col("_best.form").alias("form"), (-F.col("_best.less")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word, form`` to the last form: ``word, root``.

    Each form is at least twice as frequent as its word, so 64 steps reach any root; each round doubles the steps.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(6):
        onward = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        longer = roots.join(onward, F.col("root") == F.col("_at"), "left")
        if longer.where(F.col("_at").isNotNull()).isEmpty():
            break
        roots = stage(longer.select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(documents: DataFrame, slip: int = 97) -> DataFrame:
    """The common form of every word of ``documents``: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (of equal ones the smallest), if it occurs at
    least twice as often as the word, else NULL; ``root`` follows forms to the last one.
    NULL and empty texts have no words; repeated rows count as often as they occur.
    """
    words = stage(vocabulary(documents, slip=slip), "spelling-words")
    near = near_words(words)
    common = F.col("form_n") >= 2 * F.col("n")
    rows = stage(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(rows.where(F.col("form").isNotNull()))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
