"""Byte-pair encoding and decoding, by guess and check.

Texts are cut into words for whole batches at once (``pretokens``).  Each new
word is encoded once per worker:

1. Guess: the longest vocabulary entry at each place, from left to right.
2. Check: a token sequence is the one that merging would give if every
   adjacent pair is stable, that is, merging the two tokens' bytes gives the two
   tokens back.  All pairs of all new words are checked together, by walking
   back through the merges that made the two tokens.
3. Only words with an unstable pair are merged step by step.

Supported are byte-level vocabularies with merges in a tokenizer's JSON file,
without normalisation, dropout or prefix space.
"""

from __future__ import annotations

import heapq
import json
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikistow.llm import hashing, pretokens
from wikistow.session import ship_package

#: Words that a worker remembers at most; then it forgets those that it has not met for longest.
REMEMBERED_WORDS = 400_000
#: Bytes up to which words are guessed and merged together, step by step; a longer one takes its steps alone.
SHORT_WORD = 64
_NEVER = np.int64(1) << 40


@lru_cache(maxsize=1)
def _byte_of_char() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict:
    """The tokens' bytes by id, the merges in order as id pairs, and the special tokens of a JSON file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec["pre_tokenizer"]
    if (model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"]
            or model.get("dropout") or model.get("ignore_merges")):
        raise ValueError(f"{path}: only plain byte-level BPE is supported")
    chars = _byte_of_char()
    ids = model["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for text, i in ids.items():
        tokens[i] = bytes(chars[c] for c in text)
    for text, i in special.items():
        tokens[i] = text.encode()
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], dtype=np.int64).reshape(-1, 3)
    return {"tokens": tokens, "merges": merges, "special": special}


class Codec:
    """Encodes and decodes batches of texts with one vocabulary."""

    def __init__(self, vocabulary: dict):
        self.tokens: list[bytes] = vocabulary["tokens"]
        self.special: dict[str, int] = vocabulary["special"]
        merges, n = vocabulary["merges"], len(self.tokens)
        order = np.argsort(merges[:, 0] * n + merges[:, 1], kind="stable")
        self.pair_keys = (merges[:, 0] * n + merges[:, 1])[order]
        self.pair_ranks = order
        self.ranks = {(a, b): (rank, c) for rank, (a, b, c) in reversed(list(enumerate(merges.tolist())))}
        # The merge that made each token: its rank (-1 for single bytes) and its two parts.
        self.made = np.full(n, -1, dtype=np.int64)
        self.left, self.right = np.arange(n), np.arange(n)
        result, first = np.unique(merges[:, 2], return_index=True)
        self.made[result], self.left[result], self.right[result] = first, merges[first, 0], merges[first, 1]
        # A token that its own bytes would not merge to can't be part of a guess.
        usable = np.ones(n, dtype=bool)
        usable[result] = self._stable(self.left[result], self.right[result], self.made[result])
        usable[list(self.special.values())] = False
        for token in result[np.argsort(first)]:
            usable[token] &= usable[self.left[token]] and usable[self.right[token]]
        self.ids = {t: i for i, t in enumerate(self.tokens) if t and usable[i]}
        self.byte_ids = {t[0]: i for i, t in enumerate(self.tokens) if len(t) == 1 and i not in self.special.values()}
        self.byte_table = np.array([self.byte_ids[b] for b in range(256)], dtype=np.int64)
        self.made_by = merges[:, 2]
        self.begins, self.begun = self._spelling_hashes()
        lengths = np.array([len(t) for t in self.tokens])
        self.spelled = np.frombuffer(b"".join(self.tokens), dtype=np.uint8)
        self.spelled_at, self.spelled_len = np.cumsum(lengths) - lengths, lengths
        self._forget()

    def _forget(self) -> None:
        """Start without remembered words: hashes in order, and where each word's ids lie in ``known``."""
        self.words = np.zeros(0, dtype=np.uint64)
        self.known = np.zeros(0, dtype=np.int32)
        self.known_at, self.known_len, self.met = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.block = 0

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NEVER)

    def _stable(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge across the border of ``a`` and ``b`` comes first (of those ranked below ``before``).

        Going back in time, the later made of the two tokens at the border
        splits into its parts.  A part lives until the merge that used it up; of
        merges with equal rank the leftmost comes first.
        """
        stable = np.ones(len(a), dtype=bool)
        if not len(self.pair_keys):
            return stable
        row = np.arange(len(a))
        end = np.full(len(a), _NEVER) if before is None else before
        a_end, b_end = end, end - 1
        while len(row):
            rank = self._rank(a, b)
            crossed = (rank < a_end) & (rank <= b_end)
            stable[row[crossed]] = False
            a_made, b_made = self.made[a], self.made[b]
            on = ~crossed & ((a_made >= 0) | (b_made >= 0))
            row, a, b, a_end, b_end, a_made, b_made = (x[on] for x in (row, a, b, a_end, b_end, a_made, b_made))
            split_a = a_made > b_made
            a, a_end = np.where(split_a, self.right[a], a), np.where(split_a, a_made, a_end)
            b, b_end = np.where(split_a, b, self.left[b]), np.where(split_a, b_end, b_made)
        return stable

    def _spelling_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of all beginnings of usable tokens, and the token that each spells (-1 if none)."""
        powers = [int(p) for p in hashing.power_tables(max(map(len, self.ids)))[0]]
        found: dict[int, int] = {}
        for token, i in self.ids.items():
            total = 0
            for b, power in zip(token, powers):
                total = (total + (b + 1) * power) & 0xFFFFFFFFFFFFFFFF
                found.setdefault(total, -1)
            found[total] = i
        hashes = np.fromiter(found, dtype=np.uint64, count=len(found))
        order = np.argsort(hashes)
        return hashes[order], np.fromiter(found.values(), dtype=np.int64, count=len(found))[order]

    def _longest(self, sums: np.ndarray, inverses: np.ndarray, data: np.ndarray, at: np.ndarray,
                 ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest token that starts at each place and does not pass its end, and its size.

        A token grows by one byte while it still begins a longer one.
        """
        best, size = self.byte_table[data[at]], np.ones(len(at), dtype=np.int64)
        row, length = np.flatnonzero(at + 1 < ends), 2
        while len(row):
            start = at[row]
            keys = (sums[start + length] - sums[start]) * inverses[start]
            place = np.minimum(np.searchsorted(self.begins, keys), len(self.begins) - 1)
            known = self.begins[place] == keys
            row, token = row[known], self.begun[place[known]]
            whole = token >= 0
            best[row[whole]], size[row[whole]] = token[whole], length
            length += 1
            row = row[at[row] + length <= ends[row]]
        return best, size

    def _guess(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The longest tokens from left to right: ids in a row, their number per word, and which words failed.

        Short words all move on together.  For a long one the tokens of all its
        places are found at once.  Tokens are found by hash, so each guess is
        spelled out and compared in the end.
        """
        powers, inverses = hashing.power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
        ends = np.cumsum(sizes)
        ids, owners = [], []
        for i in np.flatnonzero(sizes > SHORT_WORD).tolist():
            places = np.arange(ends[i] - sizes[i], ends[i])
            best, size = self._longest(sums, inverses, data, places, np.broadcast_to(ends[i], places.shape))
            steps, place, taken = size.tolist(), 0, []
            while place < len(steps):
                taken.append(place)
                place += steps[place]
            ids.append(best[taken])
            owners.append(np.full(len(taken), i))
        word = np.flatnonzero(sizes <= SHORT_WORD)
        at = (ends - sizes)[word]
        while len(word):
            best, size = self._longest(sums, inverses, data, at, ends[word])
            ids.append(best)
            owners.append(word)
            at = at + size
            going = at < ends[word]
            word, at = word[going], at[going]
        owner = np.concatenate(owners)
        flat = np.concatenate(ids)[np.argsort(owner, kind="stable")]
        counts = np.bincount(owner, minlength=len(sizes))
        spelled, _ = gather(self.spelled, self.spelled_at[flat], self.spelled_len[flat])
        wrong = np.unique(np.searchsorted(ends, np.flatnonzero(spelled != data), side="right"))
        return flat, counts, wrong

    def merge(self, word: bytes) -> list[int]:
        """Encode one word merge by merge."""
        ids = [self.byte_ids[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        ranks = self.ranks
        queue = [(*ranks[p], i, p) for i, p in enumerate(zip(ids, ids[1:])) if p in ranks]
        queue = [(rank, i, pair, new) for rank, new, i, pair in queue]
        heapq.heapify(queue)
        while queue:
            _, i, pair, new = heapq.heappop(queue)
            j = after[i]
            if j >= len(ids) or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = new, -1
            after[i] = after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < len(ids) and (p := (ids[x], ids[after[x]])) in ranks:
                    heapq.heappush(queue, (ranks[p][0], x, p, ranks[p][1]))
        return [i for i in ids if i >= 0]

    def _merge_together(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode many short words merge by merge, each round merging the best pair of every word.

        Returns the ids in a row and their number per word.
        """
        n, ids = len(lengths), self.byte_table[data]
        owner = np.repeat(np.arange(n), lengths)
        rank = np.full(len(ids), _NEVER)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self._rank(ids[inner], ids[inner + 1])
        done_ids, done_owner = [], []
        while len(ids):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            going = best < _NEVER
            done_ids.append(ids[~going])
            done_owner.append(owner[~going])
            ids, owner, rank, best = ids[going], owner[going], rank[going], best[going]
            at = np.flatnonzero(rank == best)
            if not len(at):
                break
            # Of places that overlap, as in "aaa", every second one is merged.
            run = np.concatenate([[True], np.diff(at) != 1])
            first = np.flatnonzero(run)
            at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
            ids[at] = self.made_by[rank[at]]
            kept = np.ones(len(ids), dtype=bool)
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            ids, owner, rank = ids[kept], owner[kept], rank[kept]
            for i in (at, at[at > 0] - 1):
                after = np.minimum(i + 1, len(ids) - 1)
                joined = (i < len(ids) - 1) & (owner[i] == owner[after])
                rank[i] = np.where(joined, self._rank(ids[i], ids[after]), _NEVER)
        all_ids, all_owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(all_owner, kind="stable")
        return all_ids[order], np.bincount(all_owner, minlength=n)

    def _learn(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of new words in a row, and their number per word."""
        flat, lengths, wrong = self._guess(data, sizes)
        owner = np.repeat(np.arange(len(sizes)), lengths)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = np.union1d(owner[inner[~self._stable(flat[inner], flat[inner + 1])]], wrong)
        if not len(failed):
            return flat, lengths
        kept = np.ones(len(sizes), dtype=bool)
        kept[failed] = False
        starts = np.cumsum(sizes) - sizes
        short, long = failed[sizes[failed] <= SHORT_WORD], failed[sizes[failed] > SHORT_WORD].tolist()
        parts, owners = [flat[kept[owner]]], [owner[kept[owner]]]
        if len(short):
            spelled, _ = gather(data, starts[short], sizes[short])
            merged, counts = self._merge_together(spelled, sizes[short])
            parts.append(merged)
            owners.append(np.repeat(short, counts))
        for i in long:
            merged = self.merge(data[starts[i]:starts[i] + sizes[i]].tobytes())
            parts.append(np.array(merged))
            owners.append(np.full(len(merged), i))
        owner = np.concatenate(owners)
        return np.concatenate(parts)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(sizes))

    def _remember(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Encode new words, given their sorted hashes and where they stand in ``data``."""
        flat, counts = np.zeros(0, dtype=np.int64), np.ones(len(keys), dtype=np.int64)
        special = np.zeros(len(keys), dtype=np.int64)
        for text, i in self.special.items():
            for at in np.flatnonzero(sizes == len(text.encode())).tolist():
                if data[starts[at]:starts[at] + sizes[at]].tobytes() == text.encode():
                    special[at] = i + 1
        plain = special == 0
        if plain.any():
            spelled, _ = gather(data, starts[plain], sizes[plain])
            flat, counts[plain] = self._learn(spelled, sizes[plain])
        at = np.zeros(len(keys), dtype=np.int64)
        at[plain] = np.cumsum(counts[plain]) - counts[plain]
        at[~plain] = len(flat) + np.arange(np.count_nonzero(~plain))
        flat = np.append(flat, special[~plain] - 1)
        if len(self.words) + len(keys) > REMEMBERED_WORDS:
            kept = np.sort(np.argsort(-self.met, kind="stable")[:REMEMBERED_WORDS // 2])
            self.known, ends = gather(self.known, self.known_at[kept], self.known_len[kept])
            self.words, self.met = self.words[kept], self.met[kept]
            self.known_at, self.known_len = ends[:-1], self.known_len[kept]
        place = np.searchsorted(self.words, keys)
        self.words = np.insert(self.words, place, keys)
        self.known_at = np.insert(self.known_at, place, len(self.known) + at)
        self.known_len = np.insert(self.known_len, place, counts)
        self.met = np.insert(self.met, place, self.block)
        self.known = np.concatenate([self.known, flat.astype(np.int32)])

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where remembered words stand, and which of the hashes are known."""
        if not len(self.words):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        place = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return place, self.words[place] == keys

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids in a row, and the texts' bounds in them."""
        found, bounds, total = [], [np.zeros(1, dtype=np.int64)], 0
        for _, _, data, offsets in hashing.text_blocks(texts):
            self.block += 1
            starts = pretokens.cut(data, offsets, tuple(self.special))
            # Words are looked up in the order of their hashes, which is fast and shows repeats.
            keys, first, which = np.unique(pretokens.piece_hashes(data, starts), return_index=True, return_inverse=True)
            place, known = self._find(keys)
            self.met[place[known]] = self.block
            if not known.all():
                new = first[~known]
                self._remember(keys[~known], data, starts[new], np.append(starts[1:], len(data))[new] - starts[new])
                place, known = self._find(keys)
            ids, ends = gather(self.known, self.known_at[place[which]], self.known_len[place[which]])
            found.append(ids)
            bounds.append(total + ends[np.searchsorted(starts, offsets[1:])])
            total += len(ids)
        return np.concatenate([*found, self.known[:0]]), np.concatenate(bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of token ids in a row; bytes that are not UTF-8 become U+FFFD."""
        spelled, ends = gather(self.spelled, self.spelled_at[ids], self.spelled_len[ids])
        cuts = ends[bounds].tolist()
        return [spelled[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def gather(pool: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the slices ``pool[at:at + length]``; also returns the bounds between them."""
    ends = np.concatenate([[0], np.cumsum(length)])
    return pool[np.repeat(at - ends[:-1], length) + np.arange(ends[-1])], ends


_codecs: dict[str, Codec] = {}


def _codec(key: str, shared: Broadcast) -> Codec:
    """This worker's codec; only the vocabulary used last is kept."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(shared.value)
    return _codecs[key]


#: Texts that are encoded or decoded together, to bound a worker's memory.
_TOGETHER = 512


class Bpe:
    """Column functions for one vocabulary file, read by the driver and sent to the workers once."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._key = uuid.uuid4().hex
        self._shared = spark.sparkContext.broadcast(read_vocabulary(path))

    def encode(self, text: str | Column) -> Column:
        """Token ids (array<int>) of a text column; NULL counts as the empty text."""
        key, shared = self._key, self._shared

        def run(texts: pa.Array) -> pa.Array:
            codec, lists = _codec(key, shared), []
            for start in range(0, len(texts), _TOGETHER):
                flat, bounds = codec.encode(texts.slice(start, _TOGETHER))
                lists.append(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat)))
            return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))

        return F.arrow_udf(run, T.ArrayType(T.IntegerType()))(text)

    def decode(self, ids: str | Column) -> Column:
        """The text of a column of token ids; NULL gives the empty text."""
        key, shared = self._key, self._shared

        def run(lists: pa.Array) -> pa.Array:
            codec, texts = _codec(key, shared), []
            for start in range(0, len(lists), _TOGETHER):
                part = lists.slice(start, _TOGETHER)
                if part.null_count:
                    part = pa.array([x or [] for x in part.to_pylist()], part.type)
                bounds = part.offsets.to_numpy()
                texts += codec.decode(part.values.to_numpy()[bounds[0]:bounds[-1]].astype(np.int64), bounds - bounds[0])
            return pa.array(texts, pa.string())

        return F.arrow_udf(run, T.StringType())(ids)
