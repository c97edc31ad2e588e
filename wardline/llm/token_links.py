"""Alignment of two tokenizers over the same texts, and how usual each aligned pair of tokens is.

Tokens are byte ranges of a blank followed by the text.  Places where tokens of
both sides end cut a text into groups; every token of one side is linked with
every token of the other side in its group.  Counting the documents of each
pair of ids takes one pass over written, packed links; the counts return to the
documents by a lookup for the most frequent pairs and by a join for all others.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import text_chunks
from wardline.session import materialize, ship_package

FREQUENT_PAIRS = 1 << 20  # at most so many pairs have their counts travel with the tasks: 16 bytes each
BIG_GROUP = 64  # links of a group from which equal tokens are counted before they are paired
SHIFT = 32  # a pair of ids is first id << SHIFT | second id
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


class ByteTokens:
    """The bytes of every id of a tokenizer, and their encoded texts as one array."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces])
        digits = [str(i).encode() for i in range(len(pieces))]
        width = max(map(len, digits)) + 1
        table = np.zeros((3, len(pieces), width), np.uint8)
        for k, mark in enumerate(b",|;"):
            table[k] = np.frombuffer(b"".join((d + bytes([mark])).ljust(width, b"\0") for d in digits), np.uint8).reshape(-1, width)
        self.labels = table  # an id in decimal with the mark after it

    def joined(self, ids: np.ndarray) -> np.ndarray:
        found = pc.take(self.pieces, pa.array(ids))
        return np.frombuffer(found.buffers()[2] or b"", np.uint8)[: int(self.sizes[ids].sum())]


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


# How byte-level definitions split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of which the two libraries may know different classes, and runs of blanks too long for a backtracking expression.
SLOW_TEXT = re.compile(r"[^\x00-\u024f\u2010-\u2027]|\s{5000}")


class ByteLevelSide(ByteTokens):
    """A byte-level definition.  Latin texts are encoded from its merge ranks, with equal results in a quarter of the time."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        of, parts = _byte_characters(), json.loads(definition)
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        super().__init__([bytes(of[c] for c in name) for name in names])
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(of[c] for c in name): i for name, i in parts["model"]["vocab"].items() if name not in special}
        splits_as_usual = parts["normalizer"] is None and parts["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if splits_as_usual else None

    def encode(self, texts: list[str]) -> list[list[int]]:
        texts = [" " + t for t in texts]
        slow = [i for i, t in enumerate(texts) if not self.fast or SLOW_TEXT.search(t)]
        others = iter(self.tokenizer.encode_batch_fast([texts[i] for i in slow], add_special_tokens=False))
        chosen = set(slow)
        return [next(others).ids if i in chosen else self.fast.encode_ordinary(t) for i, t in enumerate(texts)]


class PieceSide(ByteTokens):
    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(p.get_piece_size())
        super().__init__([bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode() for i in ids])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _sides(definition: str, model: bytes) -> tuple[ByteLevelSide, PieceSide]:
    return ByteLevelSide(definition), PieceSide(model)


def _tokens(side: ByteTokens, encoded: list[list[int]]) -> pd.DataFrame:
    """One row per token: its text, id and byte range, with all texts laid end to end."""
    ids = np.concatenate([np.asarray(e, np.int64) for e in encoded]) if encoded else np.zeros(0, np.int64)
    end = np.cumsum(side.sizes[ids])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(encoded)), [len(e) for e in encoded]), "id": ids, "start": end - side.sizes[ids], "end": end})


def _shared_ends(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Byte offsets where tokens of both sides end, from all overlapping pairs of tokens."""
    shared = np.zeros(int(a["end"].iloc[-1]) + 1, bool)
    for one, other in ((a, b), (b, a)):
        cover = pd.merge_asof(one[["doc", "start", "end"]], other[["doc", "start", "end"]].rename(columns={"end": "other_end"}), on="start", by="doc")
        shared[cover["end"].to_numpy()[(cover["end"] == cover["other_end"]).to_numpy()]] = True
    return np.flatnonzero(shared)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal sorted keys starts, and its length."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def _pair_up(group_a, id_a, times_a, group_b, id_b, times_b, n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every row of side a with every row of side b in its group: group, pair of ids, product of times."""
    per_b = np.bincount(group_b, minlength=n_groups)
    first_b = np.cumsum(per_b) - per_b
    width = per_b[group_a]
    left = np.repeat(np.arange(len(group_a)), width)
    right = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + first_b[group_a[left]]
    return group_a[left], id_a[left] << SHIFT | id_b[right], times_a[left] * times_b[right]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal ids of one group as one row with their number."""
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    starts, times = _runs(group << SHIFT | ids)
    return group[starts], ids[starts], times


def _labels(a: ByteTokens, b: ByteTokens, one: pd.DataFrame, two: pd.DataFrame, per_a: np.ndarray, per_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups as text, ``a1,a2|b1;a3|b2``, of all texts after another, and the byte length of each group."""
    group_a, group_b = one["group"].to_numpy(), two["group"].to_numpy()
    place_a = np.arange(len(one)) + (np.cumsum(per_b) - per_b)[group_a]
    place_b = np.arange(len(two)) + np.cumsum(per_a)[group_b]
    width = max(a.labels.shape[2], b.labels.shape[2])
    cells = np.zeros((len(one) + len(two), width), np.uint8)
    for side, rows, group, place, last in ((a, one, group_a, place_a, 1), (b, two, group_b, place_b, 2)):
        ends = np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
        cells[place, : side.labels.shape[2]] = side.labels[np.where(ends, last, 0), rows["id"].to_numpy()]
    used = cells != 0
    sizes = np.zeros(len(per_a), np.int64)
    for group, place in ((group_a, place_a), (group_b, place_b)):
        np.add.at(sizes, group, used[place].sum(1))
    return cells[used], sizes


def _align(texts: list[str], a: ByteTokens, b: ByteTokens) -> list[tuple]:
    """n_a, n_b, n_groups, n_links, digest, distinct pairs and their times, for every text."""
    encoded = [a.encode(texts), b.encode(texts)]
    results: list[tuple] = [(0, 0, 0, 0, "", [], [])] * len(texts)
    whole = []
    for i, text in enumerate(texts):
        source = np.frombuffer((" " + text).encode(), np.uint8)
        if text and all(np.array_equal(side.joined(np.asarray(e[i], np.int64)), source) for side, e in zip((a, b), encoded)):
            whole.append(i)
    if not whole:
        return results
    one, two = (_tokens(side, [e[i] for i in whole]) for side, e in zip((a, b), encoded))
    ends = _shared_ends(one, two)
    for side in (one, two):
        side["group"] = np.searchsorted(ends, side["end"].to_numpy())
    group_a, group_b, id_a, id_b = (x[c].to_numpy() for c in ("group", "id") for x in (one, two))
    per_a, per_b = (np.bincount(g, minlength=len(ends)) for g in (group_a, group_b))
    doc = np.zeros(len(ends), np.int64)
    doc[group_a] = one["doc"].to_numpy()
    links = per_a * per_b
    big = links >= BIG_GROUP
    parts = []
    for chosen, count in ((~big, lambda g, i: (g, i, np.ones(len(g), np.int64))), (big, _counted)):
        in_a, in_b = chosen[group_a], chosen[group_b]
        parts.append(_pair_up(*count(group_a[in_a], id_a[in_a]), *count(group_b[in_b], id_b[in_b]), len(ends)))
    group, pair, times = map(np.concatenate, zip(*parts))
    order = np.lexsort((pair, doc[group]))
    owner, pair, times = doc[group][order], pair[order], times[order]
    starts = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])]))
    times, pair = np.add.reduceat(times, starts), pair[starts]
    bounds = np.searchsorted(owner[starts], np.arange(len(whole) + 1))
    label, sizes = _labels(a, b, one, two, per_a, per_b)
    label_ends = np.cumsum(np.bincount(doc, sizes, minlength=len(whole))).astype(np.int64)
    counts = [np.bincount(x, w, minlength=len(whole)).astype(np.int64).tolist() for x, w in ((one["doc"], None), (two["doc"], None), (doc, None), (doc, links))]
    begin = 0
    for k, i in enumerate(whole):
        digest = hashlib.sha256(label[begin : label_ends[k] - 1].tobytes()).hexdigest()
        begin = label_ends[k]
        results[i] = (*(c[k] for c in counts), digest, pair[bounds[k] : bounds[k + 1]], times[bounds[k] : bounds[k + 1]])
    return results


def _aligned(batches: Iterator[pa.RecordBatch], definition: str, model: bytes) -> Iterator[pa.RecordBatch]:
    sides = _sides(definition, model)
    for batch in batches:
        for lo, hi, _, _ in text_chunks(batch.column(1), 1 << 20):
            rows = _align([t or "" for t in batch.column(1).slice(lo, hi - lo).to_pylist()], *sides)
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2)]
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo), *columns], names=[f.split()[0] for f in ALIGNED.split(", ")])


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Groups and links of every text under a byte-level tokenizer (a) and a piece model (b).

    Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` and the distinct linked ``pairs`` (id of a times 2 ** 32
    plus id of b) with their ``times``.  Null and empty texts, and those that
    either side can't give back byte by byte, have no tokens.  Every row is
    aligned, repeated ones too; further columns are ignored.  Both files are
    read by the driver and travel with the job.
    """
    ship_package(docs.sparkSession)
    with open(byte_level_file, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_file, "rb") as f:
        model = f.read()
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda it: _aligned(it, definition, model), ALIGNED)


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.record_batch([pa.array(pair), pa.array(n)], names=["pair", "n"])


def pair_documents(aligned: DataFrame) -> DataFrame:
    """For every pair of ids, in how many documents it is linked: ``pair``, ``n``."""
    return aligned.select("pairs").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _looked_up(batches: Iterator[pa.RecordBatch], known: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums over the pairs known here; all others are passed on."""
    for batch in batches:
        pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
        sizes = pc.list_value_length(batch.column("pairs")).to_numpy()
        row = np.repeat(np.arange(batch.num_rows), sizes)
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        hit = known[at] == pairs
        n = np.where(hit, counts[at], 0)
        sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
        np.add.at(sums[0], row, n * times)
        np.add.at(sums[1], row, np.where(hit & (n == best[pairs >> SHIFT]), times, 0))
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=batch.num_rows))]).astype(np.int32)
        rest = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x[~hit])) for x in (pairs, times)]
        yield pa.record_batch([batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), *rest], names=["row", "count_sum", "n_best", "pairs", "times"])


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """The pairs of the highest counts: as many powers of two, from above, as hold no more than ``most`` pairs."""
    size = F.length(F.bin("n"))
    taken, least = 0, 64
    for r in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += r["count"]
        if taken > most:
            break
        least = r["size"]
    return counts.filter(size >= least)


def rate_links(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to every aligned text how usual its links are.

    A link's count is the number of documents in which its pair of ids is
    linked.  ``count_sum`` adds the counts of all links up; ``n_best`` counts
    the links whose count is the highest of their first id, ties included.
    ``aligned`` is the result of ``align_tokens``; an empty table gives no rows.
    Up to ``frequent_pairs`` counts are looked up inside tasks, all others by a join.
    """
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = materialize(pair_documents(aligned), "token-pairs")
    best = counts.groupBy(F.shiftright("pair", SHIFT).alias("id")).agg(F.max("n").alias("best"))  # no more rows than the vocabulary
    highest = best.toPandas()
    size = int(highest["id"].max()) + 1 if len(highest) else 1
    table = np.zeros(size, np.int64)
    table[highest["id"].to_numpy(np.int64)] = highest["best"].to_numpy(np.int64)
    frequent = _frequent(counts, frequent_pairs).toPandas().sort_values("pair")
    known, n = frequent["pair"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)
    if not len(known):
        known, n = np.array([-1]), np.array([0])
    shared = aligned.sparkSession.sparkContext.broadcast((known, n, table))
    found = materialize(
        aligned.select("row", "pairs", "times").mapInArrow(lambda it: _looked_up(it, *shared.value), "row long, count_sum long, n_best long, pairs array<long>, times array<long>"),
        "rated-links",
    )
    rare = (
        found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
        .join(counts.withColumnRenamed("pair", "pairs"), "pairs")
        .join(F.broadcast(best), F.shiftright("pairs", SHIFT) == F.col("id"))
        .select("row", (F.col("n") * F.col("times")).alias("count_sum"), F.when(F.col("n") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"))
    )
    sums = found.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row").drop("row")
