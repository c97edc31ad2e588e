"""Near-duplicate documents by bottom-k sketches of one hash function.

A document's sketch holds the least hashes among its word shingles.  Two alike
documents keep mostly the same values, so some neighbouring pair of values
stands in both; inverted lists of such pairs bring candidates together.
Candidates are dropped when the least values of both sketches together show too
small an overlap; the others are confirmed on their whole shingle sets, and
links are joined into groups.

Shingles that many documents have make no pairs, so that common passages don't
fill the lists.  Documents that consist of them by half or more may share no
pair.  They are also listed by single values, rare ones first, as many as two
linked documents can't all differ in.  In a short list every two documents are compared; in a
longer one, which near copies of one text fill, all are first compared with a
few of its documents, which joins most of the group.  What a long list then
still holds of other groups is compared with all of the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import LOWER, binary_array, ngram_hashes, range_hashes, text_chunks, word_hashes, words
from wardline.session import materialize, ship_package

SKETCH = 48
COMMON_SHARE = 1 / 200
SHORT_LIST = 8
LEAST_ESTIMATE = 0.5  # of the united sketch; documents 80 % alike fall below it once in a million
SIGNATURE_DISTANCE = 20  # bits of 64; documents 80 % alike differ in 6 on average, and in over 20 once in a million
SPLIT_LIST = 2000
COUNTED_AT_ONCE = 4_000_000
LAST = np.uint64(1 << 63)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row in ascending order, and where each row's begin (one more at the end)."""
    starts, ends, rows = words(LOWER[data], offsets)
    hashes = word_hashes(LOWER[data], starts, ends)
    found, at = ngram_hashes(hashes, rows, size)
    of = rows[at]
    first = np.searchsorted(rows, np.arange(len(offsets)))
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    found, of = np.append(found, range_hashes(hashes, first[few], first[few + 1])), np.append(of, few)
    order = np.lexsort((found, of))
    found, of = found[order], of[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
    return found[new], np.searchsorted(of[new], np.arange(len(offsets)))


def _frequent(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Counts of shingles that a stretch of documents often has."""

    def counted(sets: list[np.ndarray], docs: int) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        use = counts >= max(2, COMMON_SHARE * docs / 4)
        return pa.record_batch([pa.array(values[use].view(np.int64)), pa.array(counts[use])], names=["shingle", "n"])

    sets, docs = [], 0
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(0)):
            sets.append(shingle_sets(data, offsets, size)[0])
            docs += hi - lo
            if sum(map(len, sets)) >= COUNTED_AT_ONCE:
                yield counted(sets, docs)
                sets, docs = [], 0
    if sets:
        yield counted(sets, docs)


def signatures(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """64 bits per row: one bit of the least hash in each of 64 bins.  ``values`` ascend within a row."""
    bits = np.zeros((n_rows, 64), np.uint8)
    # Of several values for one cell the last assigned stays, so go from the greatest to the least.
    bits[rows[::-1], (values[::-1] & np.uint64(63)).astype(np.int64)] = (values[::-1] >> np.uint64(6)) & np.uint64(1)
    return np.packbits(bits, axis=1).view(np.int64).ravel()


def parities(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """256 bits per row, as four numbers: whether the row has an odd number of hashes in each of 256 bins.

    Every bit in which two rows differ takes a shingle that only one of them has.
    """
    bins = ((values >> np.uint64(12)) & np.uint64(255)).astype(np.int64)
    odd = np.bincount(rows * 256 + bins, minlength=n_rows * 256).astype(np.uint8) & 1
    return np.packbits(odd.reshape(n_rows, 256), axis=1).view(np.int64).ravel()


def _may_link(x: str, y: str, percent: int) -> str:
    """False where sizes or parities rule out a link, or signatures make one all but impossible."""
    apart = " + ".join(f"bit_count({x}.parity[{i}] ^ {y}.parity[{i}])" for i in range(4))
    return f"""100 * least({x}.n_shingles, {y}.n_shingles) >= {percent} * greatest({x}.n_shingles, {y}.n_shingles)
        and {100 + percent} * ({apart}) <= {100 - percent} * ({x}.n_shingles + {y}.n_shingles)
        and bit_count({x}.signature ^ {y}.signature) <= {SIGNATURE_DISTANCE}"""


def _sketched(batches: Iterator[pa.RecordBatch], size: int, common: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(1)):
            values, at = shingle_sets(data, offsets, size)
            n = np.diff(at)
            rows = np.repeat(np.arange(hi - lo), n)
            near = np.minimum(np.searchsorted(common, values), max(len(common) - 1, 0))
            is_common = common[near] == values if len(common) else np.zeros(len(values), bool)
            rare = n - np.bincount(rows[is_common], minlength=hi - lo)
            ranked = (values >> np.uint64(1)) | (is_common * LAST)
            ordered = values[np.lexsort((ranked, rows))]
            place = np.arange(len(values)) - at[rows]
            pair = np.flatnonzero(place + 1 < np.minimum(SKETCH, rare)[rows])
            # Linked documents with more rare shingles than this have two neighbouring ones in common.
            few_rare = (2 * rare <= n + 2) & (n > 3)
            single = np.flatnonzero(few_rare[rows] & (place <= ((100 - percent) * n // 100)[rows]))
            begin = np.concatenate([pair, single])
            end = np.concatenate([pair + 2, single + 1])
            by_row = np.argsort(rows[begin], kind="stable")
            keys = range_hashes(ordered, begin[by_row], end[by_row])
            bounds = np.searchsorted(rows[begin[by_row]], np.arange(hi - lo + 1)).astype(np.int32)
            first = np.flatnonzero(place < SKETCH)
            sketch = ((values[first] >> np.uint64(32)).astype(np.int64) - (1 << 31)).astype(np.int32)
            sketch_bounds = np.searchsorted(rows[first], np.arange(hi - lo + 1)).astype(np.int32)
            digest = np.zeros(hi - lo, np.uint64)
            some = np.flatnonzero(n)
            digest[some] = range_hashes(values, at[some], at[some + 1])
            least = np.zeros(hi - lo, np.uint64)
            least[some] = values[at[some]]
            yield pa.record_batch(
                [
                    batch.column(0).slice(lo, hi - lo),
                    pa.array(n),
                    pa.array(rare),
                    pa.array(digest.view(np.int64)),
                    pa.array(least.view(np.int64)),
                    pa.array(signatures(values, rows, hi - lo)),
                    pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * 4), pa.array(parities(values, rows, hi - lo))),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(sketch_bounds), pa.array(sketch)),
                ],
                names=["doc_id", "n_shingles", "n_rare", "digest", "least", "signature", "parity", "keys", "sketch"],
            )


def _packed_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_chunks(batch.column(1)):
            values, at = shingle_sets(data, offsets, size)
            yield pa.record_batch([batch.column(0).slice(lo, hi - lo), binary_array(values.view(np.uint8), at * 8)], names=["doc_id", "shingles"])


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.concatenate([x, y])
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            keep[i] = 100 * shared >= percent * (len(both) - shared)
        yield pa.record_batch(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep))


def connected(links: DataFrame) -> DataFrame:
    """Groups of linked ids: ``id`` and ``root``, the smallest id of its group, for every id but the roots.

    Alternates large-star and small-star steps, each written to the work
    folder, until nothing changes.
    """
    edges, before = links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).filter("id != root").distinct(), None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.col("id")).alias("least"))
        large = both.join(least, "id").filter("root > id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        down = large.groupBy("id").agg(F.min("root").alias("least"))
        small = large.join(down, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).filter("id != root")
        edges = materialize(small.unionByName(down.withColumnRenamed("least", "root")).distinct(), "groups")
        now = edges.agg(F.count("*"), F.sum(F.hash("id", "root").cast("long"))).first()
        if now == before:
            return edges
        before = now


def _between_groups(lists: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of one list but different groups that may be linked.

    The lists of near copies mostly begin with the same document.  Lists with
    one first document are united, so that two documents meet once and not in
    each list they share.  At least one of two documents in different groups is
    outside the united list's main group, so only those outside it are compared
    with the whole list.
    """
    about = ["n_shingles", "signature", "parity"]
    entries = lists.groupBy(F.col("heads")[0].alias("key"), "doc_id").agg(*(F.first(c).alias(c) for c in about))
    entries = entries.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    entries = materialize(entries, "united-lists")
    sizes = entries.groupBy("key", "root").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("length"), F.count("*").alias("groups")).filter("groups > 1")
    entries = entries.join(mixed.drop("groups"), "key").withColumn("parts", F.ceil(F.col("length") / SPLIT_LIST))
    outside = entries.filter("root != main").withColumn("part", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int"))))
    everyone = entries.withColumn("part", F.pmod(F.hash("doc_id"), F.col("parts")).cast("int"))
    alike = f"""x.key = y.key and x.part = y.part and x.root != y.root and (x.doc_id < y.doc_id or y.root = y.main)
        and {_may_link("x", "y", percent)}"""
    found = outside.alias("x").join(everyone.alias("y"), F.expr(alike))
    return found.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose distinct word shingles overlap by at least ``percent`` of their union (80 or more).

    Words are what stands between blanks, A-Z in lower case; a text of fewer
    words than ``shingle`` has its whole sequence as one shingle.  Returns, per
    row with a doc_id, doc_id, n_shingles, component_id (the smallest doc_id
    that links lead to, itself included) and kept (whether it is that one).
    Null and empty texts have no shingles and link with nothing.
    """
    ship_package(docs.sparkSession)
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    least_count = F.sum("n") >= COMMON_SHARE * docs.count()
    counts = docs.select("text").mapInArrow(lambda it: _frequent(it, shingle), "shingle long, n long").groupBy("shingle").agg(least_count.alias("common"))
    # No more than the mean set size / COMMON_SHARE.
    common = np.sort(np.array([r.shingle for r in counts.filter("common").select("shingle").collect()], np.int64).view(np.uint64))
    columns = "doc_id long, n_shingles long, n_rare long, digest long, least long, signature long, parity array<long>, keys array<long>, sketch array<int>"
    sketches = docs.mapInArrow(lambda it: _sketched(it, shingle, common, percent), columns)
    sketches = materialize(sketches, "sketches")

    # Equal sets are one class, for which its smallest id stands.
    same = ["n_shingles", "digest", "least"]
    classes = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = sketches.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    entries = firsts.select("doc_id", "n_shingles", "n_rare", "signature", "parity", F.explode("keys").alias("key")).repartition("key")
    # Of a list's documents: the smallest id, the one with the least text of its own, and two at random.
    heads = F.array_distinct(F.array(F.min("doc_id"), F.min_by("doc_id", "n_rare"), *(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in (1, 2))))
    lists = entries.groupBy("key").agg(F.count("*").alias("length"), heads.alias("heads")).filter("length > 1")
    lists = materialize(entries.join(lists, "key").drop("n_rare"), "sketch-lists")
    short = lists.filter(F.col("length") <= SHORT_LIST).drop("length", "heads")
    every_two = short.alias("x").join(short.alias("y"), F.expr(f"x.key = y.key and x.doc_id < y.doc_id and {_may_link('x', 'y', percent)}"))
    with_heads = lists.filter(F.col("length") > SHORT_LIST).select("doc_id", F.explode("heads").alias("head")).filter("doc_id != head")
    pairs = every_two.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).unionByName(with_heads.select(F.least("doc_id", "head").alias("a"), F.greatest("doc_id", "head").alias("b"))).distinct()

    sources = docs.dropDuplicates(["doc_id"]) if sketches.count() > sketches.select("doc_id").distinct().count() else docs

    def confirmed(pairs: DataFrame) -> DataFrame:
        # Of the least values of both sets together, those in both tell the overlap.
        a, b = (sketches.select(F.col("doc_id").alias(n), F.struct("n_shingles", "signature", "parity", "sketch").alias(f"{n}_is")) for n in ("a", "b"))
        size = "least(size(a_is.sketch), size(b_is.sketch))"
        united = f"slice(array_sort(array_union(a_is.sketch, b_is.sketch)), 1, {size})"
        overlap = F.expr(f"size(array_intersect({united}, array_intersect(a_is.sketch, b_is.sketch))) >= {LEAST_ESTIMATE} * {size}")
        likely = materialize(pairs.join(a, "a").join(b, "b").filter(_may_link("a_is", "b_is", percent)).filter(overlap).select("a", "b").distinct(), "likely-pairs")
        compared = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = sources.join(compared, "doc_id", "left_semi").mapInArrow(lambda it: _packed_sets(it, shingle), "doc_id long, shingles binary")
        sets = materialize(sets, "shingle-sets")
        a, b = (sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"{n}_set")) for n in ("a", "b"))
        links = likely.join(a, "a").join(b, "b").select("a", "b", "a_set", "b_set").mapInArrow(lambda it: _confirmed(it, percent), "a long, b long")
        return materialize(links, "links")

    links = confirmed(pairs)
    groups = connected(links)
    missed = materialize(_between_groups(lists.filter(F.col("length") > SHORT_LIST), groups, percent), "pairs-between-groups")
    if not missed.isEmpty():
        groups = connected(groups.select(F.col("id").alias("a"), F.col("root").alias("b")).unionByName(confirmed(missed)))

    members = sketches.join(classes, same, "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    found = members.join(groups.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("root", "first")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
