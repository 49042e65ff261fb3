"""Near-duplicate texts by an exact size-aware Jaccard join of their word n-grams.

Light sets (few n-grams) enumerate their subsets of the sizes a linked partner can share; two sets with
a common subset are compared by its size alone. Heavy sets are found through inverted lists. A list is
kept only for the n-grams of a set's prefix: linked sets always share one there, in any fixed order of
all n-grams, so common ones go last and lists stay short. The boundary between light and heavy follows
from the number of subsets against the lists to scan.

Within a list no pairs are enumerated at first: each set is compared with its list's pivot. That links
nearly everything. Where sets of one list still lie in different components, the pairs closest by their
parity sketches are compared, and further ones until no possible link between two components is left
unchecked. All comparisons that decide a link use whole sets.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.anchors import Prefix, mix
from orderlens.llm.components import components
from orderlens.llm.repeats import word_bounds, word_codes
from orderlens.llm.tables import ROW, id_or_null, keyed_texts, only, stored, text_buffers, with_row_keys

#: An n-gram in this many sets goes to the end of the order; at most MOST_COMMON such n-grams are kept.
COMMON, MOST_COMMON = 20, 1 << 20
#: Work of scanning one inverted list against that of enumerating one subset.
LIST_COST = 8
#: Bits of every set's parity sketch, and of the second sketch that only sets of more n-grams have.
SKETCH, FINE = 1024, 1 << 14
#: Possible links reported per component at first, and how many times more in each further round.
CLOSEST, WIDER = 4, 256
PAIRS = "a long, b long"
#: Byte values with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Threshold:
    """Jaccard similarity of at least percent / 100, in whole numbers."""

    def __init__(self, percent: int):
        self.percent = percent
        self.light = max(n for n in range(1, 64) if self.subsets(n) <= LIST_COST * self.prefix(n))

    def least(self, n):
        """Fewest n-grams that a set of n shares with a linked one."""
        return -(-self.percent * n // 100)

    def prefix(self, n):
        """Leading n-grams of which one is shared with every linked set."""
        return n - self.least(n) + 1

    def subsets(self, n: int) -> int:
        return sum(comb(n, size) for size in range(self.least(n), n + 1))

    def linked(self, a, b, shared):
        return 100 * shared >= self.percent * (a + b - shared)


def _sort_each(values: np.ndarray, sizes: np.ndarray) -> None:
    """Sort each row's stretch of values in place."""
    ends = np.cumsum(sizes).tolist()
    for start, end in zip([0, *ends[:-1]], ends):
        values[start:end].sort()


def sets_of(column: pa.Array, gram: int):
    """Slices of a text column as (first row, sizes, owner row and n-gram hash of each distinct n-gram, sorted)."""
    for row, data, offsets in text_buffers(column):
        data = LOWER[data]
        begins, ends = word_bounds(data, offsets)
        codes, bounds = word_codes(data, begins, ends), np.searchsorted(begins, offsets)
        prefix, counts = Prefix(codes), np.diff(bounds)
        per_row = np.where(counts > 0, np.maximum(counts - gram + 1, 1), 0)
        owner = np.repeat(np.arange(len(counts)), per_row)
        start = bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
        hashes = prefix.spans(start, np.minimum(start + gram, bounds[owner + 1]))
        _sort_each(hashes, per_row)
        new = np.ones(len(owner), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        owner, hashes = owner[new], hashes[new]
        yield row, np.bincount(owner, minlength=len(counts)), owner, hashes


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum modulo 2**64 of each row's values."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _rows(names: list[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _sketches(sizes: np.ndarray, owner: np.ndarray, hashes: np.ndarray, bits: int) -> list[bytes]:
    """Bit i of a set's sketch is the parity of its n-grams whose hash ends in i; n-grams that two sets share cancel out."""
    odd = np.bincount(owner * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=len(sizes) * bits) & 1
    return [row.tobytes() for row in np.packbits(odd.astype(bool).reshape(len(sizes), bits), axis=1)]


def _bits(sketches: pa.Array | pa.ChunkedArray, bits: int = SKETCH) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, bits // 64)


def _profile(gram: int):
    """Per text (id, n, two digests of its set, sketches); and (null id, count, n-gram) for n-grams that a task sees repeatedly."""
    names = ["id", "n", "d1", "d2", "sketch", "fine"]

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            seen = []
            for row, sizes, owner, hashes in sets_of(batch.column(1), gram):
                digests = [_sums(mix(hashes ^ np.uint64(salt)), sizes).view(np.int64) for salt in (1, 2)]
                fine: list[bytes | None] = [None] * len(sizes)
                for at, end in zip(np.flatnonzero(sizes > SKETCH), np.cumsum(sizes)[sizes > SKETCH]):
                    own = hashes[end - sizes[at] : end]
                    fine[at] = _sketches(sizes[at : at + 1], np.zeros(len(own), np.int64), own, FINE)[0]
                sketches = _sketches(sizes, owner, hashes, SKETCH)
                yield _rows(names, ids[row : row + len(sizes)], sizes.astype(np.int32), *digests, pa.array(sketches, pa.binary()), pa.array(fine, pa.binary()))
                seen.append(hashes)
            if seen:
                hashes = np.sort(np.concatenate(seen))
                hashes, counts = np.unique(hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True)
                none = pa.nulls(len(hashes), pa.int64())
                yield _rows(names, none, (counts + 1).astype(np.int32), hashes.view(np.int64), none, *[pa.nulls(len(hashes), pa.binary())] * 2)

    return run


def _postings(gram: int, limit: Threshold, common):
    """(key, id, n, size): prefix n-grams of heavy sets with size 0, and subsets of light ones with their size."""

    def run(batches):
        last, seen = common.value, set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, sizes, owner, hashes in sets_of(batch.column(1), gram):
                fresh = np.zeros(len(sizes), bool)
                for at, digest in enumerate(zip(_sums(mix(hashes ^ np.uint64(1)), sizes).tolist(), _sums(mix(hashes ^ np.uint64(2)), sizes).tolist())):
                    if sizes[at] and digest not in seen:  # one of several equal sets stands for all
                        seen.add(digest)
                        fresh[at] = True
                often = np.zeros(len(hashes), bool)
                if len(last):
                    often = last[np.minimum(np.searchsorted(last, hashes), len(last) - 1)] == hashes
                ordered = (hashes >> np.uint64(1)) | (often.astype(np.uint64) << np.uint64(63))  # common ones last
                _sort_each(ordered, sizes)
                rank = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                keep = (fresh & (sizes > limit.light))[owner] & (rank < limit.prefix(sizes)[owner])
                key, who = ordered[keep], owner[keep]
                yield _rows(["key", "id", "n", "size"], key.view(np.int64), ids[row + who], sizes[who].astype(np.int32), np.zeros(len(who), np.int32))
                ends = np.cumsum(sizes)
                for at in np.flatnonzero(fresh & (limit.least(sizes) <= limit.light)):
                    parts = mix(hashes[ends[at] - sizes[at] : ends[at]]).tolist()
                    keys = [(sum(c) & (2**64 - 1), size) for size in range(limit.least(len(parts)), min(limit.light, len(parts)) + 1) for c in combinations(parts, size)]
                    key, size = np.array([k for k, _ in keys], np.uint64), np.array([s for _, s in keys], np.int32)
                    yield _rows(["key", "id", "n", "size"], mix(key + size.astype(np.uint64)).view(np.int64), np.full(len(keys), ids[row + at]), np.full(len(keys), sizes[at], np.int32), size)

    return run


def _scan(limit: Threshold):
    """Pairs to compare or (proven) linked, and the members (key, id) of lists in which more pairs are possible.

    Near copies share most n-grams and so meet in many lists with the same members. The key of a list that is
    left over is a hash of its members, which makes one list of them.
    """

    def run(batches):
        columns = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if not columns:
            return
        key, ids, n, size = (np.concatenate(c) for c in zip(*columns))
        order = np.lexsort((ids, n, size, key))
        key, ids, n, size = key[order], ids[order], n[order], size[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (size[1:] != size[:-1])
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(key)))
        many = np.repeat(counts > 1, counts)
        key, ids, n, size = key[many], ids[many], n[many], size[many]
        counts = counts[counts > 1]
        first = np.cumsum(counts) - counts
        # The pivot is the smallest set; sets too large for it follow the first of their own size band.
        pivot, group = np.repeat(first, counts), np.repeat(np.arange(len(counts)), counts)
        while True:
            far = (size == 0) & (limit.least(n) > n[pivot])
            if not far.any():
                break
            at = np.flatnonzero(far)
            lead = at[np.append(True, group[at][1:] != group[at][:-1])]
            pivot[at] = np.repeat(lead, np.diff(np.append(np.searchsorted(at, lead), len(at))))
        other = pivot != np.arange(len(pivot))
        light = other & (size > 0) & limit.linked(n, n[pivot], size)
        for chosen, proven in ((light, True), (other & (size == 0), False)):
            pairs = np.unique(np.stack([ids[pivot[chosen]], ids[chosen]]), axis=1) if chosen.any() else np.zeros((2, 0), np.int64)
            yield _rows(["a", "b", "kind"], pairs[0], pairs[1], np.full(pairs.shape[1], int(proven), np.int32))
        rest = np.repeat(counts > 2, counts) & (size == 0)
        sums = np.add.reduceat(mix(ids.view(np.uint64)), first) if len(first) else np.zeros(0, np.uint64)
        members = np.unique(np.stack([np.repeat(mix(sums), counts)[rest].view(np.int64), ids[rest]]), axis=1)
        yield _rows(["a", "b", "kind"], members[0], members[1], np.full(members.shape[1], 2, np.int32))

    return run


def _compare(gram: int, limit: Threshold):
    """Which pairs (a, b, text_a, text_b) are linked, by their whole sets."""

    def run(batches):
        for batch in batches:
            sides = []
            for column in (batch.column(2), batch.column(3)):
                parts = [(sizes, hashes) for _, sizes, _, hashes in sets_of(column, gram)]
                sides.append([s for sizes, hashes in parts for s in np.split(hashes, np.cumsum(sizes)[:-1])])
            linked = []
            for left, right in zip(*sides):
                both = np.concatenate([left, right])
                both.sort()
                linked.append(bool(limit.linked(len(left), len(right), np.count_nonzero(both[1:] == both[:-1]))))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _possible(limit: Threshold, apart, total):
    """Whether sets with `total` n-grams together can be linked if their sketches differ in `apart` bits.

    Linked sets differ in at most total * (100 - p) / (100 + p) n-grams, and each of them flips one bit.
    """
    return apart * (100 + limit.percent) <= total * (100 - limit.percent)


def _likely(limit: Threshold):
    """The pairs (a, b, total, sketch_a, sketch_b, fine_a, fine_b) that the sketches don't rule out."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                apart = np.bitwise_count(_bits(batch.column(3)) ^ _bits(batch.column(4))).sum(axis=1, dtype=np.int64)
                both = pa.compute.and_(batch.column(5).is_valid(), batch.column(6).is_valid())
                left, right = (_bits(batch.column(c).filter(both), FINE) for c in (5, 6))
                at = np.flatnonzero(both.to_numpy(zero_copy_only=False))
                apart[at] = np.maximum(apart[at], np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64))
                yield batch.select(["a", "b"]).filter(pa.array(_possible(limit, apart, batch.column(2).to_numpy().astype(np.int64))))

    return run


def _closest(rows: np.ndarray, most: int) -> tuple[np.ndarray, bool]:
    """Of rows (component, component, distance, a, b) those among the `most` closest of either component; whether any were left out."""
    rows = np.unique(rows, axis=0)
    keep = np.zeros(len(rows), bool)
    for side in (0, 1):
        order = np.lexsort((rows[:, 4], rows[:, 3], rows[:, 2], rows[:, side]))
        label = rows[order, side]
        keep[order[np.arange(len(rows)) - np.searchsorted(label, label) < most]] = True
    return rows[keep], not keep.all()


def _cross_pairs(limit: Threshold, most: int):
    """The closest possible links (a, b) between components that meet in a list; a row of nulls if there are more."""

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("key", "ascending"), ("n", "ascending")]).combine_chunks()
        key, ids, n, label = (table.column(c).to_numpy().astype(np.int64) for c in ("key", "id", "n", "component"))
        bits = _bits(table.column("sketch"))
        best, more, held = np.zeros((0, 5), np.int64), False, []
        left, step = np.arange(len(key)), 0
        while True:  # every row with the one `step` places on in its list
            step += 1
            left = left[left + step < len(key)]
            left = left[(key[left + step] == key[left]) & (limit.least(n[left + step]) <= n[left])]
            if len(left):
                one = left[label[left] != label[left + step]]
                two = one + step
                apart = np.bitwise_count(bits[one] ^ bits[two]).sum(axis=1, dtype=np.int64)
                close = _possible(limit, apart, n[one] + n[two])
                one, two, apart = one[close], two[close], apart[close]
                share = apart * 1000 // (n[one] + n[two])
                held.append(np.stack([np.minimum(label[one], label[two]), np.maximum(label[one], label[two]), share, np.minimum(ids[one], ids[two]), np.maximum(ids[one], ids[two])], axis=1))
            if held and (not len(left) or sum(map(len, held)) > 1 << 18):
                best, cut = _closest(np.concatenate([best, *held]), most)
                more, held = more or cut, []
            if not len(left):
                break
        yield _rows(["a", "b"], best[:, 3], best[:, 4])
        if more:
            yield _rows(["a", "b"], pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()))

    return run


def _groups(texts: DataFrame, gram: int, percent: int) -> DataFrame:
    """(id, n_shingles, component_id) of every row of texts(id, text), whose equal ids have equal texts."""
    limit, context = Threshold(percent), texts.sparkSession.sparkContext
    profile = stored(texts.mapInArrow(_profile(gram), "id long, n int, d1 long, d2 long, sketch binary, fine binary"))
    often = profile.where("d2 is null").groupBy("d1").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
    often = often.orderBy(F.desc("n"), "d1").limit(MOST_COMMON).select("d1").toArrow().column(0).to_numpy().astype(np.int64)
    common = context.broadcast(np.sort(often.view(np.uint64)))

    sets = profile.where("d2 is not null")
    equal = sets.where("n > 0").groupBy("d1", "d2").agg(F.min("id").alias("a"))
    copies = sets.join(equal, ["d1", "d2"]).select("a", F.col("id").alias("b"))

    found = stored(texts.mapInArrow(_postings(gram, limit, common), "key long, id long, n int, size int").repartition("key").mapInArrow(_scan(limit), f"{PAIRS}, kind int"))
    proven, pairs, lists = (found.where(F.col("kind") == kind).drop("kind").distinct() for kind in (1, 0, 2))
    pairs = stored(pairs)

    def sketches(ids: DataFrame, *columns: str) -> DataFrame:
        return only(sets.select("id", "n", *columns), stored(ids.distinct()), "left_semi").dropDuplicates(["id"])

    def verified(pairs: DataFrame) -> DataFrame:
        """The linked ones among pairs(a, b): sketches first, then the texts of those they leave."""
        both = stored(sketches(pairs.select(F.explode(F.array("a", "b")).alias("id")), "sketch", "fine"))
        side = lambda c: both.select(*(F.col(x).alias(c if x == "id" else f"{x}_{c}") for x in both.columns))
        pairs = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.expr("n_a + n_b"), "sketch_a", "sketch_b", "fine_a", "fine_b")
        pairs = stored(pairs.mapInArrow(_likely(limit), PAIRS))
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        kept = stored(only(texts, wanted, "left_semi").dropDuplicates(["id"]))
        left, right = (kept.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
        return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_compare(gram, limit), PAIRS)

    labels, most, checked = components(proven.unionByName(copies).unionByName(verified(pairs))), CLOSEST, pairs
    lists = lists.select(F.col("a").alias("key"), F.col("b").alias("id"))
    while True:
        # Lists that still hold several components: their closest pairs first, more if those don't settle it.
        members = lists.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
        open_lists = members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
        members = stored(members.join(open_lists, "key"))
        meeting = members.join(sketches(members.select("id"), "sketch"), "id").select("key", "id", "n", "component", "sketch")
        crossing = stored(meeting.repartition("key").mapInArrow(_cross_pairs(limit, most), PAIRS).distinct())
        fresh = stored(crossing.where("a is not null").join(checked, ["a", "b"], "left_anti"))
        if not fresh.isEmpty():
            links, checked = stored(verified(fresh)), checked.unionByName(fresh)
            if not links.isEmpty():
                labels = components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links))
        if crossing.where("a is null").isEmpty():
            break
        most, lists = most * WIDER, members.drop("component")
    return sets.join(labels, "id", "left").select("id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _groups_by_shared_ids(texts: DataFrame, gram: int, percent: int) -> DataFrame:
    """_groups for ids that stand on several texts: each text is grouped under a key of its own, then ids join the groups of their texts."""
    texts = texts.withColumn("key", F.xxhash64("id", "text"))
    groups = _groups(texts.select(F.col("key").alias("id"), "text"), gram, percent).dropDuplicates(["id"]).withColumnRenamed("id", "key")
    rows = stored(texts.select("id", "key").join(groups, "key").drop("key"))
    first = rows.groupBy("component_id").agg(F.min("id").alias("b"))
    labels = components(rows.join(first, "component_id").select(F.col("id").alias("a"), "b"))
    return rows.drop("component_id").join(labels, "id", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = 5, percent: int = 75) -> DataFrame:
    """Group texts whose sets of distinct `gram`-word shingles have a Jaccard similarity of percent / 100 or more.

    Words stand between ASCII white space and A-Z count as a-z; a text with fewer words is one shingle.
    Returns one row per document: id, n_shingles, component_id, the smallest id reachable by links,
    itself included. Copies share a component without being paired with each other. Null and wordless
    texts are linked with nothing. Rows that share an id are one node with the links of all; rows without
    an id stand for one node that comes first, and component_id is null where it is the smallest.
    """
    texts = keyed_texts(docs, id_col, text_col)
    unique = texts.groupBy("id").count().where("count > 1").isEmpty()
    out = (_groups if unique else _groups_by_shared_ids)(texts, gram, percent)
    return out.select(id_or_null().alias("id"), "n_shingles", id_or_null("component_id").alias("component_id"))


def near_duplicates_report(spark, sf_dir: str) -> DataFrame:
    """Per row of `documents`: size of its shingle set and the near-duplicate group it belongs to."""
    return near_duplicate_components(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")


def one_of_each_group(spark, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the first by id, unchanged.

    Every row is judged on its own, so one stays also where copies share an id or have none.
    """
    rows = with_row_keys(docs)
    groups = near_duplicate_components(rows, id_col=ROW)
    copies = stored(groups.where("not id <=> component_id").select(F.col("id").alias(ROW)))
    return only(rows, copies, "left_anti").drop(ROW)
