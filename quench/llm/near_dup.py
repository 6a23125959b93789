"""Near-duplicate documents by min-max hashing.

Each hash function orders a document's word shingles once, and both ends of the
order, the minimum and the maximum, enter the signature, so that half as many
functions fill it.  Documents that agree on all values of a band share a bucket.

Documents with equal shingle sets are one class from the start.  Each bucket
then compares its members with one of them only, its centre, on the full sets.
Bands choose among several centres, so that in a large group of near copies
nearly every member meets one that it is linked with.  Members that this leaves
in different components are compared with each other only where a link is possible
by the distances to their centre, as Jaccard distances obey the triangle
inequality, by their signatures, of which a few bits a value are kept, and by
their parity maps.  A parity map has a bit for each place that shingles are hashed
to, set if their number there is odd.  Where two maps differ, a shingle is in one
of the texts only, so they never part linked texts, and in texts of up to some
thousand words they count nearly all such shingles.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quench.llm import words as w
from quench.llm.components import components
from quench.llm.frames import add_columns, stored

#: Bands, and the hash functions of each, which give two values: documents at a similarity of 0.8 miss all bands with a
#: chance of 2 in 100,000, and a passage of half their length fills a band of one document in 256.
BANDS, FUNCTIONS = 60, 4
#: Orders of documents by which bands choose their centres.
CENTRES = 6
#: Values of a signature, and the standard deviations by which those of linked documents may agree less than expected:
#: a link fails with a chance of a few in a billion.
VALUES, DEVIATIONS = 2 * FUNCTIONS * BANDS, 6
#: Bits kept of each value: two different shingles agree in all of them once in 16 times.
BITS = 4
#: Places of a parity map.
PLACES = 2048
#: Members of a bucket that are paired under one key; larger buckets are cut into blocks.
BLOCK = 1024
#: Columns of a text's fingerprint.
FINGERPRINTS = "n long, x long, y long, bands array<long>, sketch array<long>, parity array<long>"
#: Odd factors that order the upper halves of the shingle hashes; 32 bits take half the time of 64.
FACTORS = (w.mix(np.arange(1, FUNCTIONS * BANDS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _fingerprints(size: int):
    """Set size, set identity, band keys, signature bits and parity map of each text."""

    def run(texts: pa.Array) -> list:
        hashes, owner, _ = w.windows(w.find(texts, w.TEXT_WORDS, lower=True), size)
        once = ~w.same(w.within(hashes, owner))[1]
        hashes, owner = hashes[once], owner[once]
        counts = np.bincount(owner, minlength=len(texts))
        full = np.flatnonzero(counts)
        starts = (np.cumsum(counts) - counts)[full]
        identity = np.zeros((len(texts), 2), np.uint64)
        keys = np.zeros((len(full), BANDS), np.uint64)
        bits = np.zeros((len(texts), BITS, -(-VALUES // 64) * 64), bool)
        if len(full):
            identity[full, 0] = np.add.reduceat(hashes, starts)
            identity[full, 1] = np.add.reduceat(w.mix(hashes ^ np.uint64(w.BASE)), starts)
            half = (hashes >> np.uint64(32)).astype(np.uint32)
            order = np.empty_like(half)
            for k, factor in enumerate(FACTORS):
                np.multiply(half, factor, out=order)
                for at, end in enumerate((np.minimum, np.maximum)):
                    value = w.mix(end.reduceat(order, starts).astype(np.uint64))
                    keys[:, k // FUNCTIONS] = w.mix(keys[:, k // FUNCTIONS] * np.uint64(w.BASE) + value)
                    for plane in range(BITS):
                        bits[full, plane, 2 * k + at] = value >> np.uint64(plane) & np.uint64(1)
            keys = w.mix(keys + np.arange(BANDS, dtype=np.uint64))
        stops = np.concatenate([[0], np.cumsum((counts > 0) * BANDS)])
        bands = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(keys.ravel().view(np.int64)))
        odd = np.zeros(len(texts) * PLACES, np.uint8)
        np.add.at(odd, owner * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64), 1)
        identities = (pa.array(identity[:, i].copy().view(np.int64)) for i in (0, 1))
        return [pa.array(counts, pa.int64()), *identities, bands, _packed(bits), _packed(odd.reshape(len(texts), -1) & 1)]

    return run


def _packed(bits: np.ndarray) -> pa.Array:
    """The bits of each text as a list of 64-bit integers."""
    longs = np.packbits(bits, axis=-1).reshape(len(bits), -1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(bits) + 1) * longs.shape[1], pa.int32()), pa.array(longs.ravel()))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the signature bits in columns ``a`` and ``b`` leave a similarity of ``percent`` possible."""
    longs = -(-VALUES // 64)
    planes = lambda k: (F.col(a)[at].bitwiseXOR(F.col(b)[at]) for at in range(k, BITS * longs, longs))
    differ = [F.bit_count(reduce(Column.bitwiseOR, planes(k))) for k in range(longs)]
    chance = (1 - percent / 100) * (1 - 0.5**BITS)
    return reduce(add, differ) <= VALUES * chance + DEVIATIONS * (VALUES * chance * (1 - chance)) ** 0.5


def _may_share(a: str, b: str, sizes: Column, percent: int) -> Column:
    """Whether the parity maps ``a`` and ``b`` of texts with ``sizes`` shingles in all leave a similarity of ``percent`` possible."""
    apart = reduce(add, (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(PLACES // 64)))
    return apart * (100 + percent) <= sizes * (100 - percent)


def _pair_up(place: DataFrame, far: DataFrame) -> DataFrame:
    """Rows of ``place`` and ``far`` (with b for a) of the same band, joined by blocks so that no task gets a whole large band."""
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = lambda member: F.pmod(F.xxhash64(member), "blocks").cast("int")
    left = place.select("*", own("a").alias("i"), F.explode(every).alias("j")).drop("blocks")
    right = far.select("*", F.explode(every).alias("i"), own("b").alias("j")).drop("blocks")
    return left.join(right, ["band", "i", "j"])


def _compare(pairs: DataFrame, documents: DataFrame, size: int) -> DataFrame:
    """``pairs`` (a, b) with the numbers of shingles that both texts have and that either has."""
    texts = documents.select("id", "text")
    both = (
        pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
        .join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    )

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                sets = []
                for name in ("text_a", "text_b"):
                    hashes, owner, _ = w.windows(w.find(part.column(name), w.TEXT_WORDS, lower=True), size)
                    key = w.within(hashes, owner)
                    once = ~w.same(key)[1]
                    sets.append((key[once], owner[once]))
                (key_a, owner_a), (key_b, owner_b) = sets
                sizes = np.bincount(owner_a, minlength=len(part)) + np.bincount(owner_b, minlength=len(part))
                shared = np.bincount(owner_a[np.isin(key_a, key_b)], minlength=len(part))
                made = [pa.array(x, pa.int64()) for x in (shared, sizes - shared)]
                names = ["a", "b", "shared", "either"]
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), *made], names)

    return both.mapInArrow(run, "a long, b long, shared long, either long")


def near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles are alike.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id
    reachable over links, itself included) and kept (whether that is the
    document).  Two documents are linked if the shingles that both have are at
    least ``percent`` of those that either has.  Words lie between white space,
    and A-Z count as a-z.  A text of fewer words is one shingle; a null, empty
    or blank text has none and is linked with nothing.  ``doc_id`` is an integer
    and unique; rows without one are left out.
    """
    ids = documents.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    ids = ids.where("id is not null")
    prints = add_columns(ids, "text", FINGERPRINTS, _fingerprints(size), ["id"])
    prints = stored(prints, "fingerprints")
    classes = prints.where("n > 0").groupBy("x", "y").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes, "classes")
    spare = classes.where("copies > 1").select("x", "y", "first")
    firsts = prints.join(spare, ["x", "y"], "left").select(
        "id", "n", F.coalesce("first", F.when(F.col("n") > 0, F.col("id"))).alias("first"), "bands"
    )
    members = firsts.where("id = first").select("id", "n", F.posexplode("bands").alias("k", "band"))
    centres = members.groupBy("band").agg(
        F.min(F.struct(F.xxhash64("id", F.col("k") % CENTRES), "id")).alias("b"), F.count("*").alias("members")
    )
    centres = stored(centres.where("members > 1").select("band", "b.id"), "buckets")
    members = members.withColumnRenamed("id", "member").join(centres, "band")
    members = members.select(
        "band", "member", "n", F.least("member", "id").alias("a"), F.greatest("member", "id").alias("b")
    )
    members = stored(members, "members")
    star = members.where("a <> b").select("a", "b").distinct()
    star = stored(_compare(star, ids, size), "star")
    linked = F.col("shared") * 100 >= F.col("either") * percent
    links = star.where(linked).select("a", "b")
    roots = components(links)

    # What the comparison with the centres leaves open.
    place = members.join(star.withColumn("near", F.col("shared") / F.col("either")), ["a", "b"], "left")
    place = place.drop("a", "b").withColumnRenamed("member", "a")
    place = place.join(roots.withColumnRenamed("node", "a"), "a", "left").select(
        "band", "a", "n", F.coalesce("root", "a").alias("root"), F.coalesce("near", F.lit(1.0)).alias("near")
    )
    apart = place.groupBy("band").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    )
    place = place.join(stored(apart.where("low < high").select("band", "blocks"), "apart"), "band")
    # A document is in at most BANDS buckets, so its signature is joined once and not for each of them.
    place = place.groupBy("a", "n", "root").agg(F.collect_list(F.struct("band", "near", "blocks")).alias("buckets"))
    place = place.join(prints.select(F.col("id").alias("a"), "sketch", "parity"), "a").select(
        "a", "n", "root", "sketch", "parity", F.col("buckets.band").alias("bands"), F.inline("buckets")
    )
    place = stored(place, "open")
    far = place.where(F.col("near") * 100 < percent).withColumnsRenamed(
        {c: f"{c}_b" for c in ("n", "root", "near", "sketch", "parity", "bands")} | {"a": "b"}
    )
    slack = 1 - percent / 100 + 1e-9
    rest = (
        _pair_up(place, far)
        .where("root <> root_b and (near * 100 >= {0} or a < b)".format(percent))
        .where((F.abs(F.col("near") - F.col("near_b")) <= slack) & (F.col("near") < 1))
        .where(F.least("n", "n_b") * 100 >= F.greatest("n", "n_b") * percent)
        .where(_may_share("parity", "parity_b", F.col("n") + F.col("n_b"), percent))
        .where(_may_link("sketch", "sketch_b", percent))
        # Each test above holds for linked texts in any bucket, so the first one that a pair shares decides for all.
        .where(F.array_min(F.array_intersect("bands", "bands_b")) == F.col("band"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    more = stored(_compare(rest, ids, size).where(linked).select("a", "b"), "rest")
    if not more.isEmpty():
        roots = components(links.union(more))
    roots = roots.withColumnRenamed("node", "first")
    found = firsts.drop("bands").join(roots, "first", "left")
    component = F.coalesce("root", "first", "id")
    return found.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
