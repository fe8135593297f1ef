"""Near-duplicate documents by fast similarity sketching.

1. Every document's set of word shingles gets a sketch of some hundred values.
   In each round all shingles are hashed into the coordinates; a coordinate keeps
   the first round's smallest value, and later rounds fill what is still empty.
   Two sketches agree in a coordinate about as often as the sets are similar.
2. Bands of coordinates are bucket keys; documents that share a bucket are candidates.
3. Links are confirmed on the full shingle sets. A bucket doesn't give all its pairs: its
   members are compared with one document at the centre of the group. What that leaves
   apart differs from the centre by more than the threshold, so two such documents can
   only be linked if they share some of their differences. Those are the pairs to confirm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.components import components, relabelled
from lakehold.llm.text import BLANKS, ascii_lower, stored, unused
from lakehold.operators.classify import BatchRows

#: Bands of a sketch, and how often two sets right at the threshold may share none of them.
BANDS, MISSED = 40, 1e-5
#: Rows in an Arrow batch, so that batches of long texts stay small.
BATCH_ROWS = 1000


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words, given the words' hashes; a shorter text is one run."""
    w = np.asarray(words, dtype=np.int64).view(np.uint64)
    if not len(w):
        return w
    n = min(n, len(w))
    h = np.zeros(len(w) - n + 1, np.uint64)
    for k in range(n):
        h = _mix(h + w[k : len(w) - n + 1 + k] + np.uint64(k + 1))
    return np.unique(h)


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a non-empty set of hashes: ``size`` values, all filled.

    In the first ``size`` rounds each element falls into a hashed coordinate. Any that is still
    empty then gets a round of its own. Values order by round first, so rounds are worked off in
    batches without a change to the result.
    """
    out = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    at, step = 0, max(1, 1024 // len(elements))
    while at < 2 * size and out.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(at, min(at + step, 2 * size), dtype=np.uint64)[:, None]
        h = _mix(elements[None, :] ^ _mix(rounds + np.uint64(1)))
        bins = np.where(rounds < size, (h & np.uint64(0xFFFF)) % np.uint64(size), rounds % np.uint64(size))
        np.minimum.at(out, bins.astype(np.int64).ravel(), ((rounds << np.uint64(48)) | (h >> np.uint64(16))).ravel())
        at += step
    return out


def band_rows(percent: int) -> int:
    """The most coordinates that a band can have without missing more links than ``MISSED``."""
    return max(r for r in range(1, 33) if r == 1 or (1 - (percent / 100) ** r) ** BANDS <= MISSED)


def bands(elements: np.ndarray, rows: int) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sketch(elements, BANDS * rows).reshape(BANDS, rows).T:
        keys = _mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def _word_hashes(text: Column) -> Column:
    """Hashes of the blank-separated words of a lower-cased text."""
    return F.transform(F.filter(F.split(text, BLANKS), lambda w: w != ""), lambda w: F.xxhash64(w))


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of an Arrow column as views of its values."""
    values, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return (values[i:j] for i, j in zip(offsets[:-1], offsets[1:], strict=True))


def _digest(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def _sketches(n: int, percent: int):
    rows = band_rows(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(w, n) for w in _lists(batch["words"])]
            keys = pa.array([bands(s, rows) if len(s) else np.empty(0, np.int64) for s in sets], pa.list_(pa.int64()))
            digests = pa.array([_digest(s) if len(s) else None for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], digests, pa.array([len(s) for s in sets], pa.int64()), keys], ["id", "digest", "n", "bands"])

    return run


def _confirmed(n: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ok = []
            for left, right in zip(_lists(batch["left"]), _lists(batch["right"]), strict=True):
                a, b = shingle_set(left, n), shingle_set(right, n)
                both = len(np.intersect1d(a, b, assume_unique=True))
                ok.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))

    return run


def prefix_lengths(n: int, d: int, percent: int) -> tuple[int, int]:
    """How many of a set's ``d`` differences from the centre must be looked up to miss no link.

    Two linked sets differ in at most ``n * (100 - percent) / percent`` elements, ``n`` being the size
    of either. The rest of their differences from the centre is shared, so the first few in a common
    order hold a shared one. The first length is for partners with at least as many differences, the
    second for those with at most as many. Both hold for pairs of which one isn't linked to the centre;
    such a pair shares more than ``percent / (100 + percent)`` of the smaller number of differences.
    """
    apart = n * (100 - percent) // percent
    shared = max(d - apart // 2, d * percent // (100 + percent) + 1)
    return d - shared + 1, min(d, apart + 1)


def _differences(n: int, percent: int):
    """Compare ``a`` with the centre ``b``: are they linked, and else, in what do they differ?"""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for left, right in zip(_lists(batch["left"]), _lists(batch["right"]), strict=True):
                a, b = shingle_set(left, n), shingle_set(right, n)
                # What the centre lacks comes first: few other members have it.
                other = np.concatenate([np.setdiff1d(a, b, assume_unique=True), np.setdiff1d(b, a, assume_unique=True)])
                both = (len(a) + len(b) - len(other)) // 2
                low, high = prefix_lengths(len(a), len(other), percent)
                rows.append((100 * both >= percent * (both + len(other)), _digest(b), len(a), len(other), low, other[: max(low, high)].view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[]] * len(DIFFERENCES)
            arrays = [pa.array(c, t) for c, t in zip(columns, DIFFERENCES.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], *arrays], ["a", "b", *DIFFERENCES])

    return run


#: Columns that a comparison with a centre adds: the link, the centre's set, sizes of the set and the difference, and differences to look up.
DIFFERENCES = {"linked": pa.bool_(), "centre": pa.binary(), "n": pa.int64(), "d": pa.int64(), "low": pa.int64(), "other": pa.list_(pa.int64())}


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document with ``key, n_shingles, component_id`` (the smallest key that is
    reachable by links, itself included) and ``kept`` (whether it is that document). Words stand
    between white space and A-Z is lower-cased. A text with fewer words than a shingle is one
    shingle. Null, empty and blank texts have no shingles and link with nothing. Keys are integers;
    rows without one are their own group with a null ``component_id`` and are kept. Rows that
    repeat a key fall into one group, which has the links of all their texts.
    """
    # All Arrow work is done within, as its results are stored.
    with BatchRows(documents.sparkSession, BATCH_ROWS):
        return _grouped(documents, key, text, shingle_words, percent)


def _grouped(documents: DataFrame, key: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    spark = documents.sparkSession
    low = documents.select(F.col(key).cast("long").alias("id"), ascii_lower(F.col(text)).alias("low"))
    rows = low.select("id", _word_hashes(F.col("low")).alias("words"))
    table = stored(spark, rows.mapInArrow(_sketches(shingle_words, percent), "id long, digest binary, n long, bands array<long>"), "sketches")

    # Equal sets stand for one document; only texts with shingles take part.
    full = table.where("n > 0 and id is not null")
    firsts = full.groupBy("digest").agg(F.min("id").alias("first"))
    texts = full.groupBy("digest").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id"))
    buckets = texts.select(F.explode("bands").alias("bucket"), "id")
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(spark, buckets.join(shared, "bucket"), "buckets")

    # The centre of a bucket is the member that meets most others over all its buckets.
    met = members.groupBy("id").agg(F.struct(F.sum("size").alias("met"), (-F.col("id")).alias("minus")).alias("rank"))
    centres = members.join(met, "id").groupBy("bucket").agg((-F.max("rank")["minus"]).alias("b"))
    to_centre = members.join(centres, "bucket").where("id != b").select(F.col("id").alias("a"), "b").distinct()
    bodies = stored(spark, low.join(met.select("id"), "id", "left_semi").dropDuplicates(["id", "low"]), "candidate-texts")

    def words_of(pairs: DataFrame) -> DataFrame:
        one, two = (bodies.select(F.col("id").alias(x), F.col("low").alias(f"{x}_low")) for x in ("a", "b"))
        return pairs.join(one, "a").join(two, "b").select("a", "b", _word_hashes(F.col("a_low")).alias("left"), _word_hashes(F.col("b_low")).alias("right"))

    compared = words_of(to_centre).mapInArrow(_differences(shingle_words, percent), "a long, b long, linked boolean, centre binary, n long, d long, low long, other array<long>")
    compared = stored(spark, compared, "compared")
    groups = stored(spark, components(spark, compared.where("linked").select("a", "b")), "groups")

    pairs = _pairs_apart(compared, groups, percent)
    found = stored(spark, words_of(pairs).mapInArrow(_confirmed(shingle_words, percent), "a long, b long"), "confirmed")
    if not found.isEmpty():
        groups = _merged(spark, groups, found)

    # Stored, so that the join below gets its own shuffle and Spark can split a set that very many documents have.
    labelled = firsts.join(groups.withColumnRenamed("node", "first"), "first", "left").select("digest", F.coalesce("component", "first").alias("component"))
    labelled = stored(spark, labelled, "labels")
    out = table.select("id", "n", F.when(F.col("id").isNotNull(), F.col("digest")).alias("digest")).join(labelled, "digest", "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def _pairs_apart(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that were compared with one centre, aren't connected yet and may still be linked."""
    own = compared.join(groups.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    mixed = own.groupBy("centre").agg(F.min("component").alias("first"), F.max("component").alias("last")).where("first < last")
    # Stored, so that one centre's many members aren't gathered in a task for this join.
    open_ = own.join(stored(own.sparkSession, mixed.select("centre"), "open-centres"), "centre", "left_semi")
    each = open_.select("centre", "a", "n", "d", "low", "component", F.posexplode("other").alias("at", "element"))
    fewer = each.where("at < low")
    more = each.select("centre", "element", F.col("a").alias("b"), F.col("n").alias("m"), F.col("d").alias("e"), F.col("component").alias("other"), F.col("at").alias("spot"))
    # With the first shared difference at these places, so many can be shared at most; a link needs enough of them.
    enough = f"2 * {100 + percent} * least(d - at, e - spot) >= {100 + percent} * (d + e) - {100 - percent} * (n + m)"
    met = fewer.join(more, ["centre", "element"]).where(f"component != other and d <= e and {enough}")
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _merged(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after further links between them."""
    joined = components(spark, relabelled(links, groups))
    above = joined.select(F.col("node").alias("component"), F.col("component").alias("up"))
    moved = groups.join(above, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
    return stored(spark, moved.union(joined), "groups")


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest key, those without a key last.

    Rows count one by one, so repeated rows are copies too, and texts that share a key are judged
    apart. Rows without text stay.
    """
    spark = documents.sparkSession
    # Stored, so that every reading gives a row the same number.
    row = unused(documents, "row")[0]
    rows = stored(spark, documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, row, text, shingle_words, percent).select(row, "component_id")
    groups = stored(spark, groups, "row-groups")
    rank = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col(row).alias("row"))
    best = groups.join(rows.select(row, rank.alias("rank")), row).groupBy("component_id").agg(F.min("rank")["row"].alias(row))
    gone = groups.join(best, row, "left_anti").select(row)
    return rows.join(gone, row, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
