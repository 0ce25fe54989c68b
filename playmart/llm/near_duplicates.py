"""Near-duplicate documents by MinHash signatures.

A document is its set of distinct five-word runs.  Documents are linked when
their sets' Jaccard similarity reaches the threshold; a group is everything
reachable over links.

1. Every text gives 128 hash minima, 32 band keys of four minima each and a
   fingerprint of its set.  Documents with equal sets become one class.
2. Classes that share a band key are candidates.  In each bucket every class
   is first held against one centre, so a bucket of n classes gives n - 1 pairs.
3. Pairs whose signatures agree well enough are confirmed on the full sets, and
   the links give components.
4. Only buckets that still hold several components are compared further: the
   classes outside the bucket's largest component with those of all others, in
   blocks of bounded size.  Where signatures agree, the full sets decide inside
   the block, and one link to each other component is returned.

At the threshold itself a pair shares no band key with a probability of 5 in
a million, and less above it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.components import connected_components, joined_components
from playmart.llm.storage import stored
from playmart.session import ensure_checkpoint_dir
from playmart.sources.tables import read_table

SHINGLE_WORDS = 5
# Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
BANDS, ROWS = 32, 4
# Of 128 minima, a pair at the threshold has 96 in common on average and fewer than 74 once in 100,000.
AGREEING_MINIMA = 74
# Classes of a bucket compared at once.
BLOCK_ROWS = 1024
# Shingles hashed at once, so that they stay in the processor's cache.
HASH_ROWS = 1 << 15

_RANDOM = np.random.default_rng(20240229)
FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
OFFSETS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)

SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, minima binary, bands array<long>"


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word runs of each text, repeats included, and each text's bounds."""
    data, bounds = textblocks.text_bytes(texts)
    data = textblocks.LOWER[data]
    starts, ends, words = textblocks.word_spans(data, bounds)
    return textblocks.windows(textblocks.hash_spans(data, starts, ends), words, SHINGLE_WORDS)


def _minima(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The 128 hash minima of each row; all bits set for a row without shingles."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full((len(bounds) - 1, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    for first in range(0, len(keys), HASH_ROWS):
        part = keys[first:first + HASH_ROWS]
        low, high = np.searchsorted(bounds, [first, first + len(part)], side="right")
        rows = np.arange(low - 1, min(high, len(bounds) - 1))
        cuts = np.maximum(bounds[rows] - first, 0)
        full = np.minimum(bounds[rows + 1] - first, len(part)) > cuts
        rows, cuts = rows[full], cuts[full]
        hashed = np.empty_like(part)
        for k in range(BANDS * ROWS):
            np.multiply(part, FACTORS[k], out=hashed)
            np.add(hashed, OFFSETS[k], out=hashed)
            out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(hashed, cuts))
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_seed = np.arange(1, BANDS + 1, dtype=np.uint64) * textblocks.MIX_1
    for batch in batches:
        for part in textblocks.slices(batch, "text"):
            shingles, bounds = _shingles(part["text"])
            minima = _minima(shingles, bounds)
            sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.array([len(s) for s in sets])
            with np.errstate(over="ignore"):
                set_a = np.array([textblocks.mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
                set_b = np.array([textblocks.mix(s * textblocks.MIX_1).sum(dtype=np.uint64) for s in sets], np.uint64)
            keys = np.broadcast_to(band_seed, (len(sets), BANDS)).copy()
            for k in range(ROWS):
                keys = textblocks.mix((keys ^ minima[:, k::ROWS].astype(np.uint64)) * textblocks.MIX_1)
            width = minima.shape[1]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(width), len(sets), [None, pa.py_buffer(minima.astype(np.uint8).tobytes())]).cast(pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, BANDS * len(sets) + 1, BANDS, dtype=np.int32),
                                         pa.array(keys.view(np.int64).ravel())),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "minima", "bands"])


def _signature_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), BANDS * ROWS)


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures agree."""
    for batch in batches:
        same = (_signature_matrix(batch["minima_a"]) == _signature_matrix(batch["minima_b"])).sum(axis=1)
        yield batch.filter(pa.array(same >= AGREEING_MINIMA)).select(["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        for part in textblocks.slices(batch, "text_a"):
            for piece in textblocks.slices(part, "text_b"):
                (left, l_at), (right, r_at) = _shingles(piece["text_a"]), _shingles(piece["text_b"])
                keep = []
                for i in range(piece.num_rows):
                    a, b = np.unique(left[l_at[i]:l_at[i + 1]]), np.unique(right[r_at[i]:r_at[i + 1]])
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * both >= PERCENT * (len(a) + len(b) - both))
                yield piece.filter(pa.array(keep, pa.bool_())).select(["a", "b"])


def _across(table: pa.Table) -> pa.Table:
    """One link from each asking class of a block to each other component with a similar class in it."""
    table = table.combine_chunks()
    asks = table["asks"].to_numpy()
    ids, labels = table["rep"].to_numpy(), table["component"].to_numpy()
    minima = _signature_matrix(table["minima"])
    shingles, bounds = _shingles(table["text"].combine_chunks())
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(s) for s in sets])
    members = np.flatnonzero(~asks)
    links = []
    for i in np.flatnonzero(asks):
        near = members[((minima[members] == minima[i]).sum(axis=1) >= AGREEING_MINIMA) & (labels[members] != labels[i])]
        if len(near):
            others = np.concatenate([sets[j] for j in near])
            at = np.minimum(np.searchsorted(sets[i], others), sizes[i] - 1)
            both = np.add.reduceat((sets[i][at] == others).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            linked = near[100 * both >= PERCENT * (sizes[i] + sizes[near] - both)]
            links += [(ids[i], ids[linked[j]]) for j in np.unique(labels[linked], return_index=True)[1]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes whose full sets reach the threshold."""
    sides = [texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(_linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group the documents (doc_id, text) whose word runs are nearly the same.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the group)
    and kept (whether this is that document), one row per input row.  Null and
    wordless texts have an empty set and stay alone.  Repeated rows of one doc_id
    share their group.  A null doc_id stays alone with a null component_id and
    is kept.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(_sign, SIGNED).checkpoint()
    classes = stored(signed.filter("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
                     .agg(F.min_by(F.struct("doc_id", "minima", "bands"), "doc_id").alias("c"))
                     .select("set_a", "set_b", "n_shingles", F.col("c.doc_id").alias("rep"), "c.minima", "c.bands"), "classes")
    minima = classes.select("rep", "minima")
    members = classes.select("rep", F.explode("bands").alias("band"))
    # The smallest class is the centre of every bucket it is in, so a group meets few centres.
    buckets = members.groupBy("band").agg(F.count("*").alias("n"), F.min("rep").alias("centre")).filter("n > 1")
    shared = members.join(buckets, "band").checkpoint()
    # Only texts that can have a partner travel.  The ids are stored so that Spark knows their size when it plans the join.
    candidates = stored(shared.select(F.col("rep").alias("doc_id")).distinct(), "candidates")
    texts = docs.join(candidates, "doc_id", "left_semi").select("doc_id", "text")
    pairs = (shared.filter("rep != centre").select(F.col("centre").alias("a"), F.col("rep").alias("b")).distinct())
    links = _confirm(_with_agreeing_minima(pairs, minima), texts).checkpoint()
    found = connected_components(links).checkpoint()
    across = _links_across(_labelled(shared, found), minima, texts).checkpoint()
    found = joined_components(found, across).select(F.col("node").alias("rep"), F.col("component").alias("found"))
    of_class = (classes.select("set_a", "set_b", "n_shingles", "rep").join(found, "rep", "left")
                .select("set_a", "set_b", "n_shingles", F.coalesce("found", "rep").alias("component")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b")
            .join(of_class, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))


def _with_agreeing_minima(pairs: DataFrame, minima: DataFrame) -> DataFrame:
    return (pairs.join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
            .mapInArrow(_agreeing, "a long, b long"))


def _labelled(shared: DataFrame, found: DataFrame) -> DataFrame:
    """The classes of buckets in which not every pair has been compared, with their components so far."""
    return (shared.filter("n > 2").join(found.select(F.col("node").alias("rep"), "component"), "rep", "left")
            .select("band", "rep", "n", F.coalesce("component", "rep").alias("component")))


def _links_across(labelled: DataFrame, minima: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that share a bucket."""
    sizes = labelled.groupBy("band", "component").agg(F.count("*").alias("size"), F.sum(F.xxhash64("rep").cast("decimal(38,0)")).alias("set"))
    # Buckets with the same classes are compared once.
    open_buckets = (sizes.groupBy("band").agg(F.count("*").alias("components"), F.sum("set").alias("set"),
                                              F.max(F.struct("size", "component")).alias("largest"))
                    .filter("components > 1").groupBy("set")
                    .agg(F.min(F.struct("band", F.col("largest.component").alias("largest"))).alias("b")).select("b.*"))
    rows = labelled.join(open_buckets, "band").join(minima, "rep").join(texts.toDF("rep", "text"), "rep").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS).cast("int"))
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    held = rows.select("band", "rep", "minima", "text", "component", F.lit(False).alias("asks"), block.alias("asked"),
                       F.explode(every).alias("asking"))
    asking = rows.filter("component != largest").select("band", "rep", "minima", "text", "component", F.lit(True).alias("asks"),
                                                        F.explode(every).alias("asked"), block.alias("asking"))
    return held.unionByName(asking).groupBy("band", "asked", "asking").applyInArrow(_across, "a long, b long")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
