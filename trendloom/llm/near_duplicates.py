"""Near-duplicate detection using locality-sensitive hashing (LSH) of HyperMinHash sketches.

Only the connected components are needed, so most pairwise comparisons can be skipped:

1. Deduplicate documents with identical shingle sets.
2. Assign documents whose sketches match on a whole band of registers to the same bucket.
3. Compare each document with one partner, the most central document in its buckets. This clusters
   a group of near-duplicates of any size in linear time.
4. Split buckets that still contain several clusters into tiles of bounded size, and compare all
   remaining pairs within tasks. Buckets are never capped, and these pairs are never shuffled.
"""

from fractions import Fraction

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.llm.batches import Batches, matrix_to_binary_array, slice_batches
from trendloom.llm.components import connected_components
from trendloom.llm.hyperminhash import (
    N_REGISTERS,
    REGISTER_DTYPE,
    band_width,
    compute_shingle_sets,
    compute_sketches,
)
from trendloom.llm.text import filter_documents_by_id, select_texts
from trendloom.llm.verification import EDGES_SCHEMA, NearDuplicateVerifier
from trendloom.operators.skew import salted_join, split_at_random
from trendloom.scratch import materialize
from trendloom.session import get_parallelism

# A document counts as one block row per this many shingles, which bounds memory use per tile.
_SHINGLES_PER_ROW = 1024


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    block_rows: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents share an edge if the Jaccard similarity of their ``shingle_words``-word shingles,
    after ASCII lowercasing, is at least ``threshold``. Every edge is verified on the full sets.
    The LSH false negative rate is at most about ``miss_rate`` for a pair at the threshold, and far
    lower for more similar pairs. ``block_rows`` sets the tile size and does not affect the result.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. A text with too few words is a single shingle. A null text or one without words has no
    shingles and no edges. Duplicate rows are all returned, with the same result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive and the threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator()
    verifier = NearDuplicateVerifier(
        shingle_words, exact_threshold, band_width(threshold, miss_rate)
    )
    texts = select_texts(documents)

    sketches = materialize(_sketch_documents(texts, shingle_words), "sketches")
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    distinct_sets = non_empty.groupBy("fingerprint", "n_shingles", "registers").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")
    components = connected_components(
        _find_duplicate_edges(texts, distinct_sets, verifier, block_rows)
    )

    component_ids = distinct_sets.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    split_docs = split_at_random(
        non_empty.drop("registers"), ["fingerprint"], ["doc_id"], distinct_sets
    )
    grouped = (
        split_docs.join(component_ids)
        .merged()
        .select("doc_id", "n_shingles", "component_id")
    )
    empty_docs = sketches.filter(F.col("n_shingles") == 0).select(
        "doc_id", "n_shingles", "doc_id"
    )
    return grouped.union(empty_docs).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return exactly one row per near-duplicate group: the document with the smallest id."""
    representatives = find_near_duplicates(documents, shingle_words, threshold).filter(
        "kept"
    )
    return filter_documents_by_id(documents, representatives).dropDuplicates(["doc_id"])


def _sketch_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size, 128-bit ``fingerprint`` and sketch ``registers`` of each shingle set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "registers": matrix_to_binary_array(compute_sketches(shingle_sets)),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, registers binary"
    return texts.mapInArrow(sketch_batches, schema)


def _find_duplicate_edges(
    texts: DataFrame,
    distinct_sets: DataFrame,
    verifier: NearDuplicateVerifier,
    block_rows: int,
) -> DataFrame:
    """Return edges that yield the same components as verifying every pair in every bucket."""
    members = materialize(
        _assign_lsh_buckets(distinct_sets, verifier), "bucket-members"
    )
    sketches = distinct_sets.select("doc_id", "n_shingles", "registers")
    sketches = sketches.join(members.select("doc_id").distinct(), "doc_id")
    candidates = materialize(
        texts.join(sketches.hint("shuffle_hash"), "doc_id"), "candidates"
    )

    partners = candidates.toDF(
        "partner", *(f"partner_{name}" for name in candidates.columns[1:])
    )
    pairs = materialize(_select_central_candidates(members), "pairs")
    pairs = salted_join(pairs, partners, ["partner"], ["doc_id"]).join(
        candidates, "doc_id"
    )
    initial_edges = materialize(
        pairs.mapInArrow(verifier.link_pairs, EDGES_SCHEMA), "first-links"
    )

    clustered = members.join(initial_edges, "doc_id", "left").select(
        "bucket", "doc_id", "load", F.coalesce("partner", "doc_id").alias("cluster")
    )
    tiles = _assign_tiles(
        materialize(clustered, "clusters"), candidates.drop("text"), block_rows
    )
    to_verify = _partition_by_tile(tiles).mapInArrow(
        verifier.screen_tiles, tiles.schema
    )
    to_verify = to_verify.join(candidates.select("doc_id", "text"), "doc_id")
    return initial_edges.union(
        _partition_by_tile(to_verify).mapInArrow(verifier.link_tiles, EDGES_SCHEMA)
    )


def _assign_lsh_buckets(
    distinct_sets: DataFrame, verifier: NearDuplicateVerifier
) -> DataFrame:
    """Return the members of every LSH ``bucket`` that contains more than one document.

    A bucket id is the hash of a band's registers, with the band index in its lowest bits. ``load``
    is the document's size in block rows, and ``company`` is the total size of its shared buckets.
    """
    n_bytes = verifier.band_width * REGISTER_DTYPE.itemsize

    def hash_band(band: int) -> Column:
        band_hash = F.xxhash64(F.substring("registers", band * n_bytes + 1, n_bytes))
        return band_hash.bitwiseAND(-N_REGISTERS).bitwiseOR(band)

    buckets = F.explode(F.array(*map(hash_band, range(verifier.n_bands))))
    load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_ROW).alias("load")
    banded = distinct_sets.select("doc_id", load, buckets.alias("bucket"))
    bucket_sizes = banded.groupBy("bucket").agg(F.count("*").alias("n_rows"))
    shared = materialize(bucket_sizes.filter(F.col("n_rows") > 1), "shared-buckets")
    members = (
        split_at_random(banded, ["bucket"], ["doc_id"], shared).join(shared).merged()
    )
    centrality = F.sum("n_rows").over(Window.partitionBy("doc_id"))
    return members.select("bucket", "doc_id", "load", centrality.alias("company"))


def _select_central_candidates(members: DataFrame) -> DataFrame:
    """Pair each document with the most central ``partner`` (highest ``company``) in its buckets.

    Among edited copies of a document, this picks the one closest to the original, not an outlier.
    """
    best = F.max(F.struct("company", F.col("doc_id").alias("partner"))).alias("best")
    centers = members.groupBy("bucket").agg(best, F.count("*").alias("n_rows"))
    centers = materialize(centers, "leaders")
    with_centers = (
        split_at_random(members, ["bucket"], ["doc_id"], centers).join(centers).merged()
    )
    pairs = with_centers.groupBy("doc_id").agg(
        F.max("best")["partner"].alias("partner")
    )
    return pairs.filter(F.col("doc_id") != F.col("partner"))


def _assign_tiles(
    clustered: DataFrame, sketches: DataFrame, block_rows: int
) -> DataFrame:
    """Split each bucket so that every pair of members from different clusters shares a ``tile``.

    The largest cluster is split into blocks with negative ids, which are not paired with each
    other. The remaining members are split into blocks numbered from 0, each paired with every
    block, including itself. A bucket that fits in one block is not split.
    """
    clusters = clustered.groupBy("bucket", "cluster").agg(F.sum("load").alias("load"))
    main_load = F.max("load")
    other_load = F.sum("load") - F.max("load")
    needs_split = F.sum("load") > block_rows
    mixed = clusters.groupBy("bucket").agg(
        F.sum("load").alias("n_rows"),
        F.max_by("cluster", "load").alias("main"),
        F.when(needs_split, F.ceil(main_load / block_rows))
        .otherwise(0)
        .alias("main_blocks"),
        F.ceil(other_load / block_rows).alias("other_blocks"),
    )
    mixed = materialize(mixed.filter(F.col("other_blocks") > 0), "mixed-buckets")
    members = (
        split_at_random(clustered, ["bucket"], ["doc_id"], mixed).join(mixed).merged()
    )
    members = members.join(sketches, "doc_id")

    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    is_main = (F.col("cluster") == F.col("main")) & (main_blocks > 0)
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_main, -1 - F.pmod(id_hash, main_blocks)).otherwise(
        F.pmod(id_hash, other_blocks)
    )
    paired_blocks = F.sequence(
        F.when(is_main, 0).otherwise(-main_blocks), other_blocks - 1
    )
    members = members.withColumns({"block": block, "met": F.explode(paired_blocks)})
    return members.select(
        F.xxhash64("bucket", F.least("block", "met"), F.greatest("block", "met")).alias(
            "tile"
        ),
        F.pmod("bucket", N_REGISTERS).alias("band"),
        F.signum(F.col("block") - F.col("met")).cast("int").alias("side"),
        "cluster",
        *sketches.columns,
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(
        get_parallelism(df.sparkSession), "tile"
    ).sortWithinPartitions("tile")
