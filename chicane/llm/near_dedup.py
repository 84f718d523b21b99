"""Near-duplicate clustering using Order MinHash buckets, verified by banded alignment.

Texts with the same words become one node, and nodes with an equal sketch share a bucket. Buckets
are never expanded into all pairs and never capped. Members are aligned against one pivot, which
resolves nearly every bucket. If several clusters remain, more pivots are sampled from outside the
largest cluster and compared only with members of other clusters, until one cluster or no member is left.

Boilerplate can create oversized buckets of unrelated texts. These are rebucketed by their rarest k-mers
(prefix filtering), which loses no edges because similar texts always share one (Xiao et al., 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from chicane.llm.arrays import lengths_to_offsets, slice_batches
from chicane.llm.corpus import (
    Batches,
    document_id,
    id_rank,
    filter_documents,
    map_batches,
    stages,
    text_hash,
    text_or_empty,
)
from chicane.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    are_similar,
    hash_kmers,
    hash_normalized_words,
    compute_sketches,
)
from chicane.operators.combine import join_groups, union_all
from chicane.operators.graph import connected_components
from chicane.sources.storage import Workspace, materialize

_DOCUMENT_KEY = ["id_rank", "text_hash"]
_MEMBER_COLUMNS = ["bucket", "node", "size", "reach"]
_SKETCH_SCHEMA = "row long, doc_id long, id_rank long, text_hash long, words binary, size long, sketch array<long>"
_PAIR_GROWTH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts share an edge if an alignment of their `k`-word k-mers matches `threshold` of the longer one.
    At a threshold of 0.8, two texts share two thirds of their k-mers, so a sketch of three minima
    collides about 30% of the time, and all 32 miss about one such pair in 70,000. A bucket with more than
    `crowded_bucket` members is rebucketed, and a graph with more than `task_links` edges uses
    distributed connected components instead of a single task.
    """

    k: int = 5
    threshold: float = 0.8
    sketches: int = 32
    minima: int = 3
    crowded_bucket: int = 16
    task_links: int = 500_000


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row: `doc_id`, `class_id`, `class_size`, `kept` and `text_hash`.
    A cluster is a connected component of the similarity graph. Its id is its smallest `doc_id`, nulls
    last, and exactly one row with that id is kept, even if the row is duplicated. Texts with fewer than
    `k` words match only if their words are the same, and texts without words only if they are
    identical; null is treated as empty. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        document_id(),
        id_rank(),
        text_hash(),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    with stages(documents.sparkSession, "near-copies") as workspace:
        with_row_ids = texts.withColumn("row", monotonically_increasing_id())
        sketches = workspace.save(
            map_batches(
                with_row_ids,
                partial(_sketch_batches, similarity=similarity),
                _SKETCH_SCHEMA,
            )
        )
        first_row = F.min(
            struct(*_DOCUMENT_KEY, col("row").alias("node"), "doc_id", "size", "sketch")
        ).alias("first")
        distinct_texts = sketches.groupBy("words").agg(
            first_row, F.count("*").alias("copies")
        )
        nodes = workspace.save(distinct_texts.select("words", "copies", "first.*"))

        clustered = _with_class(
            nodes.drop("sketch"), _cluster_nodes(texts, nodes, similarity, workspace)
        )
        representative = F.min(struct(*_DOCUMENT_KEY, "node", "doc_id")).alias("keeper")
        clusters = clustered.groupBy("class").agg(
            representative, F.sum("copies").alias("class_size")
        )
        assignments = join_groups(
            clustered.select("words", "class"), clusters, ["class"]
        )
        return materialize(
            sketches.join(assignments, "words").select(
                "doc_id",
                col("keeper.doc_id").alias("class_id"),
                "class_size",
                (col("row") == col("keeper.node")).alias("kept"),
                "text_hash",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the one row per cluster selected by `find_near_duplicates`, with all columns unchanged."""
    return filter_documents(
        documents, find_near_duplicates(documents, similarity).where("kept")
    )


def _cluster_nodes(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return (`node`, `class`) cluster assignments for nodes with at least one edge.

    A bucket member has `size` k-mers, of which at most `reach` can match another member's.
    """
    entries = nodes.select(
        explode("sketch").alias("bucket"), "node", "size", col("size").alias("reach")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    members = workspace.save(
        join_groups(entries, buckets.where("members > 1"), ["bucket"])
    )
    candidate_nodes = nodes.select("node", *_DOCUMENT_KEY).join(
        members, "node", "left_semi"
    )
    candidate_texts = (
        texts.join(candidate_nodes, _DOCUMENT_KEY)
        .dropDuplicates(_DOCUMENT_KEY)
        .select("node", "text")
    )
    sequences = workspace.save(
        map_batches(
            candidate_texts,
            partial(_extract_kmer_sequences, k=similarity.k),
            "node long, kmers array<int>",
        )
    )

    members = members.where("node != pivot")
    pairs = members.select("pivot", "node")
    edge_dfs = []
    total_edges = 0
    for iteration in count():
        new_edges, n_new_edges = workspace.save_and_count(
            _aligned(pairs.distinct(), sequences, similarity.threshold)
        )
        if n_new_edges or iteration == 0:
            edge_dfs = [*edge_dfs, new_edges]
            total_edges = total_edges + n_new_edges
            clusters = workspace.save(
                _find_components(
                    union_all(edge_dfs), total_edges <= similarity.task_links
                )
            )

        is_oversized = col("members") > similarity.crowded_bucket
        members, unresolved_counts = workspace.save_and_measure(
            _unresolved_members(members, clusters),
            members=F.count("*"),
            crowded=count_if(is_oversized),
        )
        if iteration == 0 and unresolved_counts["crowded"]:
            to_rebucket = sequences.join(
                members.where(is_oversized), "node", "left_semi"
            )
            rebucketed = (
                members.where(~is_oversized)
                .select(_MEMBER_COLUMNS)
                .union(_bucket_by_rare_kmers(to_rebucket, similarity.threshold))
            )
            members, unresolved_counts = workspace.save_and_measure(
                _unresolved_members(workspace.save(rebucketed), clusters),
                members=F.count("*"),
            )
        if not unresolved_counts["members"]:
            return clusters
        pairs, members = _next_candidate_pairs(
            members, float(_PAIR_GROWTH) ** (iteration + 2), similarity.threshold
        )


def _with_class(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "node", "left").withColumn(
        "class", coalesce("class", "node")
    )


def _unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the bucket statistics that `_next_candidate_pairs` needs."""
    members = _with_class(members.select(_MEMBER_COLUMNS), clusters)
    centre = F.max(struct((col("reach") / col("size")).alias("share"), "node")).alias(
        "centre"
    )
    cluster_stats = members.groupBy("bucket", "class").agg(
        F.count("*").alias("members"), centre
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.max(struct("members", "class"))["class"].alias("main_class"),
        F.max("centre")["node"].alias("centre"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.sum("members").alias("members"),
    )
    return join_groups(members, bucket_stats.where("outsiders > 0"), ["bucket"])


def _next_candidate_pairs(
    members: DataFrame, pair_budget: float, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate pairs for one iteration and the non-pivot members carried over to the next.

    A bucket's pivots are the member with the highest `reach` to `size` ratio, plus enough members
    sampled from outside its largest cluster to produce about `pair_budget` pairs.
    """
    uniform_hash = pmod(xxhash64("node"), lit(1 << 53)) / (1 << 53)
    is_sampled = (col("class") != col("main_class")) & (
        uniform_hash * col("outsiders") * col("members") < pair_budget
    )
    is_pivot = (col("node") == col("centre")) | is_sampled
    pivots = members.where(is_pivot).select(
        "bucket", struct("node", "class", "size", "reach").alias("pivot")
    )
    can_meet_threshold = (
        least("reach", "pivot.reach")
        >= threshold * greatest("size", "pivot.size") - ROUNDING_TOLERANCE
    )
    is_canonical_pair = ~is_pivot | (col("pivot.node") < col("node"))
    pairs = members.join(pivots, "bucket").where(
        (col("class") != col("pivot.class")) & is_canonical_pair & can_meet_threshold
    )
    return pairs.select(col("pivot.node").alias("pivot"), "node"), members.where(
        ~is_pivot
    )


def _bucket_by_rare_kmers(sequences: DataFrame, threshold: float) -> DataFrame:
    """Bucket each text by its rarest shared k-mers, stopping when too few remain to meet the threshold."""
    kmers = sequences.select(
        "node", size("kmers").cast("long").alias("size"), explode("kmers").alias("kmer")
    )
    frequencies = (
        kmers.groupBy("kmer")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    rarest_first = sort_array(collect_list(struct("frequency", "kmer")))["kmer"].alias(
        "shared"
    )
    shared_kmers = (
        join_groups(kmers, frequencies, ["kmer"])
        .groupBy("node", "size")
        .agg(rarest_first)
    )
    max_unmatched = size("shared") - ceil(threshold * col("size") - ROUNDING_TOLERANCE)
    prefix_kmers = posexplode(
        F.slice("shared", 1, greatest(max_unmatched + 1, lit(0)).cast("int"))
    ).alias("place", "kmer")
    members = shared_kmers.select(
        "node", "size", size("shared").alias("shared"), prefix_kmers
    )
    max_overlap = (col("shared") - col("place")).cast("long")
    by_kmer = members.groupBy(col("kmer").cast("long").alias("bucket"), "node", "size")
    return by_kmer.agg(F.max(max_overlap).alias("reach"))


def _aligned(pairs: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs whose alignment meets the threshold.

    Pivots are joined last, when rows are wide enough for Spark to split a skewed partition.
    """
    pair_sequences = pairs.join(sequences, "node").join(
        sequences.toDF("pivot", "pivot_kmers"), "pivot"
    )
    return map_batches(
        pair_sequences,
        partial(_verify_candidate_pairs, threshold=threshold),
        "pivot long, node long",
    )


def _find_components(edges: DataFrame, fits_single_task: bool) -> DataFrame:
    if fits_single_task:
        return map_batches(edges.coalesce(1), _union_find, "node long, class long")
    memberships = edges.select(
        col("pivot").alias("clique"), explode(array("pivot", "node")).alias("node")
    )
    return connected_components(memberships.distinct()).select(
        "node", col("component").alias("class")
    )


def _sketch_batches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in slice_batches(batches, "text"):
        word_hashes, offsets = hash_normalized_words(batch["text"])
        kmers, sizes = hash_kmers(word_hashes, offsets, similarity.k)
        sketches = compute_sketches(
            kmers, sizes, similarity.sketches, similarity.minima
        )
        digest_inputs = (
            word_hashes[start:end] if start < end else text.as_buffer()
            for text, (start, end) in zip(batch["text"], pairwise(offsets.tolist()))
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("row", "doc_id", *_DOCUMENT_KEY)},
                "words": pa.array(
                    map(xxhash.xxh3_128_digest, digest_inputs), pa.binary()
                ),
                "size": sizes,
                "sketch": pa.ListArray.from_arrays(
                    lengths_to_offsets((sizes > 0) * similarity.sketches),
                    sketches.ravel(),
                ),
            }
        )


def _extract_kmer_sequences(batches: Batches, k: int) -> Batches:
    for batch in slice_batches(batches, "text"):
        kmers, sizes = hash_kmers(*hash_normalized_words(batch["text"]), k)
        sequences = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), kmers.astype(np.int32)
        )
        yield pa.record_batch({"node": batch["node"], "kmers": sequences})


def _verify_candidate_pairs(batches: Batches, threshold: float) -> Batches:
    for batch in batches:
        pair_sequences = zip(batch["kmers"], batch["pivot_kmers"])
        is_similar = [
            are_similar(left.values.to_numpy(), right.values.to_numpy(), threshold)
            for left, right in pair_sequences
        ]
        yield batch.select(["pivot", "node"]).filter(pa.array(is_similar, pa.bool_()))


def _union_find(batches: Batches) -> Batches:
    """Compute connected components with union-find over a bounded number of edges."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(batch["pivot"].to_pylist(), batch["node"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "class": list(map(find_root, parents))}
        )
