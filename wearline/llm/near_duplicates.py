"""Near-duplicate clustering using an inverted index over MinHash signature entries.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed by its coordinate-value pairs. With these ordered rarest first, similar documents are
   guaranteed to share an entry in their *prefix*, so the long posting lists of common phrases are never expanded.
3. Posting lists are grouped by *anchor*, the member whose entries are most frequent, so that a document is shuffled
   once per group instead of once per list.
4. Groups are split into blocks of bounded size. A task merges the posting lists of one block, including the anchor,
   and emits only a spanning forest of the matches. This connects large near-duplicate clusters at linear cost.
5. In groups with multiple blocks, pairs of blocks that could still add an edge are also merged.

Candidate pairs are never materialized as rows, and no posting list is truncated.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, row_number, struct

from wearline.llm.collisions import EDGES_SCHEMA, find_tile_edges
from wearline.llm.components import connected_components
from wearline.llm.execution import (
    Materializer,
    apply_bloom_filter,
    map_texts,
    scratch_tables,
    materialize,
)
from wearline.llm.minhash import MinHash
from wearline.operators.joins import join_skewed
from wearline.operators.relational import aggregate
from wearline.session import estimate_num_partitions

_SKETCH_SCHEMA = "n_shingles bigint, fingerprint binary, signature array<bigint>"
# A block's load is its shingle count plus this overhead per document, which also limits the documents per block.
_DOCUMENT_LOAD = 1000


def _compute_sketches(
    docs: DataFrame, minhash: MinHash, with_sets: bool = False
) -> DataFrame:
    schema = f"{_SKETCH_SCHEMA}, shingles binary" if with_sets else _SKETCH_SCHEMA
    sketch = map_texts(
        docs.sparkSession, partial(minhash.sketch, with_sets=with_sets), schema
    )
    return (
        docs.withColumn("sketch", sketch).select("*", "sketch.*").drop("sketch", "text")
    )


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each document to ``original``: the smallest id with the same shingle set, or its own if the set is empty."""
    largest = aggregate(
        sketches, ["doc_id"], "max(struct(n_shingles, fingerprint)) AS set"
    ).select("doc_id", "set.*")
    canonical_ids = aggregate(largest, ["fingerprint"], "min(doc_id) AS first_id")
    return join_skewed(largest, canonical_ids, ["fingerprint"]).selectExpr(
        "doc_id",
        "n_shingles",
        "fingerprint",
        "if(n_shingles = 0, doc_id, first_id) AS original",
    )


def _build_prefix_postings(
    signatures: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Return a posting per document and prefix ``entry``, with the total frequency of shared entries as ``typical``.

    Entries unique to one document sort first. They count towards the prefix length but need no posting list.
    """
    postings = signatures.selectExpr("doc_id", "explode(signature) AS entry")
    shared_entries = store(
        aggregate(postings, ["entry"], "count(*) AS n_docs").filter("n_docs > 1")
    )
    rarest_first = Window.partitionBy("doc_id").orderBy("n_docs", "entry")
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = (
        minhash.n_coordinates
        - count("*").over(full_window)
        + row_number().over(rarest_first)
    )
    ranked = postings.join(shared_entries, "entry").select(
        "doc_id",
        "entry",
        rank.alias("place"),
        F.sum("n_docs").over(full_window).alias("typical"),
    )
    return ranked.filter(col("place") <= minhash.prefix_length).drop("place")


def _build_candidate_groups(
    postings: DataFrame, unique_docs: DataFrame, block_load: int, store: Materializer
) -> DataFrame:
    """Return a row per ``anchor`` and member with its in-group ``prefix``, ``load`` and the group's ``n_blocks``."""
    anchors = aggregate(
        postings,
        ["entry"],
        "max(struct(typical, doc_id)).doc_id AS anchor",
        "count(*) AS n_docs",
    )
    anchored = join_skewed(postings, anchors.filter("n_docs > 1"), ["entry"])
    prefixes = aggregate(
        anchored, ["anchor", "doc_id"], "collect_list(entry) AS prefix"
    )
    loads = unique_docs.selectExpr(
        "doc_id", f"least((n_shingles + {_DOCUMENT_LOAD}) / {block_load}, 1) AS load"
    )
    members = store(join_skewed(prefixes, loads, ["doc_id"]))
    return store(
        join_skewed(
            members,
            aggregate(members, ["anchor"], "ceil(sum(load)) AS n_blocks"),
            ["anchor"],
        )
    )


def _load_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Rescan ``texts`` to compute the ``signature`` and ``shingles`` of the documents in ``candidates``."""
    fingerprints = candidates.selectExpr("doc_id", "fingerprint AS wanted")
    sketches = _compute_sketches(
        apply_bloom_filter(texts, candidates, "doc_id").join(fingerprints, "doc_id"),
        minhash,
        with_sets=True,
    )
    return (
        sketches.filter("fingerprint = wanted")
        .select("doc_id", "signature", "shingles")
        .dropDuplicates(["doc_id"])
    )


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the anchor to every block in its group."""
    blocks = "if(doc_id = anchor, sequence(0, n_blocks - 1), array(pmod(xxhash64(doc_id), n_blocks)))"
    role_exprs = ("doc_id AS component_id", "true AS is_posted", "true AS is_probing")
    return members.selectExpr(
        "anchor", f"explode({blocks}) AS tile", "doc_id", "prefix", *role_exprs
    )


def _build_block_pair_tiles(members: DataFrame, store: Materializer) -> DataFrame:
    """Build tiles from block pairs, including self-pairs, covering all member pairs with different ``component_id``.

    A component that fills a block gets its own partition (``part``) of the group, whose blocks need not be compared
    with each other. All smaller components share the partition whose ``component`` is null.
    """
    partition_expr = (
        "struct(anchor, if(sum(load) >= 1, component_id, NULL) AS component) AS part"
    )
    partitions = aggregate(members, ["anchor", "component_id"], partition_expr)
    members = store(
        join_skewed(members.drop("n_blocks"), partitions, ["anchor", "component_id"])
    )
    block_counts = store(aggregate(members, ["part"], "ceil(sum(load)) AS n_blocks"))
    assignments = join_skewed(members, block_counts, ["part"]).selectExpr(
        "anchor",
        "doc_id",
        "component_id",
        "prefix",
        "struct(part.component, pmod(xxhash64(doc_id), n_blocks) AS block) AS own",
    )
    blocks = "transform(sequence(0, n_blocks - 1), block -> struct(component, block))"
    block_pairs = (
        join_skewed(assignments, block_counts.select("part.*", "n_blocks"), ["anchor"])
        .filter("(own.component = component) IS NOT TRUE")
        .selectExpr("*", f"explode({blocks}) AS met")
    )
    role_exprs = ("component_id", "own <= met AS is_posted", "own >= met AS is_probing")
    return block_pairs.selectExpr(
        "anchor", "sort_array(array(own, met)) AS tile", "doc_id", "prefix", *role_exprs
    )


def _find_spanning_edges(
    tiles: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the spanning forest edges of every tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return find_tile_edges(minhash, tile)

    # Tiles are compute-heavy relative to their byte size, so AQE must not coalesce their partitions.
    n_partitions = max(
        estimate_num_partitions(sets),
        int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiles_with_sets = join_skewed(tiles, sets, ["doc_id"]).repartition(
        n_partitions, "anchor", "tile"
    )
    return tiles_with_sets.groupBy("anchor", "tile").applyInArrow(
        find_edges, EDGES_SCHEMA
    )


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``component_id`` with the id of the component it was merged into, if any."""
    id_mapping = components.toDF("component_id", "joined")
    relabelled = join_skewed(df, id_mapping, ["component_id"], "left")
    return relabelled.withColumn(
        "component_id", coalesce("joined", "component_id")
    ).drop("joined")


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_load: int = 500_000
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Two documents share an edge if ``minhash`` finds
    them similar and their full shingle sets confirm it. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. Null texts and texts without words never match.

    Rows with the same ``doc_id`` count as one document with their largest shingle set, and null ids are dropped.
    Each task holds two blocks of about ``block_load`` shingles; this setting does not affect the result.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr("bigint(doc_id)", "text")
    with scratch_tables(docs.sparkSession) as store:
        with scratch_tables(docs.sparkSession) as store_staging:
            sketches = store_staging(_compute_sketches(texts, minhash))
            canonical_mapping = store(_find_exact_duplicates(sketches))
            unique_docs = canonical_mapping.filter(
                "doc_id = original AND n_shingles > 0"
            )
            signatures = sketches.join(unique_docs, ["doc_id", "fingerprint"], "semi")
            signatures = signatures.dropDuplicates(["doc_id", "fingerprint"]).select(
                "doc_id", "signature"
            )
            postings = store(
                _build_prefix_postings(
                    store_staging(signatures), minhash, store_staging
                )
            )
        members = _build_candidate_groups(postings, unique_docs, block_load, store)
        sets = store(
            _load_shingle_sets(
                texts, store(unique_docs.join(members, "doc_id", "semi")), minhash
            )
        )

        components = connected_components(
            _find_spanning_edges(_build_single_block_tiles(members), sets, minhash),
            store,
        )
        clusters = _relabel_components(
            canonical_mapping.withColumnRenamed("original", "component_id"), components
        )
        multi_block = members.filter("n_blocks > 1")
        if not multi_block.isEmpty():
            multi_block = _relabel_components(
                multi_block.withColumn("component_id", col("doc_id")), components
            )
            cross_block_edges = _find_spanning_edges(
                _build_block_pair_tiles(multi_block, store), sets, minhash
            )
            clusters = _relabel_components(
                clusters, connected_components(cross_block_edges, store)
            )
        return materialize(
            clusters.selectExpr(
                "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by ``cluster_near_duplicates``. For duplicate ids, keep the text that sorts last."""
    canonical_ids = (
        cluster_near_duplicates(docs, minhash).filter("kept").select("doc_id")
    )
    deduplicated = docs.groupBy("doc_id").agg(
        max_by(struct("*"), struct("text")).alias("row")
    )
    return deduplicated.join(canonical_ids, "doc_id", "semi").select("row.*")
