"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical word sequences are deduplicated into one node, so duplicates add no work.
2. MinHash LSH banding assigns nodes to buckets. Within a bucket, a pair is pruned on signatures
   alone as soon as it is unlikely to reach the threshold (Satuluri and Parthasarathy, 2012).
3. Texts are fetched only for the remaining nodes, and their candidate pairs are verified exactly.

Pairs are never shuffled. Large groups are split into blocks, and a task processes one tile (a pair
of blocks) at a time. For verification, each node is assigned to one block along with its likely
matches, so each pair falls in exactly one tile and is counted once. Each tile produces a spanning
forest and counts of links (pairs that reach the threshold).

The number of tiles is quadratic in group size, which is too expensive for skewed data such as a page
repeated with a million different dates. Nodes in oversized buckets are therefore first compared with
their group's consensus shingle set. Those close to it form a clique: every pair is known to be
linked, so the links are counted without being enumerated.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidloom.llm.arrays import iter_records
from bidloom.llm.columns import (
    document_key,
    extract_doc_id,
    make_temp_column_name,
    sanitize_text,
    with_arrow_columns,
)
from bidloom.llm.groups import connected_components, prepare_join_keys
from bidloom.llm.minhash import (
    VALUE_TYPE,
    JoinSettings,
    ShingleSets,
    find_clique,
    iter_candidate_pairs,
    compute_signatures,
)
from bidloom.operators.skew import salted_left_join, task_count
from bidloom.sources.storage import stage_as_parquet

# Approximate limits per block. The shingle limit applies only to blocks that hold texts.
BLOCK_NODES = 1024
BLOCK_SHINGLES = 1 << 18

_KEY_TYPE = "struct<id long, text_hash long>"
_ROWS_PER_BATCH = 4096
# Texts sampled to build a group's consensus. A poor sample affects run time but not the result.
_CLIQUE_SAMPLE_SIZE = 15
_TileFunction = Callable[[list[dict], int | None], Iterable[dict]]


def find_similarity_classes(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: `doc_id`, `class_id`, `n_links` and `representative_id`.

    `n_links` counts the other rows whose similarity to the document reaches the threshold, including
    exact duplicates. Classes are the connected components of the link graph, identified by their
    smallest id. The representative is the smallest id among documents with the same word sequence.

    Case, punctuation and whitespace are ignored, and a text with too few words is a single shingle.
    A text with no words matches only identical texts; null is treated as empty. Repeated rows count
    as duplicates of each other. Null ids sort last, and other columns are ignored.
    """
    return _assign_classes(docs, settings, doc_id, text).select(
        extract_doc_id(F.col("document")).alias("doc_id"),
        extract_doc_id(F.col("root")).alias("class_id"),
        "n_links",
        extract_doc_id(F.col("key")).alias("representative_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the linked pairs of representatives as `left_id`, `right_id` and `jaccard`.

    Representatives are defined in `find_similarity_classes`. Each pair appears once, with the
    smaller id on the left.
    """
    min_matches = settings.least_matches()

    def iter_pairs(rows: list[dict], left_size: int | None) -> Iterator[dict]:
        for i, neighbors, similarities in _iter_verified_links(
            rows, left_size, settings, min_matches
        ):
            for j, similarity in zip(neighbors, similarities):
                yield {
                    "one": rows[i]["key"],
                    "other": rows[j]["key"],
                    "jaccard": similarity,
                }

    texts = _select_keyed_texts(docs, doc_id, text)
    nodes = _build_nodes(_stage_signatures(texts, settings))
    members = _find_bucket_members(nodes, settings)
    tiles = _build_verification_tiles(
        texts, nodes, members, _empty_cliques(nodes), settings
    )
    return _map_tiles(
        tiles, iter_pairs, f"one {_KEY_TYPE}, other {_KEY_TYPE}, jaccard double"
    ).select(
        extract_doc_id(F.least("one", "other")).alias("left_id"),
        extract_doc_id(F.greatest("one", "other")).alias("right_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each class from `find_similarity_classes`.

    If several rows have that id and the same text, an arbitrary one is kept.
    """
    key_col = make_temp_column_name(docs, "document")
    keep_col = make_temp_column_name(docs, "stays")
    is_first = (F.col("document") == F.col("root")).alias("is_first")
    key_counts = (
        _assign_classes(docs, settings, doc_id, text)
        .groupBy("document", is_first)
        .count()
    )
    duplicate_keys = (
        key_counts.where("NOT is_first OR count > 1")
        .drop("count")
        .toDF(key_col, keep_col)
    )
    keyed = docs.withColumn(key_col, document_key(doc_id, text))
    flagged = keyed.join(prepare_join_keys(duplicate_keys), key_col, "left")
    deduplicated_roots = flagged.where(F.col(keep_col)).dropDuplicates([key_col])
    return (
        flagged.where(F.col(keep_col).isNull())
        .union(deduplicated_roots)
        .drop(key_col, keep_col)
    )


def _assign_classes(
    docs: DataFrame, settings: JoinSettings, doc_id: str, text: str
) -> DataFrame:
    """Return each `document` with `n_links`, its representative's `key` and its class's `root`."""
    texts = _select_keyed_texts(docs, doc_id, text)
    signatures = _stage_signatures(texts, settings)
    nodes = _build_nodes(signatures)
    members = _find_bucket_members(nodes, settings)
    cliques = _find_cliques(texts, nodes, members, settings)
    tiles = _build_verification_tiles(texts, nodes, members, cliques, settings)
    forests = stage_as_parquet(
        _build_spanning_forests(tiles, settings).unionByName(
            _build_clique_stars(cliques)
        )
    )
    link_counts = forests.groupBy("key").agg(F.sum("links").alias("links"))
    edges = forests.where("key != root").withColumnRenamed("key", "node")
    roots = connected_components(edges).withColumnRenamed("node", "key")
    classes = (
        nodes.join(link_counts, "key", "left")
        .join(roots, "key", "left")
        .select(
            "digest",
            "key",
            F.coalesce("root", "key").alias("root"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return salted_left_join(
        signatures.select("document", "digest"), classes, "digest", "document"
    )


def _select_keyed_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(
        document_key(doc_id, text).alias("document"), sanitize_text(text).alias("text")
    )


def _stage_signatures(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    schema = "digest binary, shingles long, signature binary"
    signatures = with_arrow_columns(
        texts, lambda batch: compute_signatures(batch, settings), schema, F.col("text")
    )
    return stage_as_parquet(signatures.drop("text"))


def _build_nodes(signed: DataFrame) -> DataFrame:
    """Build one node per distinct word sequence. Staging keeps the compact `node` ids stable."""
    distinct = signed.groupBy("digest", "shingles", "signature").agg(
        F.min("document").alias("key"), F.count("*").alias("copies")
    )
    return stage_as_parquet(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )


def _find_bucket_members(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the members of each multi-node LSH bucket, with its `size` and smallest node (`leader`).

    Near duplicates collide in most bands, so buckets with identical members are deduplicated.
    """
    band_bytes = settings.band_size * VALUE_TYPE.itemsize
    band = F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = nodes.withColumn("band", band).select("node", bucket.alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("leader"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    by_membership = buckets.where("size > 1").groupBy("size", "leader", "members")
    distinct_buckets = by_membership.agg(F.min("bucket").alias("bucket")).drop(
        "members"
    )
    return stage_as_parquet(
        salted_left_join(entries, distinct_buckets, "bucket", "node").where(
            "size IS NOT NULL"
        )
    )


def _with_blocks(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Group bucket members by their smallest leader and assign each a `block` within its group."""
    grouped_nodes = stage_as_parquet(
        members.groupBy("node").agg(F.min("leader").alias("home")).join(nodes, "node")
    )
    block_fraction = F.greatest(
        F.col("shingles") / BLOCK_SHINGLES, F.lit(1 / BLOCK_NODES)
    )
    block_counts = grouped_nodes.groupBy("home").agg(
        F.ceil(F.sum(block_fraction)).alias("parts")
    )
    block_index = F.pmod(F.xxhash64("node"), "parts")
    block_cols = {"part": block_index, "block": F.xxhash64("home", block_index)}
    return salted_left_join(grouped_nodes, block_counts, "home", "node").withColumns(
        block_cols
    )


def _empty_cliques(nodes: DataFrame) -> DataFrame:
    return nodes.select("node", "key", "copies", F.col("node").alias("clique")).limit(0)


def _find_cliques(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find nodes in oversized buckets that are guaranteed to link to all others in their `clique`."""
    oversized_members = members.where(F.col("size") > BLOCK_NODES)
    if oversized_members.isEmpty():
        return _empty_cliques(nodes)

    def iter_clique_members(rows: list[dict], sample_size: int) -> Iterator[dict]:
        clique_id, member_indices = find_clique(
            [row["text"] for row in rows], sample_size, settings
        )
        for i in member_indices:
            yield {field: rows[i][field] for field in ("node", "key", "copies")} | {
                "clique": clique_id
            }

    node_blocks = _with_blocks(nodes.drop("digest", "signature"), oversized_members)
    sample_rank = F.row_number().over(
        Window.partitionBy("home").orderBy(F.xxhash64("key"), "node")
    )
    sample = (
        node_blocks.withColumn("draw", sample_rank)
        .where(F.col("draw") <= _CLIQUE_SAMPLE_SIZE)
        .drop("draw")
    )
    replicated_sample = sample.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tile = F.struct("home", F.lit(-1).alias("low"), F.col("part").alias("high")).alias(
        "tile"
    )
    left, right = (
        side.select(tile, F.lit(is_second).alias("is_second"), "node", "key", "copies")
        for side, is_second in ((replicated_sample, False), (node_blocks, True))
    )
    tiles = _lookup_node_texts(texts, node_blocks).join(left.union(right), "key")
    schema = f"node long, key {_KEY_TYPE}, copies long, clique long"
    return stage_as_parquet(_map_tiles(tiles, iter_clique_members, schema))


def _build_clique_stars(cliques: DataFrame) -> DataFrame:
    """Build a star graph per clique, equivalent to running `_build_spanning_forests` on it."""
    totals = cliques.groupBy("clique").agg(
        F.min("key").alias("root"), F.sum("copies").alias("all")
    )
    joined = salted_left_join(cliques, totals, "clique", "node")
    return joined.select("key", "root", (F.col("all") - F.col("copies")).alias("links"))


def _with_cliques(members: DataFrame, cliques: DataFrame) -> DataFrame:
    """Add the size (`settled`) and member flag (`is_settled`) of each oversized bucket's largest clique."""
    is_oversized = F.col("size") > BLOCK_NODES
    default_cols = {"settled": F.lit(0), "is_settled": F.lit(False)}
    if cliques.isEmpty():
        return members.withColumns(default_cols)
    node_cliques = cliques.select("node", "clique")
    oversized_members = stage_as_parquet(
        members.where(is_oversized).join(node_cliques, "node", "left")
    )
    clique_sizes = oversized_members.groupBy("bucket", "clique").agg(
        F.count("clique").alias("settled")
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(F.struct("settled", "clique")).alias("largest")
    )
    flagged = salted_left_join(
        oversized_members, largest_cliques, "bucket", "node"
    ).selectExpr(
        *members.columns,
        "largest.settled",
        "(clique = largest.clique) IS TRUE AS is_settled",
    )
    return flagged.unionByName(members.where(~is_oversized).withColumns(default_cols))


def _build_pruning_tiles(members: DataFrame) -> DataFrame:
    """Replicate each bucket member to its tiles, skipping tiles within the bucket's largest clique."""
    in_clique = F.col("is_settled")
    node_hash = F.xxhash64("node")
    n_regular_blocks = F.ceil((F.col("size") - F.col("settled")) / BLOCK_NODES)
    n_clique_blocks = F.ceil(F.col("settled") / BLOCK_NODES)
    block = F.when(
        in_clique, n_regular_blocks + F.pmod(node_hash, n_clique_blocks)
    ).otherwise(F.pmod(node_hash, n_regular_blocks))
    n_tiles = F.when(in_clique, n_regular_blocks).otherwise(
        n_regular_blocks + n_clique_blocks
    )
    paired = members.withColumn(
        "other", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
    )
    tile_cols = _tile_columns(block, F.col("other"), F.col("bucket"))
    return paired.select(*tile_cols, "node", "block", "clique", "signature")


def _find_candidate_blocks(
    members: DataFrame, node_blocks: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the blocks holding each node's candidates after pruning, omitting nodes with none."""
    min_matches = settings.least_matches()

    def prune(rows: list[dict], left_size: int | None) -> Iterator[dict]:
        blocks, block_indices = np.unique(
            [row["block"] for row in rows], return_inverse=True
        )
        has_candidate = np.zeros((len(rows), len(blocks)), bool)
        for i, candidates in _iter_tile_candidates(rows, left_size, min_matches):
            has_candidate[i, block_indices[candidates]] = has_candidate[
                candidates, block_indices[i]
            ] = True
        for row_index in np.flatnonzero(has_candidate.any(axis=1)):
            yield {
                "node": rows[row_index]["node"],
                "partners": blocks[has_candidate[row_index]],
            }

    tiles = _build_pruning_tiles(
        members.join(node_blocks.drop("key", "copies"), "node")
    )
    by_node = _map_tiles(tiles, prune, "node long, partners array<long>").groupBy(
        "node"
    )
    return by_node.agg(
        F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners")
    )


def _lookup_node_texts(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the `key` and `text` of each given node."""
    keyed = texts.withColumnRenamed("document", "key")
    join_keys = prepare_join_keys(nodes.select("key"))
    return keyed.join(join_keys, "key", "left_semi").dropDuplicates(["key"])


def _build_verification_tiles(
    texts: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    cliques: DataFrame,
    settings: JoinSettings,
) -> DataFrame:
    """Return each node that survives pruning with its text, once per block holding a candidate."""
    node_cliques = cliques.select("node", "clique")
    # Give each clique dedicated blocks, so its few external candidates also span few blocks.
    leaders = (
        members.join(node_cliques, "node", "left_anti")
        .select("node", "leader")
        .union(node_cliques)
    )
    node_blocks = _with_blocks(
        nodes.join(node_cliques, "node", "left"), leaders
    ).select("node", "key", "copies", "clique", "signature", "block")
    candidate_blocks = _find_candidate_blocks(
        _with_cliques(members, cliques), node_blocks, settings
    )
    candidates = stage_as_parquet(node_blocks.join(candidate_blocks, "node"))
    paired = (
        _lookup_node_texts(texts, candidates)
        .join(candidates, "key")
        .withColumn("other", F.explode("partners"))
    )
    tile_cols = _tile_columns(F.col("block"), F.col("other"))
    return paired.select(
        *tile_cols, "node", "key", "copies", "clique", "signature", "text"
    )


def _build_spanning_forests(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return, per tile, each linked node's count of linked documents (`links`) and its tree's `root`."""
    min_matches = settings.least_matches()

    def build_forest(rows: list[dict], left_size: int | None) -> Iterator[dict]:
        doc_counts = np.array([row["copies"] for row in rows])
        key_order = sorted(
            range(len(rows)),
            key=lambda row_index: tuple(rows[row_index]["key"].values()),
        )
        component_ids = np.argsort(key_order)
        link_counts = np.zeros(len(rows), np.int64)
        for i, neighbors, _ in _iter_verified_links(
            rows, left_size, settings, min_matches
        ):
            link_counts[i] += doc_counts[neighbors].sum()
            link_counts[neighbors] += doc_counts[i]
            ids_to_merge = np.append(component_ids[neighbors], component_ids[i])
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
        for row_index in np.flatnonzero(link_counts):
            root = rows[key_order[component_ids[row_index]]]
            yield {
                "key": rows[row_index]["key"],
                "root": root["key"],
                "links": link_counts[row_index],
            }

    return _map_tiles(
        tiles, build_forest, f"key {_KEY_TYPE}, root {_KEY_TYPE}, links long"
    )


def _iter_verified_links(
    rows: list[dict],
    left_size: int | None,
    settings: JoinSettings,
    min_matches: dict[int, int],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, indices of later linked rows, exact similarities) for a tile."""
    shingles = ShingleSets([row["text"] for row in rows], settings.shingle_words)
    for i, candidates in _iter_tile_candidates(rows, left_size, min_matches):
        similarities = shingles.jaccard(i, candidates)
        is_link = similarities >= settings.threshold
        yield i, candidates[is_link], similarities[is_link]


def _iter_tile_candidates(
    rows: list[dict], left_size: int | None, min_matches: dict[int, int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Run `iter_candidate_pairs` on a tile, treating nodes without a clique as singleton cliques."""
    clique_ids = np.array(
        [row["node"] if row["clique"] is None else row["clique"] for row in rows]
    )
    return iter_candidate_pairs(
        [row["signature"] for row in rows], left_size, min_matches, clique_ids
    )


def _tile_columns(block: Column, other: Column, *group_cols: Column) -> list[Column]:
    """Build the `tile` key for two blocks and the `is_second` flag for rows of the higher block."""
    tile = F.struct(
        *group_cols,
        F.least(block, other).alias("low"),
        F.greatest(block, other).alias("high"),
    )
    return [tile.alias("tile"), (block > other).alias("is_second")]


def _map_tiles(tiles: DataFrame, work: _TileFunction, schema: str) -> DataFrame:
    """Call `work` with each tile's rows and its first block's row count (None if it has one block).

    Most tiles have only two rows, so tasks stream over sorted tiles to avoid a UDF call per tile.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_output_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for tile, group in groupby(iter_records(batches), itemgetter("tile")):
            rows = list(group)
            left_size = sum(not row["is_second"] for row in rows)
            yield from work(rows, None if tile["low"] == tile["high"] else left_size)

    def iter_output_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        output_rows = iter_output_rows(batches)
        while rows := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    partitioned = tiles.repartition(task_count(tiles.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "is_second").mapInArrow(
        iter_output_batches, schema
    )
