"""Exact Jaccard similarity self-join over word shingles, using a token-group matrix.

Similar documents are assigned to groups of bounded size, and each group stores the union of its
members' tokens. A query's overlap with that union is an upper bound on its overlap with any member,
so members are compared only with queries whose bound meets the threshold.

1. Drop tokens that occur in only one document, and prune documents with too few tokens left.
   Documents with identical token sets are deduplicated into one node.
2. Group nodes by a MinHash of their rarer tokens. This affects only performance.
3. Apply prefix filtering: similar sets must share one of their rarest tokens, so only those tokens
   are looked up in the matrix to find a query's candidate groups. Frequent tokens add no work.
4. Compare each group with itself and with one central group per token first. This connects large
   clusters early, so the remaining comparisons can skip group pairs within them.

Tokens are 64-bit hashes of shingles.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_start_mask,
)
from reeltally.llm.components import (
    LINKED_NODES,
    connected_components,
    aggregate_for_skew_join,
    summarize_links,
    with_link_count,
    with_root,
)
from reeltally.llm.corpus_counts import map_with_counts
from reeltally.llm.documents import (
    doc_key,
    slice_by_size,
    unique_column_name,
    to_utf8_bytes,
)
from reeltally.llm.packets import PartitionSizer
from reeltally.llm.words import LOWER_CASE, TokenizedTexts
from reeltally.sources.scratch import Workspace, materialize

# Upper limits on the expected group size, in nodes and in tokens.
GROUP_NODES = 128
GROUP_TOKENS = 100_000
# Number of incidence matrix columns to multiply at a time.
TOKENS_PER_PRODUCT = 8192

SETS = (
    "doc_id long, doc_key struct<rank: long, tag: long>, n_shingles long, "
    "digest binary, family long, tokens array<long>"
)


def jaccard_components(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    set of shingles, or by its whole word sequence if that is shorter than one shingle. Two
    documents are linked if their Jaccard similarity is at least ``min_percent``. ``component_id``
    is the smallest id in the component, and ``kept`` marks the first document of each component.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. This prevents
    skipping comparisons, so runtime is quadratic in a cluster's number of distinct near duplicates.

    Null or blank text has an empty set and no links. Every row is treated as a separate document,
    even if its id is null or duplicated. A component with only null ids has a null id.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError("min_percent must be 1 to 100, and shingle_words at least 1")
    texts = docs.select(
        col("doc_id").cast("long"),
        doc_key().alias("doc_key"),
        to_utf8_bytes().alias("text"),
    )
    build_sets = partial(
        _ShingleSets, shingle_words=shingle_words, min_percent=min_percent
    )
    with Workspace(docs.sparkSession) as workspace:
        sets = map_with_counts(
            texts, col("doc_key"), PartitionSizer(docs), build_sets, SETS
        )
        sets = workspace.store(sets.withColumn("row", monotonically_increasing_id()))
        nodes = workspace.store(_assign_node_groups(sets))
        groups = workspace.store(_aggregate_groups(nodes, sets))
        matrix = workspace.store(_find_shared_prefix_tokens(groups, min_percent))

        self_pairs = groups.filter(col("n_members") > 1).select(
            *_ordered_pair("group", "group")
        )
        seed_pairs = workspace.store(
            matrix.select(*_ordered_pair("group", "centre"))
            .union(self_pairs)
            .distinct()
        )
        links = workspace.store(_compare_groups(seed_pairs, groups, min_percent))
        components = connected_components(links, workspace)

        skippable_components = components.limit(0) if count_links else components
        candidates = _find_candidate_pairs(matrix, skippable_components)
        remaining = workspace.store(
            candidates.join(seed_pairs, ["queries", "group"], "left_anti")
        )
        if remaining.count():
            links = links.union(
                workspace.store(_compare_groups(remaining, groups, min_percent))
            )
            components = connected_components(links, workspace)

        if count_links:
            nodes = with_link_count(nodes, links)
        return materialize(
            _build_document_results(sets, with_root(nodes, components), count_links)
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the first document of each component, with its columns unchanged.

    Rows with the same id and text are deduplicated.
    """
    key = unique_column_name(docs, "doc_key")
    kept_keys = (
        jaccard_components(docs, **options)
        .filter("kept")
        .select(col("doc_key").alias(key))
    )
    # Cast to the stored key's exact type so that dropDuplicates can reuse the join's shuffle.
    keyed_docs = docs.withColumn(key, doc_key().cast(kept_keys.schema[key].dataType))
    return keyed_docs.join(kept_keys, key, "left_semi").dropDuplicates([key]).drop(key)


class _ShingleSets:
    """The documents of a shard with their sorted, distinct tokens."""

    def __init__(self, table: pa.Table, shingle_words: int, min_percent: int) -> None:
        self.table, self.min_percent = table, min_percent
        texts = table["text"].to_pylist()
        self.sets: list[np.ndarray] = []
        for rows in slice_by_size([len(text) for text in texts]):
            windows = TokenizedTexts(texts[rows], LOWER_CASE).windows(
                shingle_words, short_texts=True
            )
            for start, end in pairwise(
                np.searchsorted(windows.text, range(len(texts[rows]) + 1))
            ):
                tokens = np.sort(windows.hash[start:end])
                self.sets.append(tokens[run_start_mask(tokens)])
        self.keys = np.concatenate(self.sets)

    def result(self, doc_freqs: np.ndarray) -> pa.Table:
        """Return each candidate set's digest and, once per digest, its shared tokens by rarity."""
        sizes = np.array([len(tokens) for tokens in self.sets])
        offsets = lengths_to_offsets(sizes)
        n_shared = np.diff(lengths_to_offsets(doc_freqs > 1)[offsets])
        digests, min_hashes, shared_tokens = ([None] * len(sizes) for _ in range(3))
        seen = set()
        for row in np.flatnonzero(
            (sizes > 0) & (100 * n_shared >= self.min_percent * sizes)
        ):
            digests[row] = xxhash.xxh3_128_digest(self.sets[row])
            if digests[row] not in seen:
                seen.add(digests[row])
                freq_order = np.argsort(
                    doc_freqs[offsets[row] : offsets[row + 1]], kind="stable"
                )
                shared_tokens[row] = self.sets[row][freq_order[-n_shared[row] :]].view(
                    np.int64
                )
                min_hashes[row] = shared_tokens[row][: n_shared[row] // 2 + 1].min()
        return pa.table(
            {
                "doc_id": self.table["doc_id"],
                "doc_key": self.table["doc_key"].cast(
                    pa.struct({"rank": "int64", "tag": "int64"})
                ),
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "family": pa.array(min_hashes, pa.int64()),
                "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
            }
        )


def _assign_node_groups(sets: DataFrame) -> DataFrame:
    """Create one node per distinct candidate set and assign it a group. Group ids are negative."""
    nodes = (
        sets.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min(when(col("family").isNotNull(), col("row"))).alias("node"),
            count("*").alias("copies"),
            F.min("n_shingles").alias("size"),
            F.min("family").alias("family"),
        )
    )
    n_groups = ceil(greatest(count("*") / GROUP_NODES, F.sum("size") / GROUP_TOKENS))
    group_counts = aggregate_for_skew_join(nodes, "family", n_groups.alias("n_groups"))
    group_id = xxhash64("family", pmod(xxhash64("digest"), "n_groups")).bitwiseOR(
        -(2**63)
    )
    return nodes.join(group_counts, "family").select(
        "digest", "node", "copies", "size", group_id.alias("group")
    )


def _aggregate_groups(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Aggregate each group's members and the sorted union of their tokens."""
    tokens = sets.filter(col("family").isNotNull()).select(
        col("row").alias("node"), "tokens"
    )
    union = sort_array(array_distinct(flatten("members.tokens")))
    return (
        nodes.join(tokens, "node")
        .groupBy("group")
        .agg(collect_list(struct("node", "copies", "size", "tokens")).alias("members"))
        .withColumns({"n_members": F.size("members"), "union": union})
    )


def _find_shared_prefix_tokens(groups: DataFrame, min_percent: int) -> DataFrame:
    """Find the prefix (rarest) tokens shared by multiple groups, and a central group for each.

    If a token is the rarest that two nodes share, only it and the tokens after it can overlap.
    ``reach`` is the largest size of the other set for which that overlap meets the threshold.
    """
    min_overlap = ceil(col("size") * min_percent / 100)
    prefix_len = (F.size("tokens") - min_overlap + 1).cast("int")
    max_overlap = (col("n_shared") - col("rank")).cast("long")
    max_match_size = floor(max_overlap * (100 + min_percent) / min_percent) - col(
        "size"
    )
    prefix_tokens = (
        groups.select("group", inline("members"))
        .withColumns(
            {"n_shared": F.size("tokens"), "rarest": F.slice("tokens", 1, prefix_len)}
        )
        .select(
            "group",
            "node",
            "size",
            "n_shared",
            posexplode("rarest").alias("rank", "token"),
        )
        .select("token", "group", "node", "size", max_match_size.alias("reach"))
    )
    centres = aggregate_for_skew_join(
        prefix_tokens,
        "token",
        max_by("group", col("reach") / col("size")).alias("centre"),
        (F.min("group") < F.max("group")).alias("in_several"),
    )
    return prefix_tokens.join(centres.filter("in_several").drop("in_several"), "token")


def _ordered_pair(one: str, other: str) -> tuple[Column, Column]:
    return least(one, other).alias("queries"), greatest(one, other).alias("group")


def _find_candidate_pairs(matrix: DataFrame, components: DataFrame) -> DataFrame:
    """Find group pairs that could contain a link, ignoring links within a large component.

    All nodes of a large component share one ``party`` key and are matched as a unit, so pairs
    within the component are never generated. Other nodes use their group id as the key.
    """
    component_sizes = aggregate_for_skew_join(
        components, "root", count("*").alias("count")
    )
    large_components = component_sizes.filter(col("count") >= GROUP_NODES)
    party_key = when(col("count").isNull(), col("group")).otherwise(col("root"))
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    group_bounds = (
        with_root(matrix, components)
        .join(large_components, "root", "left")
        .groupBy("token", party_key.alias("party"), "group")
        .agg(*size_bounds)
    )
    renames = {name: f"other_{name}" for name in ("party", "group", "size", "reach")}
    party_bounds = (
        group_bounds.groupBy("token", "party")
        .agg(*size_bounds)
        .withColumnsRenamed(renames)
    )
    size_filter = "size <= other_reach AND other_size <= reach"
    return (
        group_bounds.join(party_bounds, "token")
        .filter(f"party < other_party AND {size_filter}")
        .drop("other_size", "other_reach")
        .join(group_bounds.withColumnsRenamed(renames), ["token", "other_party"])
        .filter(size_filter)
        .select(*_ordered_pair("group", "other_group"))
        .distinct()
    )


def _compare_groups(pairs: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """Find the links between the two groups of each pair, summarized per node."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link_batches = [
                _verify_group_candidates(
                    queries.values, members.values, union.values.to_numpy(), min_percent
                )
                for queries, members, union in zip(*batch.columns)
            ]
            if link_batches := [links for links in link_batches if links is not None]:
                yield pa.concat_batches(link_batches)

    query_groups = groups.select(
        col("group").alias("queries"), col("members").alias("asking")
    )
    joined = pairs.join(query_groups, "queries").join(groups, "group")
    return joined.select("asking", "members", "union").mapInArrow(
        compare_batches, LINKED_NODES
    )


class _GroupMembers:
    """The nodes of a group, with their tokens restricted to a given token union."""

    def __init__(self, members: pa.StructArray, union: np.ndarray) -> None:
        node, copies, size, tokens = members.flatten()
        self.node = node.to_numpy()
        self.copies = copies.to_numpy()
        self.size = size.to_numpy()
        found, self.columns = find_sorted(union, tokens.flatten().to_numpy())
        self.rows = lengths_to_parent_indices(tokens.value_lengths().to_numpy())[found]

    def incidence(self, first: int, end: int) -> np.ndarray:
        in_range = (first <= self.columns) & (self.columns < end)
        matrix = np.zeros((len(self.node), end - first), np.float32)
        matrix[self.rows[in_range], self.columns[in_range] - first] = 1
        return matrix


def _verify_group_candidates(
    query_group: pa.StructArray,
    group: pa.StructArray,
    union: np.ndarray,
    min_percent: int,
) -> pa.RecordBatch | None:
    """Prune queries by overlap with the group's union, then compare the rest with its members."""
    queries = _GroupMembers(query_group, union)
    upper_bounds = np.bincount(queries.rows, minlength=len(queries.node))
    candidates = np.flatnonzero(100 * upper_bounds >= min_percent * queries.size)
    if not len(candidates):
        return None
    members = _GroupMembers(group, union)
    overlap = np.zeros((len(candidates), len(members.node)), np.int64)
    for first, end in pairwise([*range(0, len(union), TOKENS_PER_PRODUCT), len(union)]):
        product = (
            queries.incidence(first, end)[candidates] @ members.incidence(first, end).T
        )
        overlap += product.astype(np.int64)
    linked = 100 * overlap >= min_percent * (
        queries.size[candidates, None] + members.size - overlap
    )
    if queries.node[0] in members.node:
        linked &= queries.node[candidates, None] < members.node
    return summarize_links(
        linked,
        (queries.node[candidates], members.node),
        (queries.copies[candidates], members.copies),
    )


def _build_document_results(
    sets: DataFrame, nodes: DataFrame, count_links: bool
) -> DataFrame:
    docs = sets.select("doc_id", "doc_key", "n_shingles", "digest")
    linked = docs.join(nodes, "digest")
    first_docs = aggregate_for_skew_join(
        linked,
        "root",
        F.min("doc_id").alias("component_id"),
        F.min("doc_key").alias("first"),
    )
    linked = linked.join(first_docs, "root").withColumn(
        "kept", col("doc_key") == col("first")
    )
    singletons = docs.filter(col("digest").isNull()).withColumns(
        {
            "component_id": col("doc_id"),
            "kept": lit(True),
            "n_links": lit(0).cast("long"),
        }
    )
    columns = [
        "doc_id",
        "doc_key",
        "n_shingles",
        "component_id",
        "kept",
        *["n_links"] * count_links,
    ]
    return linked.select(columns).union(singletons.select(columns))
