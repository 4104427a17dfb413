"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Texts with the same shingle set are collapsed into one node, so they are compared only once.
2. Each node is indexed by the (coordinate, value) pairs of its signature, and the length of each
   posting list is counted.
3. Prefix filtering: two nodes with enough collisions must share one of their shortest few posting
   lists (their prefix), so only those lists are merged. The long lists are skipped; a pair's
   collisions in them are counted directly from the two signatures.
4. Candidate pairs at or above the match threshold are verified on their full shingle sets.

The lists are merged in two passes. The first compares each member only with its list's leader (the
member with the highest ``typicality``), which connects a near-duplicate cluster of any size in
linear time. The second compares the members still outside their list's largest component with all
other members, so no edge is missed. Lists are partitioned into tiles of bounded size, and nodes
that are already connected are never compared.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelbook.graph.components import label_components
from reelbook.llm.documents import identity, filter_by_identity, staged, text_or_empty
from reelbook.llm.minhash import (
    SimilarityConfig,
    confirm_links,
    count_collisions,
    sketch,
)
from reelbook.operators.skew import skew_safe_join
from reelbook.sources.scratch import frees_scratch

# Approximate shingle count per side of a tile, including a fixed cost for each member's signature.
SHINGLES_PER_BLOCK = 400_000
_SIGNATURE_SHINGLES = 250
# Within a tile, postings are identified by the lowest 31 bits of their keys.
_SHORT_KEY_LIMIT = 2**31


@frees_scratch
def mark_near_copies(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the component), ``kept`` (whether that id is the row's own) and the row's ``identity``.

    A text that is null or has no words matches nothing. Rows that share an id are evaluated on
    their own texts, and duplicate rows get the same result. ``component_id`` is null only if the
    component has no non-null id. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(identity(), text_or_empty())
    schema = (
        f"identity {texts.schema['identity'].dataType.simpleString()}, "
        "size long, digest binary, signature array<long>"
    )
    sketches = texts.mapInArrow(partial(sketch, rule=rule), schema)
    sketches = staged(sketches.withColumn("node", F.monotonically_increasing_id())).rows
    nodes = staged(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("node", "identity", "size")).alias("first"),
            F.min("identity.doc_id").alias("least_id"),
        )
        .select("digest", "least_id", "first.*")
    ).rows

    with staged(
        _build_posting_profiles(sketches, rule).join(nodes, "node")
    ) as profiles:
        candidates = skew_safe_join(
            texts, profiles.rows.select("identity", "node"), "identity"
        )
        with staged(
            candidates.select("node", "text").dropDuplicates(["node"])
        ) as node_texts:
            merger = _PostingListMerger(
                profiles.rows, node_texts.rows, rule, block_shingles
            )
            components = _find_components(profiles.rows, merger, rule)

    min_ids = components.groupBy("component").agg(F.min("least_id").alias("linked_id"))
    linked_ids = skew_safe_join(components, min_ids, "component").select(
        "node", "linked_id"
    )
    groups = nodes.join(linked_ids, "node", "left").select(
        "digest", F.least("least_id", "linked_id").alias("group_id")
    )
    component_id = F.coalesce("group_id", "identity.doc_id")
    return skew_safe_join(sketches, groups, "digest", "left").select(
        "identity.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("identity.doc_id")).alias("kept"),
        "identity",
    )


@frees_scratch
def drop_near_copies(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``mark_near_copies`` keeps, deduplicated and with all their columns."""
    kept_identities = staged(
        mark_near_copies(docs, rule).filter("kept").select("identity")
    )
    return filter_by_identity(docs, kept_identities.rows)


def _build_posting_profiles(sketches: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the nodes with enough shared postings to match, with their keys sorted rarest first.

    Duplicates in different tasks are all counted, which is cheaper than shuffling their signatures
    to deduplicate them. This affects only the order of the lists, and any order finds all pairs.
    """
    postings = sketches.select("node", F.explode("signature").alias("key"))
    shared_keys = (
        postings.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    )
    keys_by_frequency = F.sort_array(F.collect_list(F.struct("members", "key")))["key"]
    return (
        skew_safe_join(postings, shared_keys, "key")
        .groupBy("node")
        .agg(keys_by_frequency.alias("keys"), F.sum("members").alias("typicality"))
        .filter(F.size("keys") >= rule.min_matches)
    )


class _PostingListMerger:
    """Finds near-duplicate edges by comparing each posting list's probes with all its members."""

    def __init__(
        self,
        profiles: DataFrame,
        texts: DataFrame,
        rule: SimilarityConfig,
        block_shingles: int,
    ):
        short_keys = F.transform(
            "keys", lambda key: F.pmod(key, F.lit(_SHORT_KEY_LIMIT)).cast("int")
        )
        self._keys = profiles.select("node", short_keys.alias("keys"))
        self._texts = texts
        self._rule = rule
        self._block_shingles = block_shingles

    def links(self, members: DataFrame) -> DataFrame:
        """Return the verified edges (``a``, ``b``) between node labels.

        ``members`` has the posting list's ``key``, a ``node`` with its ``size`` and ``label``, the
        list's ``rank`` among that node's lists, and a ``probes`` flag marking the probe nodes.
        """
        candidates = (
            skew_safe_join(self._tiles(members), self._keys, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(count_collisions, rule=self._rule),
                "tile long, node long, label long, partners array<long>",
            )
        )
        return (
            skew_safe_join(candidates, self._texts, "node")
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
            .mapInArrow(partial(confirm_links, rule=self._rule), "a long, b long")
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split each list into blocks, probes first, and pair each probe block with every block."""
        is_probe = F.col("probes")

        def count_blocks(condition):
            load = F.sum(
                F.when(condition, F.col("size") + _SIGNATURE_SHINGLES).otherwise(0)
            )
            return F.least(F.ceil(load / self._block_shingles), F.count_if(condition))

        block_counts = members.groupBy("key").agg(
            count_blocks(is_probe).alias("probing"),
            count_blocks(~is_probe).alias("probed"),
        )
        n_probe = F.col("probing")
        n_target = F.col("probed")
        node_hash = F.xxhash64("node")
        block = F.when(is_probe, F.pmod(node_hash, n_probe)).otherwise(
            n_probe + F.pmod(node_hash, n_target)
        )
        last_paired_block = F.when(is_probe, n_probe + n_target).otherwise(n_probe) - 1
        block_pair = {
            "near_block": F.least("block", "met"),
            "far_block": F.greatest("block", "met"),
        }
        return (
            skew_safe_join(members, block_counts.filter(n_probe > 0), "key")
            .withColumn("block", block)
            .withColumn(
                "met", F.explode(F.sequence(F.lit(0).cast("long"), last_paired_block))
            )
            .withColumns(block_pair)
            .withColumn("tile", F.xxhash64("key", *block_pair))
            .select("tile", *block_pair, "block", "node", "size", "label", "rank")
        )


def _find_components(
    profiles: DataFrame, merger: _PostingListMerger, rule: SimilarityConfig
) -> DataFrame:
    """Return each node in ``profiles`` with its ``least_id`` and connected ``component``."""
    nodes = profiles.select("node", "least_id")
    with staged(_build_prefix_postings(profiles, rule)) as postings:
        with staged(_group_postings_by_leader(postings.rows)) as members:
            nodes = label_components(nodes, "node", merger.links(members.rows))
        nodes = staged(nodes.withColumnRenamed("component", "label")).rows
        with staged(
            _filter_unconnected_lists(postings.rows.join(nodes, "node"))
        ) as members:
            return staged(
                label_components(nodes, "label", merger.links(members.rows))
            ).rows


def _build_prefix_postings(profiles: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the postings in each node's prefix, excluding the posting of each list's ``leader``."""
    prefix = F.slice("keys", 1, F.size("keys") - rule.min_matches + 1)
    member = F.struct("typicality", "node", "size").alias("member")
    postings = profiles.select(member, F.posexplode(prefix).alias("rank", "key"))
    leaders = postings.groupBy("key").agg(F.max("member").alias("leader"))
    return (
        skew_safe_join(postings, leaders, "key")
        .filter("member.node != leader.node")
        .select("key", "rank", "member.node", "member.size", "leader")
    )


def _group_postings_by_leader(postings: DataFrame) -> DataFrame:
    """Merge the posting lists that share a leader into one list, with the leader as its probe."""
    follower = F.struct("node", "size", F.lit(False).alias("probes"))
    leader = F.struct("leader.node", "leader.size", F.lit(True).alias("probes"))
    members = postings.select(
        F.col("leader.node").alias("key"), F.inline(F.array(follower, leader))
    )
    return members.distinct().withColumns({"label": F.col("node"), "rank": F.lit(0)})


def _filter_unconnected_lists(postings: DataFrame) -> DataFrame:
    """Keep the lists that span multiple components, marking nodes outside the largest as probes."""
    largest_components = (
        postings.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("core"),
            F.count("*").alias("labels"),
        )
        .filter("labels > 1")
    )
    is_probe = (F.col("label") != F.col("core")).alias("probes")
    unconnected = skew_safe_join(postings, largest_components, "key")
    return unconnected.select("key", "rank", "node", "size", "label", is_probe)
