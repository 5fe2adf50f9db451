"""Documents whose sets of word shingles are nearly equal, found through a token-group matrix.

Similar documents are put into groups, and a matrix tells which shingles each group holds.  Only
groups that hold enough of a document's shingles are opened.  Documents are looked up by
their rarest shingles alone: two similar sets share a number of them that follows from
their sizes, so nothing is lost.  Equal sets are one node of the search.

A first pass links documents inside their own group.  In the second one documents look into
other groups, but only for documents that are not connected to them yet, which leaves little to
compare where thousands of copies resemble each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.tables import read_table, row_key, stored
from gridspark.session import session_settings

COMMON_SHARE = 1 / 2000     # shingles in more of the documents are looked up last
WORDS_AT_ONCE = 1 << 16
SHINGLES_AT_ONCE = 2_000_000
GROUP_SHINGLES = 1_000_000  # of one group that are held in one task
LEADERS = 8                 # documents of a group that also join the groups of their other shingles
# Texts that no group needs are sifted out before they are shuffled, whatever the table's size.
SIFT_TEXTS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
              "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
              "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "4g"}
_CODES = np.random.default_rng(42).integers(0, 1 << 64, 256, np.uint64)     # one number a byte value
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shared_at_least(size: int | Column, percent: int) -> int | Column:
    """Shingles that a set of ``size`` shares with any set similar to ``percent`` per cent."""
    return F.ceil(size * percent / 100).cast("int") if isinstance(size, Column) else -(-size * percent // 100)


def looked_up(size: int | Column) -> int | Column:
    """Shared shingles among the rarest that a pair must show, if its smaller set has ``size``."""
    return 1 + (F.floor(size / 20).cast("int") if isinstance(size, Column) else size // 20)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    factors = np.full((2, size), [[base], [pow(base, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def _run_hashes(words: list[bytes], words_each: int) -> np.ndarray:
    """A hash of each run of ``words_each`` words, from running sums over all characters."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    power, inverse = _powers(1 << len(text).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(_CODES[text] * power[:len(text)], dtype=np.uint64))
    gaps, count = np.flatnonzero(text == 32), max(len(words) - words_each + 1, 1)
    starts, ends = np.append(0, gaps + 1)[:count], np.append(gaps, len(text))[-count:]
    found = (sums[ends] - sums[starts]) * inverse[starts]
    found ^= found >> np.uint64(32)
    found *= _MIX
    return found ^ (found >> np.uint64(29))


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words_each`` words, or of all words if there are fewer.

    Words are separated by ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    found = np.concatenate([_run_hashes(words[at:at + WORDS_AT_ONCE + words_each - 1], words_each)
                            for at in range(0, max(len(words) - words_each + 1, 1), WORDS_AT_ONCE)]).view(np.int64)
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]


def common_shingles(docs: DataFrame, words_each: int) -> pd.Series:
    """Counts of the shingles that many documents hold, by shingle.

    Shingles met once in a stretch of documents are not counted there, so counts are lower
    bounds; they only decide in which order shingles are looked up.  At most 2,000 times the
    mean size of a set are returned.
    """
    def repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(sets: list[np.ndarray]) -> pd.DataFrame:
            shingle, n = np.unique(np.concatenate(sets), return_counts=True)
            return pd.DataFrame({"shingle": shingle[n > 1], "n": n[n > 1]})
        sets, held = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for text in batch["text"]:
                sets.append(shingle_set(text, words_each))
                held += len(sets[-1])
                if held >= SHINGLES_AT_ONCE:
                    yield counted(sets)
                    sets, held = sets[:1], 0
        yield counted(sets)

    least = max(16, int(docs.count() * COMMON_SHARE))
    counts = docs.select("text").mapInPandas(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).toPandas().set_index("shingle")["n"].sort_index()


def marked_documents(docs: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``doc_id``, ``key``, the set's size ``n`` and name ``node``, and its rarest shingles ``rare``."""
    common = common_shingles(docs, words_each)
    shingles, counts = common.index.to_numpy(np.int64), np.append(common.to_numpy(np.int64), 0)

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, nodes, rare = [], [], []
            for text in batch["text"]:
                own = shingle_set(text, words_each)
                at = np.searchsorted(shingles, own)
                known = shingles[np.minimum(at, len(shingles) - 1)] == own if len(shingles) else np.zeros(len(own), bool)
                order = np.lexsort((own, np.where(known, counts[at], 0)))
                sizes.append(len(own))
                nodes.append(xxhash.xxh64_intdigest(own.tobytes()))
                rare.append(own[order[:len(own) - shared_at_least(len(own), percent) + looked_up(len(own))]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "key": batch["key"], "n": sizes,
                                "node": np.array(nodes, np.uint64).view(np.int64), "rare": rare})

    return docs.select("doc_id", "text", row_key().alias("key")).mapInPandas(
        mark, "doc_id long, key long, n long, node long, rare array<long>")


class Matrix:
    """Which of several shingle sets hold which shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, first = np.unique(flat[order], return_index=True)
        self.ends = np.append(first, len(flat))

    def similar(self, own: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets similar to ``own``; none are opened if the union shares too little."""
        at = np.minimum(np.searchsorted(self.union, own), len(self.union) - 1)
        at = at[self.union[at] == own]
        if len(at) < shared_at_least(len(own), percent):
            return np.zeros(0, np.int64)
        start, count = self.ends[at], self.ends[at + 1] - self.ends[at]
        places = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
        shared = np.bincount(self.owner[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(own) - shared))


def linking_edges(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect the same sets as all similar pairs would.

    A set is compared only with those that are not connected yet.
    """
    edges, left, queue = [], np.arange(len(sets)), []
    matrix, members = Matrix(sets), left
    waiting = np.ones(len(sets), bool)
    while len(left):
        if not queue:
            queue, waiting[left[0]] = [int(left[0])], False
        else:
            at = queue.pop()
            near = members[matrix.similar(sets[at], percent)]
            near = near[waiting[near]]
            waiting[near] = False
            edges += [(at, int(i)) for i in near]
            queue += near.tolist()
        left = left[waiting[left]]
        if len(left) and 2 * len(left) < len(members):
            members, matrix = left, Matrix([sets[i] for i in left])
    return edges


def shared_shingles(marked: DataFrame, percent: int) -> DataFrame:
    """``shingle``, ``node``, ``n`` and ``group`` for rare shingles that several sets hold.

    A node's group is the shingle that most documents hold among its own.  Sets that share too
    few shingles to be similar to any other are left out.
    """
    holding = Window.partitionBy("shingle")
    every = (marked.where("n > 0").select("node", "n", F.explode("rare").alias("shingle"))
             .select("*", F.count("*").over(holding).alias("holders"), F.min("node").over(holding).alias("low"),
                     F.max("node").over(holding).alias("high")))
    of_node = Window.partitionBy("node")
    every = (every.where("low < high").drop("low", "high").distinct()
             .select("*", F.count("*").over(of_node).alias("shared"),
                     F.max(F.struct("holders", "shingle")).over(of_node)["shingle"].alias("group")))
    return stored(every.where(F.col("shared") >= looked_up(shared_at_least(F.col("n"), percent)))
                  .select("shingle", "node", "n", "group"), "shared-shingles")


def with_sets(placed: DataFrame, docs: DataFrame, marked: DataFrame, words_each: int) -> DataFrame:
    """``placed`` (``node`` and other columns) with each node's ``shingles``, read from one of its documents.

    The rows of a block, or of one of its tasks, follow each other in one partition.
    """
    read_set = F.pandas_udf(lambda texts: texts.map(partial(shingle_set, words_each=words_each)), "array<long>")

    # A node's places travel with the name of its text, so that its set is not shuffled to meet them.
    # They are stored before they meet the texts, so that Spark knows their size.
    places = stored(placed.groupBy("node").agg(F.collect_list(F.struct(*[c for c in placed.columns if c != "node"]))
                                               .alias("places")), "group-members")
    wanted = stored(marked.join(places.select("node"), "node", "left_semi").groupBy("node", "key")
                    .agg(F.count("*").alias("rows")).groupBy("node").agg(F.min(F.struct("key", "rows")).alias("first"))
                    .join(places, "node").select("node", "first.*", "places"), "texts-to-read")
    texts = docs.select(row_key().alias("key"), "text").join(wanted, "key")
    # Only repeated rows share a key.
    once = texts.where("rows = 1").union(texts.where("rows > 1").dropDuplicates(["node"]))
    # Texts are sent to their groups and become sets there: they compress, hashes do not.
    groups = [c for c in ("group", "block", "task") if c in placed.columns]
    return (once.select("node", "text", F.explode("places").alias("place")).select("node", "text", "place.*")
            .repartition(*groups).sortWithinPartitions(*groups).withColumn("shingles", read_set("text")).drop("text"))


def each_block(batches: Iterator[pd.DataFrame], keys: list[str],
               function: Callable[[pd.DataFrame], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``function`` of each run of rows with equal ``keys``, which may reach over several batches."""
    held, last = [], None
    for batch in batches:
        for key, rows in batch.groupby(keys, sort=False):
            if held and key != last:
                yield function(pd.concat(held, ignore_index=True))
                held = []
            held.append(rows)
            last = key
    if held:
        yield function(pd.concat(held, ignore_index=True))


def grouped_nodes(shared: DataFrame) -> DataFrame:
    """``group``, ``block``, ``node`` and ``n`` of each node.

    Groups too large for one task are cut into blocks.
    """
    home = stored(shared.select("node", "n", "group").distinct(), "document-groups")
    blocks = home.groupBy("group").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    return stored(home.join(blocks, "group").select(
        "group", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"), "node", "n"), "document-groups")


def links_inside_groups(shared: DataFrame, groups: DataFrame, read_sets: Callable[[DataFrame], DataFrame],
                        percent: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect all similar nodes of one block of a group.

    Nodes that share too few shingles with the rest of their group are left out.  A few leaders of each group visit all blocks of the groups that their other shingles
    name, which ties the blocks and groups of one family together.
    """
    def link(block: pd.DataFrame) -> pd.DataFrame:
        nodes = block["node"].to_numpy()
        found = np.array(linking_edges(block["shingles"].to_list(), percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    holding = Window.partitionBy("shingle", "group")
    enough = (shared.select("node", "n", F.min("node").over(holding).alias("low"), F.max("node").over(holding).alias("high"))
              .where("low < high").groupBy("node", "n").count()
              .where(F.col("count") >= looked_up(shared_at_least(F.col("n"), percent))))
    groups = stored(groups.join(enough.select("node"), "node", "left_semi").select("group", "block", "node"), "document-groups")
    by_hash = Window.partitionBy("group").orderBy(F.xxhash64("node"), "node")
    leaders = groups.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= LEADERS).select("node")
    guests = (shared.select("node", F.col("shingle").alias("group")).join(leaders, "node", "left_semi")
              .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= 2 * LEADERS)
              .join(groups.select("group", "block").distinct(), "group"))
    placed = groups.union(guests.select("group", "block", "node")).distinct()
    return read_sets(placed).mapInPandas(partial(each_block, keys=["group", "block"], function=link), "a long, b long")


def links_between_groups(shared: DataFrame, groups: DataFrame, components: DataFrame,
                         read_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Edges from nodes to similar ones in other groups, as far as ``components`` do not connect them yet.

    The matrix holds, for each shingle and block of a group, the sizes and components of the
    nodes behind it.  A node asks the later blocks that share enough of its shingles.
    """
    def look(block: pd.DataFrame) -> pd.DataFrame:
        asked, held = block[block["asks"]], block[~block["asks"]]
        matrix, nodes, family = Matrix(held["shingles"].to_list()), held["node"].to_numpy(), held["component"].to_numpy()
        found = [np.zeros((0, 2), np.int64)]
        for node, own, component in zip(asked["node"], asked["shingles"], asked["component"]):
            near = matrix.similar(own, percent)
            near = near[family[near] != component]
            near = near[np.unique(family[near], return_index=True)[1]]
            found.append(np.column_stack((np.full(len(near), node), nodes[near])))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    placed = stored(groups.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")),
                    "document-groups")
    # Few shingles are held by several components, so the rest of a node's columns join later.
    holding = Window.partitionBy("shingle")
    mixed = (shared.select("shingle", "node").join(placed.select("node", "component"), "node")
             .select("shingle", "node", F.min("component").over(holding).alias("low"),
                     F.max("component").over(holding).alias("high")).where("low < high").select("shingle", "node"))
    rows = stored(stored(mixed, "mixed-shingles").join(placed, "node"), "mixed-shingles")
    matrix = (rows.groupBy("shingle", F.col("group").alias("to_group"), F.col("block").alias("to_block"))
              .agg(F.min("n").alias("least"), F.max("n").alias("most"),
                   F.min("component").alias("low"), F.max("component").alias("high")))
    needed = shared_at_least(F.col("n"), percent)
    pairs = (rows.join(matrix, "shingle")
             .where("group < to_group or (group = to_group and block < to_block)")
             .where("low <> component or high <> component")
             .where((F.col("most") >= needed) & (shared_at_least(F.col("least"), percent) <= F.col("n")))
             .groupBy("node", "n", "component", "to_group", "to_block").count().where(F.col("count") >= looked_up(needed)))
    pairs = stored(pairs.selectExpr("to_group as group", "to_block as block", "node", "n", "component"), "groups-to-open")
    # Many nodes may ask one block; they are dealt to several tasks, which all hold the block.
    tasks = pairs.groupBy("group", "block").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("tasks"))
    asking = pairs.join(tasks, ["group", "block"]).select(
        "group", "block", F.pmod(F.xxhash64("node"), "tasks").cast("int").alias("task"), "node", "component",
        F.lit(True).alias("asks"))
    holding = placed.join(tasks, ["group", "block"]).select(
        "group", "block", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), "node", "component",
        F.lit(False).alias("asks"))
    return read_sets(asking.union(holding)).mapInPandas(
        partial(each_block, keys=["group", "block", "task"], function=look), "a long, b long")


def similar_documents(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of ``words_each``-word shingles share at least
    ``percent`` per cent of their union; a component is named by its smallest ``doc_id``.  A
    text with fewer words has one shingle, its whole sequence.  Null texts and texts without
    words have none and are linked with nothing.  Rows with a null id take part; a component
    without any id has a null name.  Repeated rows stay.
    """
    marked = stored(marked_documents(docs, words_each, percent), "marked-documents")
    shared = shared_shingles(marked, percent)
    groups = grouped_nodes(shared)
    read_sets = partial(with_sets, docs=docs, marked=marked, words_each=words_each)
    with session_settings(docs.sparkSession, SIFT_TEXTS):
        inside = stored(links_inside_groups(shared, groups, read_sets, percent), "shingle-links")
    families = connected_components(inside)
    with session_settings(docs.sparkSession, SIFT_TEXTS):
        between = stored(links_between_groups(shared, groups, families, read_sets, percent), "shingle-links")
    components = connected_components(inside.union(between))
    named = (marked.groupBy("node").agg(F.min("doc_id").alias("lowest")).join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    names = stored(named.join(lowest, "component").select("node", "component_id"), "component-names")
    return marked.join(names, "node").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_families(spark: SparkSession, data_root: str) -> DataFrame:
    """Families of stored documents that share 85 per cent of their four-word shingles."""
    return similar_documents(read_table(spark, data_root, "documents"), words_each=4, percent=85)
