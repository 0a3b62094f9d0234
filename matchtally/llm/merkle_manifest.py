"""A manifest of hashes that proves which documents of a corpus are unchanged.

Every document is a leaf, the hash of its fields. Per source, leaves in id order are hashed
in runs of sixteen, level by level, down to one subroot; the subroots, in source order, are
hashed the same way to the root. Whoever keeps the root can check one document with the
hashes beside its path (its proof), without the rest of the corpus.

Each built level is stored as node rows: the node, its parent, its slot there and the hashes
of its members. A recursive query then climbs from the leaves to the root; at every step it
appends the siblings to the proof and folds the document's hash, as found now, into the
parent's. The leaves of one run share everything above that run, so they climb as one row
and a proof is carried once for sixteen documents.

* nulls hash as ``-``, so a null differs from an empty text; a null source comes first, as do
  null ids within a source;
* rows that repeat an id are leaves of their own, ordered by their hash;
* one document alone is its own subroot, and one source's subroot is the root;
* an empty table gives no rows and has no root; other columns of the input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtally.llm.common import placed, staged
from matchtally.operators.sequence import scan

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass(frozen=True)
class Manifest:
    """``runs`` holds the leaves in runs, ``nodes`` every node above them with the link to its parent."""

    runs: DataFrame
    nodes: DataFrame
    root: str | None


def leaf_hash(fields: dict[str, Column]) -> Column:
    """SHA-256 over the fields, each ``-`` if null, else its length in bytes, a colon and the value."""
    parts = []
    for name in FIELDS:
        value = fields[name].cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _leaves(docs: DataFrame, found_text: str) -> DataFrame:
    """``doc_id, source, leaf, found``: the recorded hash and that of the text as found now."""
    fields = {name: F.col(name) for name in FIELDS}
    same = F.col("text").eqNullSafe(F.col(found_text))
    hashed = docs.select("doc_id", "source", leaf_hash(fields).alias("leaf"), F.when(~same, leaf_hash(fields | {"text": F.col(found_text)})).alias("found"))
    return staged(hashed.withColumn("found", F.coalesce("found", "leaf")), "manifest-leaves")


def _name(tree: str, level: int, place: Column) -> Column:
    return F.concat_ws("/", F.lit(tree), F.lit(str(level)), F.col("start").cast("string"), place.cast("string"))


def _linked(nodes: DataFrame, tree: str, level: int) -> DataFrame:
    """Name the nodes of one level and link them to their parents; the last node of a tree has none."""
    return nodes.withColumn("node", _name(tree, level, F.col("place"))).withColumn(
        "parent", F.when(F.col("members") > 1, _name(tree, level + 1, F.floor(F.col("place") / FANOUT)))
    ).withColumn("slot", (F.col("place") % FANOUT).cast("int"))


def _levels(first: DataFrame, tree: str) -> list[DataFrame]:
    """The linked levels from ``first`` (``start, place, members, hash, below``) up to one node per tree.

    Each level is a sixteenth of the one below it and is stored before the next is built.
    """
    level, widest = 0, first.agg(F.max("members")).first()[0] or 0
    levels = [staged(_linked(first, tree, level), "manifest-nodes")]
    while widest > 1:
        level, widest = level + 1, -(-widest // FANOUT)
        runs = levels[-1].where("members > 1").groupBy("start", F.floor(F.col("place") / FANOUT).alias("place"), "members").agg(
            F.sort_array(F.collect_list(F.struct("slot", "hash"))).getField("hash").alias("below"))
        above = runs.withColumn("members", F.ceil(F.col("members") / FANOUT)).withColumn("hash", F.sha2(F.array_join("below", ""), 256))
        levels.append(staged(_linked(above, tree, level), "manifest-nodes"))
    return levels


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def build_manifest(docs: DataFrame, found_text: str = "text") -> Manifest:
    """Hash all documents into one tree.

    ``found_text`` names the column with each text as it is found now, if it is to be
    checked against the recorded ``text``.
    """
    leaves = placed(_leaves(docs, found_text), "source", ["doc_id", "leaf", "found"])
    entry = F.struct("place", "doc_id", "leaf", "found")
    runs = leaves.groupBy("start", F.floor(F.col("place") / FANOUT).alias("place"), "members").agg(F.sort_array(F.collect_list(entry)).alias("leaves"))
    hashes = F.col("leaves.leaf")
    # A source of one document has no run to hash: the leaf is the subroot.
    run_hash = F.when(F.col("members") == 1, hashes[0]).otherwise(F.sha2(F.array_join(hashes, ""), 256))
    runs = staged(runs.withColumn("hash", run_hash).withColumn("members", F.ceil(F.col("members") / FANOUT)), "manifest-runs")
    below = F.lit(None).cast("array<string>").alias("below")
    by_source = _union(_levels(runs.select("start", "place", "members", "hash", below), "source"))

    subroots = by_source.where(F.col("parent").isNull())
    sources = subroots.count()
    order = scan(subroots.select(F.col("start").alias("source"), "node", "hash"), [F.col("source")], carry=[], position="_at")
    top = order.select("source", "node", "hash", F.lit(0).cast("long").alias("start"), (F.col("_at") - 1).alias("place"), F.lit(sources).cast("long").alias("members"))
    top = staged(top, "manifest-subroots")
    upper = _levels(top.select("start", "place", "members", "hash", below), "root")
    # A source's last node goes on into the upper tree, in the place of its first-level node.
    links = _linked(top, "root", 0).select(F.col("source").alias("start"), F.col("parent").alias("up"), F.col("slot").alias("up_slot"), F.col("hash").alias("subroot"))
    joined = by_source.join(links, "start").select(
        "node", F.coalesce("parent", "up").alias("parent"), F.when(F.col("parent").isNull(), F.col("up_slot")).otherwise(F.col("slot")).alias("slot"),
        "hash", "below", "start", "place", "subroot")
    above = [level.select("node", "parent", "slot", "hash", "below", F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("place"),
                          F.lit(None).cast("string").alias("subroot")) for level in upper[1:]]
    nodes = staged(_union([joined, *above]), "manifest")
    root = nodes.where(F.col("parent").isNull()).first()
    return Manifest(runs, nodes, root and root["hash"])


CLIMB = """
WITH RECURSIVE climb(run, parent, slot, siblings, folded) AS (
  SELECT node, parent, slot, '', found FROM {runs}
  UNION ALL
  SELECT c.run, n.parent, n.slot,
         concat(c.siblings, array_join(filter(n.below, (h, i) -> i <> c.slot), '')),
         transform(c.folded, f -> sha2(array_join(transform(n.below, (h, i) -> if(i = c.slot, f, h)), ''), 256))
  FROM climb c JOIN {nodes} n ON c.parent = n.node
)
SELECT run, siblings, folded FROM climb WHERE parent IS NULL
"""


def check_documents(manifest: Manifest) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``folded_root`` is the root that follows from the text as found now and the recorded
    siblings; a document is verified if that is the manifest's root.
    """
    spark = manifest.nodes.sparkSession
    # Recursive queries stop at a million rows unless told otherwise.
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    base = manifest.nodes.where(F.col("node").startswith("source/0/")).select("node", "parent", "slot", "subroot", "start", "place")
    runs = manifest.runs.select("start", "place", "leaves").join(base, ["start", "place"])
    hashes = F.col("leaves.leaf")

    def with_found(entry: Column) -> Column:
        swapped = F.transform(F.col("leaves"), lambda other: F.when(other["place"] == entry["place"], entry["found"]).otherwise(other["leaf"]))
        return F.sha2(F.array_join(swapped, ""), 256)

    # Folding the first run: a lone leaf of its source is passed on as it is.
    alone = (F.size("leaves") == 1) & (F.col("subroot") == hashes[0])
    first = F.when(alone, F.col("leaves.found")).otherwise(F.transform("leaves", with_found))
    runs = staged(runs.withColumn("folded", first), "manifest-climb")
    climbed = spark.sql(CLIMB, runs=runs.select("node", "parent", "slot", F.col("folded").alias("found")), nodes=manifest.nodes.where("below IS NOT NULL"))
    whole = runs.select("node", "leaves", "subroot").join(climbed.withColumnRenamed("run", "node"), "node")
    each = whole.select("leaves", "siblings", "folded", "subroot", F.posexplode("leaves").alias("at", "mine"))
    beside = F.array_join(F.filter("leaves", lambda other: other["place"] != F.col("mine.place")).getField("leaf"), "")
    folded = F.get("folded", F.col("at"))
    return each.select(
        "mine.doc_id", "mine.leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(F.concat(beside, "siblings"), 256).alias("proof_sha256"), folded.alias("folded_root"),
        (folded == F.lit(manifest.root)).alias("verified"))
