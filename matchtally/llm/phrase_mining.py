"""Find fixed phrases: words that occur together far more often than by chance.

Texts become blocks of numbers, one number per position. A block sends its distinct items
(words at first) with their counts, packed, to the tasks that own them. An owner adds up its
items, keeps the frequent ones, ranks them by frequency and answers every block that asked.
With those ranks a block counts which frequent items follow each other. Pairs are counted in
tiles of the rank-by-rank table: a crowded tile by direct addressing with ``bincount``, all
thinly filled tiles together as sorted coordinates. Frequent pairs are the items of the next
round, so a phrase of five words is a pair of overlapping phrases of four.

No dictionary is ever sent to all tasks: a block asks only for the items it holds, and the
number of owners grows with the texts.

* null and empty texts hold no words; a null language counts as ``und``;
* phrases never run across the end of a piece or a text;
* repeated rows count as often as they occur; an empty table gives no rows;
* ids and other columns of the input are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchtally.llm.common import read, staged
from matchtally.operators.ranking import top_k

LEAST = 100
LONGEST = 5
REPORTED = 2000
BLOCK_WORDS = 1 << 20
TILE = 256
# A tile is counted by direct addressing if it holds at least one pair per so many cells.
CROWDED = 8

BREAK = b"."
# Lower-case A-Z, a full stop for whatever ends a piece, a space for a tab.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
# A block is one row with the numbers of all its positions and how many words they are, and a
# row for its items of each owner, numbered from ``base``. ``left`` holds words, or the first
# halves of pairs.
BLOCKS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("codes", pa.binary()), ("held", pa.int64()), ("base", pa.int64()), ("owner", pa.int64()),
                    ("left", pa.binary()), ("right", pa.binary()), ("count", pa.binary())])
# What an owner gives out: its frequent items, and for each block the ranks of those it holds.
SETTLED = pa.schema([("lang", pa.string()), ("word", pa.string()), ("left", pa.int64()), ("right", pa.int64()), ("f", pa.int64()), ("place", pa.int64()),
                     ("block", pa.int64()), ("ats", pa.binary()), ("places", pa.binary())])
# Bytes of text for each owner of its items.
OWNED_BYTES = 1 << 24
# Words of a long text are split off in stretches of about this many bytes.
STRETCH = 1 << 22


def squeeze(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unsqueeze(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers from 0, in as few bytes each as the largest needs, like bytes together."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    return bytes([width]) + squeeze(values.astype(f"u{width}").view(np.uint8).reshape(-1, width).T.tobytes())


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(unsqueeze(data[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}").ravel().astype(np.int64)


def _rows(schema: pa.Schema, size: int, **columns) -> pa.RecordBatch:
    """``size`` rows of ``schema``; a column is an array or one value, and null if not given."""
    arrays = []
    for field in schema:
        value = columns.get(field.name)
        if value is None:
            arrays.append(pa.nulls(size, field.type))
        elif isinstance(value, np.ndarray | list):
            arrays.append(pa.array(value, field.type))
        else:
            arrays.append(value if isinstance(value, pa.Array) else pa.repeat(pa.scalar(value, field.type), size))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _block_ids() -> Iterator[int]:
    """Numbers that no other task gives out."""
    return count(TaskContext.get().partitionId() << 32)


class _Block:
    """The words of one language that a task has seen since it last gave out a block."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.parts: list[np.ndarray] = []
        self.size = self.numbers[BREAK]

    def add(self, text: bytes) -> None:
        text = text.translate(LETTERS)
        start = 0
        while start < len(text):
            end = text.find(b" ", start + STRETCH) if len(text) - start > STRETCH else -1
            end = len(text) if end < 0 else end
            # Only blanks are left to split at: every other white space became a full stop.
            words = [w for w in text[start:end].replace(BREAK, b" . ").split(b" ") if w]
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
            self.size += len(words)
            start = end
        self.parts.append(np.zeros(1, np.int32))

    def rows(self, block: int, lang: str, owners: int) -> Iterator[pa.RecordBatch]:
        codes = np.concatenate(self.parts) - 1
        words = np.array(list(self.numbers)[1:], object)
        owner = np.fromiter((crc32(word) % owners for word in words), np.int64, len(words))
        counts = np.bincount(codes[codes >= 0], minlength=len(words))

        def items(order: np.ndarray, parts: list[slice]) -> dict:
            return {"left": [squeeze(b"\n".join(words[order[part]])) for part in parts]}

        return _block_rows(block, lang, codes, counts, owner, np.argsort(owner, kind="stable"), items)


def _block_rows(block: int, lang: str, codes: np.ndarray, counts: np.ndarray, owner: np.ndarray, order: np.ndarray, items: Callable) -> Iterator[pa.RecordBatch]:
    """The rows of a block whose items are renumbered to stand in ``order``, which keeps those of an owner together."""
    number = np.full(len(order) + 1, -1)
    number[order] = np.arange(len(order))
    yield _rows(BLOCKS, 1, block=block, lang=lang, codes=pack(number[codes] + 1), held=int(counts.sum()))
    owner, counts = owner[order], counts[order]
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(owner)])]
    yield _rows(BLOCKS, len(parts), block=block, lang=lang, base=starts, owner=owner[starts], count=[pack(counts[part]) for part in parts], **items(order, parts))


def _word_blocks(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    ids, open_blocks = _block_ids(), defaultdict(_Block)
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            open_blocks[lang].add(text.as_py())
            if open_blocks[lang].size >= BLOCK_WORDS:
                yield from open_blocks.pop(lang).rows(next(ids), lang, owners)
    for lang, block in open_blocks.items():
        yield from block.rows(next(ids), lang, owners)


def count_tiles(left: np.ndarray, right: np.ndarray, items: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks below ``items`` as ``left * items + right``, their counts, and each position's pair."""
    cells = left.astype(np.int64) * items + right
    tiles = (left // TILE).astype(np.int64) * (items // TILE + 1) + right // TILE
    names, tile_of, sizes = np.unique(tiles, return_inverse=True, return_counts=True)
    crowded = sizes * CROWDED >= TILE * TILE
    thin = ~crowded[tile_of]
    found, where, counts = np.unique(cells[thin], return_inverse=True, return_counts=True)
    pair_of = np.empty(len(cells), np.int32)
    pair_of[thin] = where
    keys, totals, known = [found], [counts], len(found)
    for tile in np.flatnonzero(crowded):
        at = np.flatnonzero(tile_of == tile)
        address = (left[at] % TILE) * TILE + right[at] % TILE
        table = np.bincount(address, minlength=TILE * TILE)
        used = np.flatnonzero(table)
        number = np.empty(TILE * TILE, np.int32)
        number[used] = known + np.arange(len(used))
        pair_of[at] = number[address]
        row, column = divmod(int(names[tile]), items // TILE + 1)
        keys.append((row * TILE + used // TILE) * items + column * TILE + used % TILE)
        totals.append(table[used])
        known += len(used)
    return np.concatenate(keys), np.concatenate(totals), pair_of


def next_block(codes: np.ndarray, at: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of neighbouring frequent items of a block: their ranks, counts, and the new number per position.

    ``codes`` numbers the item at each position, -1 between pieces; ``at`` holds the items
    that are frequent and ``ranks`` their ranks.
    """
    order = np.argsort(ranks)
    ranks = ranks[order]
    size = max(int(codes.max(initial=-1)), int(at.max(initial=-1))) + 2
    local = np.full(size, -1, np.int32)
    local[at[order]] = np.arange(len(order), dtype=np.int32)
    now = local[codes]
    # The last cell of ``local`` stands for a break, whose code is -1.
    left, right = now[:-1], now[1:]
    both = (left >= 0) & (right >= 0)
    keys, counts, pair_of = count_tiles(left[both], right[both], max(len(order), 1))
    codes = np.full(len(both), -1, np.int32)
    codes[both] = pair_of
    # One break is enough where several positions in a row hold no frequent pair.
    codes = codes[both | np.append(True, both[:-1])] if len(both) else codes
    return ranks[keys // max(len(order), 1)], ranks[keys % max(len(order), 1)], counts, codes


def _owner(left: np.ndarray, right: np.ndarray, owners: int) -> np.ndarray:
    mixed = left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed >> np.uint64(33)) % np.uint64(owners)).astype(np.int64)


def _pair_blocks(batches: Iterator[pa.RecordBatch], owners: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the next round from this round's, with the ranks of their frequent items."""
    ids = _block_ids()
    for batch in batches:
        for lang, codes, answers in zip(batch["lang"].to_pylist(), batch["codes"], batch["answers"]):
            at, ranks = (np.concatenate([unpack(part) for part in answers.values.field(name)]) for name in ("ats", "places"))
            left, right, counts, codes = next_block(unpack(codes) - 1, at, ranks)
            owner = _owner(left, right, owners)

            def items(order: np.ndarray, parts: list[slice], left=left, right=right) -> dict:
                return {"left": [pack(np.diff(left[order[part]], prepend=0)) for part in parts], "right": [pack(right[order[part]]) for part in parts]}

            yield from _block_rows(next(ids), lang, codes, counts, owner, np.lexsort((right, left, owner)), items)


def _settle(asked: pa.Table, least: int, owners: int) -> pa.Table:
    """Add up the items of one owner; its frequent ones, and the answers to the blocks that hold them."""
    lang, owner = asked["lang"][0].as_py(), asked["owner"][0].as_py()
    counts = [unpack(part) for part in asked["count"]]
    if asked["right"].null_count:
        words = pa.array([word for part in asked["left"] for word in unsqueeze(part.as_py()).split(b"\n")], pa.binary()).dictionary_encode()
        item_of = words.indices.to_numpy()
        names = {"word": words.dictionary}
    else:
        left, right = np.concatenate([np.cumsum(unpack(part)) for part in asked["left"]]), np.concatenate([unpack(part) for part in asked["right"]])
        known, row = np.unique(left, return_inverse=True)
        width = int(right.max()) + 1
        cells, item_of = np.unique(row * width + right, return_inverse=True)
        names = {"left": pa.array(known[cells // width]), "right": pa.array(cells % width)}
    f = np.bincount(item_of, np.concatenate(counts)).astype(np.int64)
    frequent = np.flatnonzero(f >= least)
    frequent = frequent[np.argsort(-f[frequent], kind="stable")]
    # Owners take turns, so places follow frequency over all of them, near enough for the tiles.
    place = np.full(len(f), -1)
    place[frequent] = np.arange(len(frequent)) * owners + owner
    names = {name: column.take(pa.array(frequent)) for name, column in names.items()}
    if "word" in names:
        names["word"] = names["word"].view(pa.string())
    items = _rows(SETTLED, len(frequent), lang=lang, f=f[frequent], place=place[frequent], **names)
    ats, places, blocks, start = [], [], [], 0
    for block, base, part in zip(asked["block"].to_pylist(), asked["base"].to_pylist(), counts):
        ranks = place[item_of[start:start + len(part)]]
        at = np.flatnonzero(ranks >= 0)
        start += len(part)
        if len(at):
            blocks.append(block)
            ats.append(pack(at + base))
            places.append(pack(ranks[at]))
    return pa.Table.from_batches([items, _rows(SETTLED, len(blocks), lang=lang, block=blocks, ats=ats, places=places)])


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to ``longest`` words that occur ``least`` times, and the number of words per language.

    The phrases are ``lang, words, f, inner``: ``inner`` says that a phrase one word longer
    and just as frequent holds it.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    owners = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // OWNED_BYTES

    def settle(asked: pa.Table) -> pa.Table:
        return _settle(asked, least, owners)

    blocks = staged(texts.mapInArrow(partial(_word_blocks, owners=owners), from_arrow_schema(BLOCKS)), "phrase-blocks")
    totals = staged(blocks.where("held IS NOT NULL").groupBy("lang").agg(F.sum("held").alias("n")), "phrase-totals")
    shorter, levels = None, []
    for length in range(1, longest + 1):
        requests = blocks.where("owner IS NOT NULL").drop("codes", "held")
        settled = staged(requests.groupBy("lang", "owner").applyInArrow(settle, from_arrow_schema(SETTLED)), "phrase-items")
        items = settled.where("block IS NULL").select("lang", "word", "left", "right", "f", "place")
        if shorter is None:
            found = items.select("lang", "place", F.array("word").alias("words"), "f")
        else:
            head = shorter.select("lang", F.col("place").alias("left"), "words")
            tail = shorter.select("lang", F.col("place").alias("right"), F.element_at("words", -1).alias("last"))
            found = items.join(head, ["lang", "left"]).join(tail, ["lang", "right"]).select("lang", "place", F.concat("words", F.array("last")).alias("words"), "f")
            around = items.select("lang", F.explode(F.array("left", "right")).alias("place"), F.col("f").alias("outer"))
            around = around.groupBy("lang", "place").agg(F.max("outer").alias("outer"))
            levels.append(shorter.join(around, ["lang", "place"], "left").withColumn("inner", F.coalesce(F.col("outer") >= F.col("f"), F.lit(False))))
        shorter = staged(found, "phrases")
        if length < longest:
            answers = settled.where("block IS NOT NULL").groupBy("block").agg(F.collect_list(F.struct("ats", "places")).alias("answers"))
            asked = blocks.where("codes IS NOT NULL").select("block", "lang", "codes").join(answers, "block").select("lang", "codes", "answers")
            blocks = staged(asked.mapInArrow(partial(_pair_blocks, owners=owners), from_arrow_schema(BLOCKS)), "phrase-blocks")
    out = shorter.withColumn("inner", F.lit(False)).select("lang", "words", "f", "inner")
    for level in levels:
        out = out.unionByName(level.select("lang", "words", "f", "inner"))
    return staged(out, "phrases"), totals


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, reported: int = REPORTED) -> DataFrame:
    """Each language's ``reported`` strongest phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of frequency ``a`` is cut in two where its parts, of frequencies ``l`` and
    ``r``, explain it best; the score is a thousand times how much oftener it occurs than
    they would meet by chance. A phrase that always stands in the same longer one is left out.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    text = F.array_join("words", " ")
    known = phrases.select("lang", text.alias("part"), "f")
    cuts = phrases.where((F.size("words") > 1) & ~F.col("inner")).select(
        "lang", text.alias("phrase"), F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("head"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("tail"))
    scored = (
        cuts.join(known.select("lang", F.col("part").alias("head"), F.col("f").alias("l")), ["lang", "head"])
        .join(known.select("lang", F.col("part").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
        .join(totals, "lang")
        .withColumn("score", F.expr("(1000BD * cast(a AS decimal(18)) * cast(n AS decimal(16))) div (cast(l AS decimal(18)) * cast(r AS decimal(18)))"))
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase").asc()]
    top = top_k(best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), ["lang"], order, reported)
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of ``documents``."""
    return collocations(read(spark, root, "documents"))
