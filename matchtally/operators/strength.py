"""Logistic regression over matches with a weight per player, too many for one machine.

The chance of label 1 is the logistic function of an intercept plus the weights
of a match's terms and players. A weight is penalised in proportion to the
variance of what it belongs to. At the optimum each weight is then a scaled sum
over its matches, so the fit keeps one number per match (its ``share`` in those
sums) and no weight per player.

Matches and players are dealt into blocks. Each round a block of matches sends
its residuals, summed per player, to the players' blocks, which send the totals
back as changes of the margins. The best mix of this turn, the last move and the
intercept is taken (conjugate gradients). Only sums and what belongs to the few
common terms reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from matchtally.operators.store import computed_once
from matchtally.session import run_folder

BLOCK = 50_000  # matches


class Block(NamedTuple):
    """Matches, with the places of their terms and players; players stand in the order of their blocks."""
    number: int
    label: np.ndarray
    term_match: np.ndarray
    term: np.ndarray
    player_match: np.ndarray
    player: np.ndarray
    names: np.ndarray
    cuts: np.ndarray


class State(NamedTuple):
    """How far the fit is: each match's share and margin, the last move and this turn of both."""
    share: np.ndarray
    margin: np.ndarray
    last: np.ndarray
    last_margin: np.ndarray
    turn: np.ndarray
    turn_margin: np.ndarray


class Players(NamedTuple):
    """A block of players: where those of each block of matches stand, and what a player's sum counts for in a margin."""
    places: dict[int, np.ndarray]
    scale: np.ndarray


def _scale(count: np.ndarray, total: int, reg: float) -> np.ndarray:
    """One over the penalty of what ``count`` of ``total`` matches have; what all have can't be told from the intercept."""
    spread = reg * count * (total - count) / (total - 1)
    return np.divide(1.0, spread, out=np.zeros(len(count)), where=spread > 0)


def _block(number: int, rows: Iterable[Row], terms: dict[str, int], blocks: int) -> Iterator[Block]:
    rows = list(rows)
    held = [np.array([terms[t] for r in rows for t in r.terms], dtype=np.int32), np.array([p for r in rows for p in r.players], dtype=np.int64)]
    match = [np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in lists]) if rows else np.zeros(0, np.int32)
             for lists in ([r.terms for r in rows], [r.players for r in rows])]
    names, player = np.unique(held[1], return_inverse=True)
    order = np.argsort(names % blocks, kind="stable")
    place = np.empty(len(names), dtype=np.int32)
    place[order] = np.arange(len(names), dtype=np.int32)
    names = names[order]
    yield Block(number, np.array([r.label for r in rows], dtype=float), match[0], held[0], match[1], place[player], names,
                np.searchsorted(names % blocks, np.arange(blocks + 1)))


def _per_player(block: Block, values: np.ndarray) -> np.ndarray:
    return np.bincount(block.player, values[block.player_match], len(block.names))


def _per_term(block: Block, values: np.ndarray, terms: int) -> np.ndarray:
    return np.bincount(block.term, values[block.term_match], terms)


def _sent(block: Block, *values: np.ndarray) -> Iterator[tuple]:
    """What each block of players gets of ``values``, which hold one number per player of ``block``."""
    for home, (start, end) in enumerate(zip(block.cuts[:-1], block.cuts[1:])):
        if end > start:
            yield home, (block.number, *[v[start:end] for v in values])


def _players(parts: list[tuple], total: int, reg: float) -> Players:
    names = np.unique(np.concatenate([p[1][1] for p in parts])) if parts else np.zeros(0, np.int64)
    places = {number: np.searchsorted(names, own).astype(np.int32) for _, (number, own, _) in parts}
    count = np.zeros(len(names))
    for _, (number, _, matches) in parts:
        count[places[number]] += matches
    return Players(places, _scale(count, total, reg))


def _handed_back(home: int, pairs: Iterable[tuple[Players, list]]) -> Iterator[tuple]:
    """The players' weights for each block of matches that has them, from the sums of all blocks."""
    for players, parts in pairs:
        sums = np.zeros(len(players.scale))
        # In a fixed order, as rounding depends on it.
        for _, (number, values) in sorted(parts, key=lambda part: part[1][0]):
            sums[players.places[number]] += values
        sums *= players.scale
        for number, places in players.places.items():
            yield number, (home, sums[places])


def _received(block: Block, state: State, parts: list[tuple], weights: np.ndarray) -> State:
    """``state`` with the margins of its turn."""
    own = np.zeros(len(block.names))
    for _, (home, values) in parts:
        own[block.cuts[home]:block.cuts[home + 1]] = values
    n = len(block.label)
    return state._replace(turn_margin=np.bincount(block.player_match, own[block.player], n) + np.bincount(block.term_match, weights[block.term], n))


def _chance(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _moved(block: Block, state: State | None, mix: np.ndarray, intercept: float) -> State:
    """``state`` after the move ``mix``, with the residuals there as the next turn."""
    state = state or State(*[np.zeros(len(block.label))] * 6)
    last, last_margin = mix[0] * state.turn + mix[1] * state.last, mix[0] * state.turn_margin + mix[1] * state.last_margin
    share, margin = state.share + last, state.margin + last_margin
    return State(share, margin, last, last_margin, block.label - _chance(margin + intercept) - share, np.zeros(len(share)))


def _slopes(block: Block, state: State, mix: np.ndarray, intercept: float) -> np.ndarray:
    """Sums over a block at ``mix``: the loss, its three slopes and its nine bends."""
    none = np.zeros(len(block.label))
    shares, margins = np.array([state.turn, state.last, none]), np.array([state.turn_margin, state.last_margin, none + 1])
    share, margin = state.share + mix @ shares, state.margin + mix[:2] @ margins[:2]
    logit = margin + intercept + mix[2]
    p = _chance(logit)
    loss = np.logaddexp(0, logit) - block.label * logit + share * margin / 2
    slope = margins @ (p - block.label) + np.append(margins[:2] @ share, 0)
    return np.concatenate([[loss.sum()], slope, ((margins * p * (1 - p)) @ margins.T + margins @ shares.T).ravel()])


def _best_mix(fit: RDD, intercept: float, total: int) -> np.ndarray:
    """How much of this turn, of the last move and of a change of the intercept lowers the loss most.

    Newton's method on these three numbers; a step that raises the loss is halved.
    """
    mix, step, lowest, first = np.zeros(3), np.zeros(3), math.inf, None
    while True:
        sums = fit.map(lambda pair, at=mix: _slopes(*pair, at, intercept)).reduce(add) / total
        if sums[0] > lowest + 1e-12:
            step = step / 2
            mix = mix + step
            continue
        lowest, slope, bend = sums[0], sums[1:4], sums[4:].reshape(3, 3)
        bend[2, :2] = bend[:2, 2]
        step = np.linalg.lstsq((bend + bend.T) / 2, slope, rcond=1e-12)[0]
        mix, gain = mix - step, slope @ step
        first = gain if first is None else first
        if gain <= 1e-3 * first:
            return mix


def _shares(matches: DataFrame, terms: list[str], scales: np.ndarray, total: int, won: float, reg: float, tolerance: float) -> np.ndarray:
    """The weights of the common ``terms`` at the optimum."""
    spark = matches.sparkSession
    named = matches.select("match", F.explode("players").alias("name")).groupBy("name").agg(F.collect_list("match").alias("matches"))
    # Stored, so that a player keeps its number.
    numbered = computed_once(named.select(F.monotonically_increasing_id().alias("player"), "matches"), run_folder(spark, "strength-players"))
    played = numbered.select("player", F.explode("matches").alias("match")).groupBy("match").agg(F.collect_list("player").alias("players"))
    rows = (matches.drop("players").join(played, "match", "left").withColumn("players", F.coalesce("players", F.array().cast("array<bigint>")))
            .repartition(-(-total // BLOCK), "match").sortWithinPartitions("match").rdd)
    count, places, kept = rows.getNumPartitions(), {t: i for i, t in enumerate(terms)}, StorageLevel.MEMORY_AND_DISK
    blocks = rows.mapPartitionsWithIndex(partial(_block, terms=places, blocks=count)).persist(kept)
    deal = lambda sent: sent.partitionBy(count, int).glom()
    players = deal(blocks.flatMap(lambda b: _sent(b, b.names, _per_player(b, np.ones(len(b.label)))))).map(
        lambda parts: _players(parts, total, reg)).persist(kept)
    fit, mix, intercept = blocks.map(lambda b: (b, None)), np.zeros(3), math.log(won / (1 - won))
    while True:
        moved = fit.map(lambda pair, mix=mix, at=intercept: (pair[0], _moved(*pair, mix, at)))
        weights = scales * moved.map(lambda pair: _per_term(pair[0], pair[1].turn, len(scales))).reduce(add)
        sums = deal(moved.flatMap(lambda pair: _sent(pair[0], _per_player(pair[0], pair[1].turn))))
        back = deal(players.zip(sums).mapPartitionsWithIndex(_handed_back))
        before, fit = fit, moved.zip(back).map(lambda pair, w=weights: (pair[0][0], _received(*pair[0], pair[1], w))).persist(kept)
        # Half the squared length of the slope: the loss can't fall by more than this.
        left = fit.map(lambda pair: pair[1].turn @ pair[1].turn_margin).reduce(add) / (2 * total)
        before.unpersist()
        if left <= tolerance:
            break
        mix = _best_mix(fit, intercept, total)
        intercept += mix[2]
    weights = scales * fit.map(lambda pair: _per_term(pair[0], pair[1].share, len(scales))).reduce(add)
    for held in (fit, players, blocks):
        held.unpersist()
    return weights


def common_weights(data: DataFrame, reg: float, tolerance: float = 1e-10) -> DataFrame:
    """``term, weight`` of the common terms of ``data`` (``label, terms, players``), fitted together with all players.

    ``terms`` and ``players`` hold distinct names; rows without a label teach nothing. The fit ends when the loss is
    within ``tolerance`` of the least one.
    """
    spark = data.sparkSession
    matches = computed_once(data.where("label IS NOT NULL").select(F.monotonically_increasing_id().alias("match"), "label", "terms", "players"),
                            run_folder(spark, "strength-matches"))
    total, won = matches.agg(F.count(F.lit(1)), F.avg("label")).first()
    counts = matches.select(F.explode("terms").alias("term")).groupBy("term").count().orderBy("term").collect()
    terms, weights = [row["term"] for row in counts], np.zeros(len(counts))
    # With one outcome only, the intercept explains everything.
    if won and won < 1:
        weights = _shares(matches, terms, _scale(np.array([row["count"] for row in counts], dtype=float), total, reg), total, won, reg, tolerance)
    return spark.createDataFrame([(t, float(w)) for t, w in zip(terms, weights)], "term string, weight double")
