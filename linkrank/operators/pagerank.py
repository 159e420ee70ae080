"""Iterative, unnormalised PageRank as a loop of DataFrame rounds.

    r_0(v) = initial rank (1.0)
    r_k(v) = base(v) + damping * SUM(r_{k-1}(u) * links(u, v) / out_degree(u))
    residual_k = SUM((r_k(v) - r_{k-1}(v))^2)        (or SUM(|...|) with residual="l1")

Pages without out-links send nothing, and nothing is normalised, so rank held
by such pages is lost.  The run stops at the first round k >= 1 whose residual
is below the threshold, at ``max_iterations``, or after exactly ``rounds``
rounds when that is given.

The rounds work on numbers instead of page ids, which may be long: pages are
numbered once, and their ids are put back where rows leave the loop, by a join
without an exchange.

Physical plan per round (one shuffle):

* each round's rank state ``(id, out_degree, rank)`` is written as a Parquet
  table bucketed by id under the checkpoint folder (which cuts the lineage
  and survives executor loss), and the edge table ``(src, dst, links)`` is
  bucketed by src with the same bucket count, so joining ranks to out-links
  needs no exchange;
* contributions are summed per target with a partial (map-side) aggregate
  before the only shuffle, so a heavily linked page costs one row per task, and
  the tables have no more buckets than the pages need, so that tasks are few;
* the sums are partitioned by target, i.e. by id, so merging them into the
  state is again exchange-free; the residual is gathered by an
  ``Observation`` while the new state is written, so a round is one job.

Sources with very many out-links would make one task of the co-partitioned
join hold a large share of all edges.  Their edges are kept apart, spread over
``ceil(out_degree / hot_degree)`` salt buckets, and each bucket receives a copy
of the source's rank row (a small shuffle of one row per bucket).

Several independent graphs can be ranked together by passing ``keys`` (for
example the run of a saved segment): every group has its own residual and
stops on its own, and finished groups keep their ranks while others go on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import TableStash

DAMPING = 0.85
THRESHOLD = 1.0
MAX_ITERATIONS = 200
INITIAL_RANK = 1.0
# A source with at least this many out-links is salted across several tasks.
HOT_DEGREE = 1 << 15
# Per-group result tables up to this many rows are broadcast to the loop state.
BROADCAST_ROWS = 1 << 20
# Pages in a bucket of the loop's tables, unless that leaves cores without work.
BUCKET_PAGES = 1 << 20


def base_for(damping: float) -> float:
    """Teleport base 1 - damping, rounded so that 0.85 gives exactly 0.15."""
    return round(1.0 - damping, 15)


@dataclass(frozen=True)
class RankGraph:
    """A graph to rank.

    ``pages``: ``keys..., page, out_degree`` and optionally ``rank`` (start
    value), ``base`` (per-page teleport term) and ``start`` (round number of
    the start value).  ``edges``: ``keys..., src, dst, links`` where ``links``
    is how many times the link occurs; ``out_degree`` of a page is the sum of
    ``links`` over its out-edges.  Other columns of ``pages`` are handed to
    ``on_round``.
    """

    pages: DataFrame
    edges: DataFrame
    keys: tuple[str, ...] = ()


@dataclass(frozen=True)
class RankResult:
    """Outcome of a ranking run.

    ``ranks``: ``keys..., page, out_degree, rank, iterations``.
    ``trace``: ``keys..., iteration, residual, converged`` for every round run.
    ``history``: ``keys..., iteration, page, out_degree, rank`` from the start
    round to the stopping round (only when requested).
    ``iterations``/``converged``: the stopping round and whether the residual
    test stopped it (single-graph runs only).
    """

    ranks: DataFrame
    trace: DataFrame
    history: DataFrame | None
    iterations: int | None
    converged: bool | None


def _residual_term(kind: str):
    delta = F.col("rank") - F.col("prev_rank")
    if kind == "squares":
        return delta * delta
    if kind == "l1":
        return F.abs(delta)
    raise ValueError(f"unknown residual kind {kind!r}")


def _number_pages(stash: TableStash, pages: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The pages with a number each, stored by page, and the same rows stored by ``id``.

    Numbers are small, so that they take little room: the rows of the parts take turns.
    From here on the tables of ``stash`` have the buckets that this many pages need.
    """
    at = F.monotonically_increasing_id()
    turn = at.bitwiseAND(F.lit((1 << 33) - 1)) * F.lit(stash.buckets) + F.shiftright(at, 33)
    numbered = pages.repartition(stash.buckets, *keys, "page").withColumn("id", turn)
    count = Observation(f"numbered_{stash.tag}")
    by_page = stash.save(numbered.observe(count, F.count(F.lit(1)).alias("n")), "pages", [*keys, "page"])
    stash.fit_buckets(count.get["n"], BUCKET_PAGES)
    return by_page, stash.save(by_page, "names", ["id"], spread=True)


def _number_edges(by_page: DataFrame, names: DataFrame, edges: DataFrame, keys: list[str], short=F.xxhash64) -> DataFrame:
    """``src, dst, links, degree, sends`` with numbers for pages; edges from or to other pages go.

    ``sends`` tells whether the target has out-links.  Page ids are long and every link names one,
    so links look up their target by the hash ``short`` of its id, unless two pages share one.
    """
    sources = by_page.select(*keys, F.col("page").alias("src"), F.col("id").alias("src_id"), F.col("out_degree").alias("degree"))
    # not stored by page, so that the planner may split the links to a hub
    targets = names.select(*keys, F.col("page").alias("dst"), F.col("id").alias("dst_id"), (F.col("out_degree") > 0).alias("sends"))
    found, by = edges.join(sources, [*keys, "src"]), [*keys, "dst"]
    if names.groupBy(*keys, short("page")).count().where("count > 1").isEmpty():
        found, targets = (side.withColumn("dst", short("dst")) for side in (found.where("dst is not null"), targets.where("dst is not null")))
    return found.join(targets, by).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "links", "degree", "sends")


def _split_edges(stash: TableStash, edges: DataFrame, hot_degree: int, max_degree: int):
    if max_degree < hot_degree:
        return stash.save(edges.drop("degree"), "cold", ["src"], spread=True), None, False
    edges = stash.save(edges, "edges", [])
    is_hot = F.col("degree") >= hot_degree
    cold = stash.save(edges.where(~is_hot).drop("degree"), "cold", ["src"], spread=True)
    buckets = F.ceil(F.col("degree") / F.lit(hot_degree))
    hot_rows = edges.where(is_hot).select("src", "dst", "links", "sends", F.pmod(F.hash("dst"), buckets).cast("int").alias("salt"))
    hot = stash.save(hot_rows, "hot", ["src", "salt"])
    stash.discard("edges")
    return cold, hot, True


def _received(senders: DataFrame, cold: DataFrame, hot: DataFrame, has_hot: bool, hot_degree: int) -> DataFrame:
    """What pages get from ``senders`` (``src, out_degree, unit``), a unit for each link: ``id, received``."""
    contrib = cold.join(senders.where(F.col("out_degree") < hot_degree), "src").select(
        "dst", (F.col("unit") * F.col("links")).alias("c")
    )
    if has_hot:
        hot_senders = senders.where(F.col("out_degree") >= hot_degree).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), (F.ceil(F.col("out_degree") / F.lit(hot_degree)) - 1).cast("int")))
        )
        contrib = contrib.unionByName(
            hot.join(hot_senders, ["src", "salt"]).select("dst", (F.col("unit") * F.col("links")).alias("c"))
        )
    return contrib.groupBy(F.col("dst").alias("id")).agg(F.sum("c").alias("received"))


def _senders(state: DataFrame) -> DataFrame:
    return state.where(F.col("stopped").isNull() & (F.col("out_degree") > 0)).select(
        F.col("id").alias("src"), "out_degree", (F.col("rank") / F.col("out_degree")).alias("unit")
    )


def _round(state: DataFrame, cold: DataFrame, hot: DataFrame, has_hot: bool, keys: list[str],
           damping: float, hot_degree: int) -> DataFrame:
    received = _received(_senders(state), cold, hot, has_hot, hot_degree)
    return state.join(received, "id", "left").select(
        *keys,
        "id",
        "out_degree",
        "base",
        "start",
        "stopped",
        F.when(F.col("stopped").isNull(), F.col("base") + F.lit(damping) * F.coalesce(F.col("received"), F.lit(0.0)))
        .otherwise(F.col("rank"))
        .alias("rank"),
        F.col("rank").alias("prev_rank"),
    )


def _named(state: DataFrame, names: DataFrame) -> DataFrame:
    """Rows of the loop with their page ids."""
    return state.join(names.select("id", "page"), "id")


def _snapshot(state: DataFrame, names: DataFrame, keys: list[str], iteration) -> DataFrame:
    return _named(state, names).select(*keys, iteration.cast("int").alias("iteration"), "page", "out_degree", "rank")


def pagerank(
    graph: RankGraph,
    *,
    damping: float = DAMPING,
    threshold: float = THRESHOLD,
    max_iterations: int = MAX_ITERATIONS,
    rounds: int | None = None,
    initial_rank: float = INITIAL_RANK,
    residual: str = "squares",
    keep_history: bool = False,
    hot_degree: int = HOT_DEGREE,
    on_round: Callable[[int, DataFrame, float | None], None] | None = None,
    only_ranks: bool = False,
) -> RankResult:
    """Rank ``graph`` until its residual falls below ``threshold``.

    ``rounds`` runs exactly that many rounds with no stop test.  With
    ``keys`` on the graph every group stops on its own; a group whose start
    round is already at ``max_iterations`` is returned unchanged.
    ``on_round(k, state, residual)`` is called as soon as round k is known and
    before the next one begins, first for the start ranks (k = 0, no residual).
    ``state`` has the columns of the graph's pages with the ranks of round k, and
    ``prev_rank`` for k > 0; graphs with ``keys`` have no such call.

    ``only_ranks`` gives the same ranks with less work: most rounds leave out the pages that
    others do not depend on, so ``trace`` lacks these rounds.  It changes nothing with ``keys``,
    ``keep_history`` or ``on_round``.
    """
    if graph.keys and on_round:
        raise ValueError("on_round needs a graph without keys")
    pages = graph.pages
    spark = pages.sparkSession
    stash = TableStash(spark)
    keys = list(graph.keys)
    limit = max_iterations if rounds is None else None

    cols = set(pages.columns)
    pages = pages.withColumns({
        "out_degree": F.col("out_degree").cast("long"),
        "base": (F.col("base") if "base" in cols else F.lit(base_for(damping))).cast("double"),
        "start": (F.col("start") if "start" in cols else F.lit(0)).cast("int"),
        "rank": (F.col("rank") if "rank" in cols else F.lit(initial_rank)).cast("double"),
    })
    by_page, names = _number_pages(stash, pages, keys)
    done_at_start = F.col("start") >= F.lit(max_iterations) if limit is not None else F.lit(False)
    state = names.select(
        *keys, "id", "out_degree", "base", "start", "rank", F.when(done_at_start, F.col("start")).cast("int").alias("stopped")
    )
    sizes = Observation(f"pages_{stash.tag}")
    state = stash.save(
        state.observe(sizes, F.count(F.lit(1)).alias("n"), F.max("out_degree").alias("max_degree")), "state0", ["id"], spread=True
    )
    if on_round:
        on_round(0, names, None)
    if sizes.get["n"] == 0:
        empty = names.select(*keys, "page", "out_degree", "rank", F.col("start").alias("iterations"))
        hist = _snapshot(state, names, keys, F.col("start")) if keep_history else None
        return RankResult(empty, _empty_trace(spark, keys, graph), hist, 0 if not keys else None, False if not keys else None)

    edges = graph.edges.select(*keys, "src", "dst", F.col("links").cast("long").alias("links"))
    cold, hot, has_hot = _split_edges(stash, _number_edges(by_page, names, edges, keys), hot_degree, sizes.get["max_degree"] or 0)
    stash.discard("pages")

    history = [_snapshot(state, names, keys, F.col("start"))] if keep_history else []
    term = _residual_term(residual)

    if not keys:
        k = 0
        if only_ranks and not history and not on_round and "start" not in cols:
            state, k = _inner_rounds(stash, state, cold, hot, has_hot, damping, 0.0 if rounds else threshold, rounds or limit, term, hot_degree)
        return _single(stash, state, names, cold, hot, has_hot, damping, threshold, limit, rounds, term, history, hot_degree, on_round, k)

    traces: list[DataFrame] = []
    j = 0
    active = True
    while active:
        j += 1
        nxt = stash.save(_round(state, cold, hot, has_hot, keys, damping, hot_degree), f"state{j}", ["id"])
        iteration = F.col("start") + F.lit(j)
        res = (
            nxt.where(F.col("stopped").isNull())
            .groupBy(*keys, "start")
            .agg(F.coalesce(F.sum(term), F.lit(0.0)).alias("residual"))
            .select(*keys, iteration.cast("int").alias("iteration"), "residual")
        )
        finished = F.lit(rounds is not None and j >= rounds)
        if limit is not None:
            finished = finished | (F.col("residual") < F.lit(threshold)) | (F.col("iteration") >= F.lit(limit))
        res = stash.save(
            res.withColumn("converged", F.col("residual") < F.lit(threshold)).withColumn("finished", finished),
            f"residual{j}",
            keys,
        )
        traces.append(res.drop("finished"))
        done = res.where("finished").select(*keys, F.col("iteration").alias("stop_now"))
        n_done = done.count()
        active = res.count() > n_done
        if n_done:
            side = F.broadcast(done) if n_done <= BROADCAST_ROWS else done
            nxt = (
                nxt.join(side, keys, "left")
                .withColumn("stopped", F.coalesce(F.col("stopped"), F.col("stop_now")))
                .drop("stop_now")
            )
        if not keep_history:
            stash.discard(f"state{j - 1}")
        state = nxt.drop("prev_rank")
        if keep_history:
            cur = F.col("start") + F.lit(j)
            history.append(
                _snapshot(state.where(F.col("stopped").isNull() | (F.col("stopped") == cur)), names, keys, cur)
            )

    ranks = _named(state, names).select(
        *keys, "page", "out_degree", "rank", F.coalesce(F.col("stopped"), F.col("start")).alias("iterations")
    )
    trace = reduce(DataFrame.unionByName, traces) if traces else _empty_trace(spark, keys, graph)
    hist = reduce(DataFrame.unionByName, history) if keep_history else None
    return RankResult(ranks, trace, hist, None, None)


def _empty_trace(spark, keys, graph):
    key_fields = [f for f in graph.pages.schema.fields if f.name in keys]
    from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

    schema = StructType(
        key_fields
        + [
            StructField("iteration", IntegerType()),
            StructField("residual", DoubleType()),
            StructField("converged", BooleanType()),
        ]
    )
    return spark.createDataFrame([], schema)


def _inner_rounds(stash, start, cold, hot, has_hot, damping, threshold, last, term, hot_degree) -> tuple[DataFrame, int]:
    """Run most rounds on the inner pages only: a state from which to go on with all pages, and its round.

    Pages without out-links do not change others, and pages without in-links stay as they are
    from round 1 on.  So the inner pages, which have both, are ranked by themselves, with what the
    unlinked pages send them added to their base.  Their residual is a part of the whole one, so
    the run cannot stop before they do.  Two rounds before that, all pages join in again: the
    first of these rounds gives pages without out-links their rank, the second the whole residual.
    """
    if last < 5:
        return start, 0
    sends = F.col("out_degree") > 0
    got = _received(_senders(start), cold, hot, has_hot, hot_degree)
    first = start.join(got, "id", "left").withColumn("linked", F.col("received").isNotNull())
    first = first.withColumns({"prev_rank": F.col("rank"), "rank": F.col("base") + F.lit(damping) * F.coalesce("received", F.lit(0.0))})
    change = Observation(f"first_{stash.tag}")
    first = first.observe(change, F.coalesce(F.sum(term), F.lit(0.0)).alias("residual")).drop("received", "prev_rank")
    first = stash.save(first, "first", ["id"])
    if change.get["residual"] < threshold:
        return start, 0
    stash.discard("state0")
    cold, hot = cold.where("sends"), hot.where("sends") if has_hot else None
    fixed = _received(_senders(first.where("not linked")), cold, hot, has_hot, hot_degree)
    inner = first.where(sends & F.col("linked")).drop("linked").join(fixed, "id", "left")
    inner = inner.withColumn("base", F.col("base") + F.lit(damping) * F.coalesce("received", F.lit(0.0))).drop("received")
    states, k = {1: stash.save(inner, "inner1", ["id"])}, 1
    while k < last:
        k += 1
        change = Observation(f"inner{k}_{stash.tag}")
        nxt = _round(states[k - 1], cold, hot, has_hot, [], damping, hot_degree)
        nxt = nxt.observe(change, F.coalesce(F.sum(term), F.lit(0.0)).alias("residual")).drop("prev_rank")
        states[k] = stash.save(nxt, f"inner{k}", ["id"])
        if states.pop(k - 3, None):
            stash.discard(f"inner{k - 3}")
        if change.get["residual"] < threshold:
            break
    back = max(k - 2, 1)
    known = states[back].select("id", F.col("rank").alias("known"))
    state = first.drop("linked").join(known, "id", "left").withColumn("rank", F.coalesce("known", "rank")).drop("known")
    state = stash.save(state, f"state{back}", ["id"])
    for name in ("first", *(f"inner{i}" for i in states)):
        stash.discard(name)
    return state, back


def _single(stash, state, names, cold, hot, has_hot, damping, threshold, limit, rounds, term, history, hot_degree, on_round, k) -> RankResult:
    spark = state.sparkSession
    trace_rows: list[tuple[int, float, bool]] = []
    converged = False
    while True:
        k += 1
        change = Observation(f"residual{k}_{stash.tag}")
        nxt = _round(state, cold, hot, has_hot, [], damping, hot_degree)
        nxt = nxt.observe(change, F.coalesce(F.sum(term), F.lit(0.0)).alias("residual")).drop("prev_rank")
        previous, state = state, stash.save(nxt, f"state{k}", ["id"])
        value = float(change.get["residual"])
        if on_round:
            moved = state.select("id", "rank").join(previous.select("id", F.col("rank").alias("prev_rank")), "id")
            on_round(k, names.drop("rank").join(moved, "id"), value)
        converged = value < threshold
        trace_rows.append((k, value, bool(converged)))
        if history:
            history.append(_snapshot(state, names, [], F.lit(k)))
        else:
            stash.discard(f"state{k - 1}")
        if rounds is not None and k >= rounds:
            break
        if rounds is None and (converged or k >= limit):
            break
    ranks = _named(state, names).select("page", "out_degree", "rank", F.lit(k).cast("int").alias("iterations"))
    trace = spark.createDataFrame(trace_rows, "iteration int, residual double, converged boolean")
    hist = reduce(DataFrame.unionByName, history) if history else None
    return RankResult(ranks, trace, hist, k, converged if rounds is None else None)


def pagerank_step(graph: RankGraph, **options) -> RankResult:
    """Exactly one synchronous round from the graph's start ranks."""
    return pagerank(graph, rounds=1, **options)


def pass_on(stash: TableStash, graph: RankGraph, tolerance: float, threshold: float, damping: float = DAMPING,
            hot_degree: int = HOT_DEGREE) -> DataFrame:
    """Pass on the ``pending`` part of ranks: ``page, rank, pending, out_degree, changed``.

    ``graph.pages`` has these columns, and ``changed`` also becomes true for each page that
    gives or gets something.  In every round the pages with more than ``tolerance`` pending add
    it to their rank and pass it on, until the squares of what such pages hold add up to no
    more than ``threshold``.  The rounds are stored as in :func:`pagerank`, but only links of
    pages that pass something on are shuffled.  The result lies in ``stash``.
    """
    by_page, names = _number_pages(stash, graph.pages.select("page", "rank", "pending", "out_degree", "changed"), [])
    passes = F.abs("pending") > tolerance
    squares = F.coalesce(F.sum(F.when(passes, F.col("pending") * F.col("pending"))), F.lit(0.0)).alias("squares")
    held, max_degree = names.agg(squares, F.max("out_degree")).first()
    if held <= threshold:
        return names.drop("id")
    cold, hot, has_hot = _split_edges(stash, _number_edges(by_page, names, graph.edges, []), hot_degree, max_degree)
    state, k = names.drop("page"), 0
    while held > threshold:
        k += 1
        unit = F.lit(damping) * F.col("pending") / F.col("out_degree")
        senders = state.where(passes & (F.col("out_degree") > 0)).select(F.col("id").alias("src"), "out_degree", unit.alias("unit"))
        after = state.join(_received(senders, cold, hot, has_hot, hot_degree), "id", "left").select(
            "id",
            (F.col("rank") + F.when(passes, F.col("pending")).otherwise(0.0)).alias("rank"),
            (F.when(passes, 0.0).otherwise(F.col("pending")) + F.coalesce("received", F.lit(0.0))).alias("pending"),
            "out_degree",
            (F.col("changed") | passes | F.col("received").isNotNull()).alias("changed"),
        )
        left = Observation(f"pending{k}_{stash.tag}")
        state = stash.save(after.observe(left, squares), f"state{k}", ["id"])
        stash.discard(f"state{k - 1}")
        held = left.get["squares"]
    return _named(state, names).drop("id")
