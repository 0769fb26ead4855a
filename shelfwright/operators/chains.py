"""Traverse linked rows of any chain length using pointer jumping.

Each node tracks a path that starts at itself. Each iteration extends every unfinished path with the paths of its
successors, so path lengths grow geometrically and a chain of n links takes about log(n) iterations.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.operators.lookup import MeasuredFrame, lookup, materialize_with_stats
from shelfwright.sources.scratch import checkpoint, spill

# Takes a column's SQL expressions for consecutive paths and returns its SQL expression for the combined path.
# Paths past the end of the chain are null.
Combine = Callable[[Sequence[str]], str]

# Once the paths are broadcast, additional hops reuse the broadcast at almost no cost.
_HOPS_PER_BROADCAST = 7
# Checkpoints inherit size estimates, which self-joins inflate until planning is slow. Writing a table resets them.
_PASSES_PER_SPILL = 3


def from_start(values: Sequence[str]) -> str:
    """Return SQL for the value of the first node on the path."""
    return values[0]


def from_end(values: Sequence[str]) -> str:
    """Return SQL for the value of the last node on the path. The column must not contain nulls."""
    return f"coalesce({', '.join(reversed(values))})"


def smallest(values: Sequence[str]) -> str:
    """Return SQL for the minimum value on the path."""
    return f"least({', '.join(values)})"


def concatenated(values: Sequence[str]) -> str:
    """Return SQL that concatenates the arrays of all nodes in path order."""
    return f"concat({', '.join(f'coalesce({value}, array())' for value in values)})"


def _sum_sql(values: Sequence[str]) -> str:
    return " + ".join(f"coalesce({value}, 0)" for value in values)


def _is_open_sql(values: Sequence[str]) -> str:
    return f"coalesce({values[-1]}, false)"


def follow_chains(
    links: DataFrame, combiners: Mapping[str, Combine], around_cycles: bool = False
) -> MeasuredFrame:
    """Traverse from every node to the end of its chain.

    Args:
        links: One row per ``node``, with the ``next`` node, whether traversal continues to it (``open``), and
            the columns named in ``combiners``. A path also ends at a ``next`` that has no row.
        combiners: The function that aggregates each additional column along a path.
        around_cycles: Continue until every non-terminating path has entered its cycle and fully traversed it.

    Returns:
        The same columns aggregated over the full path, plus its ``length`` in nodes. ``next`` is where it stopped.
        Paths that are still ``open`` lead into a cycle and never terminate.
    """
    all_combiners = {
        "node": from_start,
        "next": from_end,
        "open": _is_open_sql,
        "length": _sum_sql,
        **combiners,
    }
    metrics = {
        "open_walks": "count_if(open)",
        "longest_ended": "coalesce(max(if(open, 0, length)), 0)",
    }
    paths = materialize_with_stats(
        links.selectExpr("node", "next", "open", "1 as length", *combiners), **metrics
    )
    path_length, iterations = 1, 0
    while _needs_another_pass(paths, path_length, around_cycles):
        hops = _HOPS_PER_BROADCAST if paths.fits_broadcast else 1
        joined = (
            _broadcast_hops(paths, hops)
            if paths.fits_broadcast
            else _shuffle_hop(paths)
        )
        extended = joined.selectExpr(
            *[
                f"{fn([f'hop{hop}.{name}' for hop in range(hops + 1)])} as {name}"
                for name, fn in all_combiners.items()
            ]
        )
        path_length = path_length * (hops + 1)
        iterations = iterations + 1
        materializer = checkpoint if iterations % _PASSES_PER_SPILL else spill
        paths = materialize_with_stats(extended, materializer, **metrics)
    return paths


def _needs_another_pass(
    paths: MeasuredFrame, path_length: int, around_cycles: bool
) -> bool:
    """Return whether another iteration is needed, given that every open path covers ``path_length`` nodes.

    A long chain contains chains of every shorter length. So if no finished path is within one node
    of ``path_length``, no longer chain exists and all open paths lead into cycles.
    """
    open_count = paths.metrics["open_walks"]
    if around_cycles and path_length < open_count:
        return True
    return open_count > 0 and paths.metrics["longest_ended"] + 1 >= path_length


def _broadcast_hops(paths: MeasuredFrame, hops: int) -> DataFrame:
    """Broadcast-join each path (the struct ``hop0``) to its successor paths, adding one struct per hop."""
    aliases = [f"hop{hop}" for hop in range(hops + 1)]
    columns = ", ".join(f"struct({alias}.*) as {alias}" for alias in aliases)
    joins = " ".join(
        f"left join {{walks}} {alias} on if({previous}.open, {previous}.next, null) = {alias}.node"
        for previous, alias in zip(aliases, aliases[1:])
    )
    query = f"select /*+ broadcast({', '.join(aliases[1:])}) */ {columns} from {{walks}} hop0 {joins}"
    return paths.frame.sparkSession.sql(query, walks=paths.frame)


def _shuffle_hop(paths: MeasuredFrame) -> DataFrame:
    """Like :func:`_broadcast_hops`, but advance one hop with a shuffle join. Finished paths are not shuffled."""
    open_paths = paths.frame.where("open").selectExpr(
        "next as node", "struct(*) as hop0"
    )
    finished_paths = paths.frame.where("not open").selectExpr("struct(*) as hop0")
    joined = lookup(open_paths, paths.select("node", "struct(*) as hop1"), "node").drop(
        "node"
    )
    return joined.unionByName(finished_paths, allowMissingColumns=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a graph with the smallest node of its ``component``.

    ``edges`` has the columns ``a`` and ``b``; self-loops are ignored. Each iteration links every node to
    its smallest neighbour and contracts the resulting trees to their roots. This at least halves the
    graph every two iterations, regardless of its topology.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        return (
            df.where("a != b")
            .selectExpr("greatest(a, b) as a", "least(a, b) as b")
            .distinct()
        )

    def map_to_roots(df: DataFrame, column: str, roots: MeasuredFrame) -> DataFrame:
        joined = lookup(
            df, roots.select(f"node as {column}", "component as _root"), column
        )
        return joined.withColumn(column, F.expr(f"coalesce(_root, {column})")).drop(
            "_root"
        )

    remaining = materialize_with_stats(normalize_edges(edges), spill)
    labels = remaining.frame.selectExpr("a as node", "b as component").limit(0)
    while remaining.metrics["rows"]:
        links = remaining.frame.groupBy("a").agg(F.expr("min(b) as next"))
        roots = follow_chains(links.selectExpr("a as node", "next", "true as open"), {})
        roots = roots.select("node", "next as component")
        labels = map_to_roots(labels, "component", roots).unionByName(roots.frame)
        remaining = materialize_with_stats(
            normalize_edges(
                map_to_roots(map_to_roots(remaining.frame, "a", roots), "b", roots)
            ),
            spill,
        )
    return (
        labels.selectExpr("component as node", "component")
        .distinct()
        .unionByName(labels)
    )
