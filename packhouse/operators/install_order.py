"""Topological ordering of each environment's installs, run on executors by ``operators.locks``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def with_steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``required`` with ``step_no`` and ``in_cycle``. Input must be sorted by ``env_id``."""
    buffered_batches, last_env_id = [], None
    for batch in filter(len, batches):
        env_ids = batch["env_id"].to_numpy()
        if env_ids[-1] != last_env_id:
            last_env_id = env_ids[-1]
            split_index = int(env_ids.searchsorted(env_ids[-1]))
            yield from _order_installs([*buffered_batches, batch.slice(0, split_index)])
            buffered_batches = []
            batch = batch.slice(split_index)
        buffered_batches.append(batch)
    if buffered_batches:
        yield from _order_installs(buffered_batches)


def _order_installs(complete_env_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    installs = pa.Table.from_batches(complete_env_batches)
    env_ids, package_ids, requirements = (
        installs[name].to_pylist() for name in ("env_id", "package_id", "required")
    )
    nodes_by_env_package = defaultdict(list)
    for node, env_package in enumerate(zip(env_ids, package_ids)):
        nodes_by_env_package[env_package].append(node)

    def iter_dependencies(node: int) -> Iterator[int]:
        for package_id in requirements[node] or ():
            yield from nodes_by_env_package.get((env_ids[node], package_id), ())

    steps, in_cycle = _steps(len(installs), iter_dependencies)
    return (
        installs.drop_columns("required")
        .append_column("step_no", pa.array(steps, pa.int32()))
        .append_column("in_cycle", pa.array(in_cycle, pa.bool_()))
        .to_batches()
    )


def _steps(
    num_nodes: int, iter_dependencies: Callable[[int], Iterator[int]]
) -> tuple[list[int], list[bool]]:
    """Return each node's step number and whether it is in a cycle with other nodes.

    Tarjan's algorithm (1972) emits a strongly connected component only after all its dependencies.
    """
    steps = [0] * num_nodes
    in_cycle = [False] * num_nodes
    max_dep_step = [0] * num_nodes
    lowlink = [None] * num_nodes
    for root in range(num_nodes):
        if steps[root]:
            continue
        lowlink[root], scc_stack, dfs_stack = (
            0,
            [root],
            [(root, 0, iter_dependencies(root))],
        )
        while dfs_stack:
            node, stack_index, dependencies = dfs_stack[-1]
            for dependency in dependencies:
                if steps[dependency]:
                    max_dep_step[node] = max(max_dep_step[node], steps[dependency])
                elif lowlink[dependency] is not None:
                    lowlink[node] = min(lowlink[node], lowlink[dependency])
                else:
                    lowlink[dependency] = len(scc_stack)
                    scc_stack.append(dependency)
                    dfs_stack.append(
                        (dependency, lowlink[dependency], iter_dependencies(dependency))
                    )
                    break
            else:
                dfs_stack.pop()
                if lowlink[node] == stack_index:
                    component, scc_stack[stack_index:] = scc_stack[stack_index:], []
                    step = 1 + max(max_dep_step[member] for member in component)
                    for member in component:
                        steps[member], in_cycle[member] = step, len(component) > 1
                if dfs_stack:
                    parent = dfs_stack[-1][0]
                    max_dep_step[parent] = max(max_dep_step[parent], steps[node])
                    lowlink[parent] = min(lowlink[parent], lowlink[node])
    return steps, in_cycle
