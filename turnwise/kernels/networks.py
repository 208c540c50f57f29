"""Iterative algorithms for a group already verified to fit in one task, avoiding a shuffle per iteration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from turnwise.kernels.arrays import repeat_key_columns, encode

PATH_SCHEMA = pa.schema(
    {
        "corridor_id": pa.int64(),
        "origin": pa.string(),
        "destination": pa.string(),
        "edges": pa.string(),
    }
)


def find_component_minimums(member_ids: np.ndarray, link_ids: np.ndarray) -> np.ndarray:
    """Return the smallest member id in each member's connected component. Members sharing a link are connected."""
    labels = np.arange(member_ids.max() + 1)
    while True:
        min_label_by_link = np.full(link_ids.max() + 1, len(labels))
        np.minimum.at(min_label_by_link, link_ids, labels[member_ids])
        new_labels = labels.copy()
        np.minimum.at(new_labels, labels[member_ids], min_label_by_link[link_ids])
        new_labels = new_labels[new_labels]
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels


def label_components(keys: list[str], memberships: pa.Table) -> pa.Table:
    """Label each `member` with its connected `component`, identified by the component's smallest member."""
    members, member_ids = encode(memberships["member"])
    labels = find_component_minimums(member_ids, encode(memberships["tie"])[1])
    return pa.table(
        {
            **repeat_key_columns(memberships, keys, len(members)),
            "member": members,
            "component": members.take(labels),
        }
    )


def fit_margins(sweeps: int, cells: pa.Table) -> pa.Table:
    """Add a `balanced` column: `prior` scaled to origin and destination targets by iterative proportional fitting."""
    cells = cells.sort_by([("origin", "ascending"), ("destination", "ascending")])
    balanced = cells["prior"].to_numpy().astype(float)
    margins = [
        (encode(cells[axis])[1], cells[f"{axis}_goal"].to_numpy())
        for axis in ("origin", "destination")
    ]
    for group_ids, targets in margins * sweeps:
        totals = np.bincount(group_ids, balanced)[group_ids]
        balanced *= np.divide(
            targets,
            totals,
            out=np.ones(len(targets)),
            where=~np.isnan(targets) & (totals != 0),
        )
    return cells.append_column("balanced", pa.array(balanced))


def search_paths(origins: pa.Table, links: pa.Table) -> pa.Table:
    """Find a shortest path from each origin to every reachable destination using breadth-first search."""
    successors: dict[str, list[tuple[str, bool]]] = {}
    for edge, *successor in sorted(
        zip(*links.select(["edge", "next_edge", "is_destination"]).to_pydict().values())
    ):
        successors.setdefault(edge, []).append(tuple(successor))
    rows = []
    for corridor, origin in zip(
        origins["corridor_id"].to_pylist(), origins["origin"].to_pylist()
    ):
        visited, frontier = {origin}, [(origin, origin)]
        while frontier:
            current_level, frontier = frontier, []
            for edge, path in current_level:
                for next_edge, is_destination in successors.get(edge, ()):
                    if next_edge not in visited:
                        visited.add(next_edge)
                        frontier.append((next_edge, f"{path} {next_edge}"))
                        if is_destination:
                            rows.append((corridor, origin, *frontier[-1]))
    return (
        pa.table(list(zip(*rows)), schema=PATH_SCHEMA)
        if rows
        else PATH_SCHEMA.empty_table()
    )
