"""Pure-Python reference implementations of graph searches over (group, member) pairs."""

from collections import defaultdict


def shortest_distances(memberships, start):
    """Return the fewest hops from ``start`` to each reachable member. A shared group is one hop."""
    return _breadth_first_search(*_index(memberships), start)


def components(memberships):
    """Yield each connected component as a set of members."""
    members_by_group, groups_by_member = _index(memberships)
    unvisited = set(groups_by_member)
    while unvisited:
        component = frozenset(
            _breadth_first_search(members_by_group, groups_by_member, unvisited.pop())
        )
        unvisited -= component
        yield component


def _index(memberships):
    members_by_group = defaultdict(set)
    groups_by_member = defaultdict(set)
    for group, member in memberships:
        members_by_group[group].add(member)
        groups_by_member[member].add(group)
    return members_by_group, groups_by_member


def _breadth_first_search(members_by_group, groups_by_member, start):
    distances, queue = {start: 0}, [start]
    for member in queue:
        for group in groups_by_member[member]:
            for neighbor in members_by_group.pop(group, ()):
                if neighbor not in distances:
                    distances[neighbor] = distances[member] + 1
                    queue.append(neighbor)
    return distances
