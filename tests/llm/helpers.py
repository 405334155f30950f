"""Brute-force helpers for the tests of the text operators."""


def components(n_or_ids, links):
    """Smallest id reachable from each id over pairs of linked ids."""
    parent = {i: i for i in n_or_ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in parent}
