"""Brute-force reference implementations of the matching rules, using pairwise comparison."""

from itertools import combinations


def find_connected_components(items, has_edge):
    """Return the connected components of ``items`` as lists, with edges defined by ``has_edge``."""
    labels = list(range(len(items)))
    for first, second in combinations(range(len(items)), 2):
        if labels[first] != labels[second] and has_edge(items[first], items[second]):
            old_label, new_label = labels[second], labels[first]
            labels = [new_label if label == old_label else label for label in labels]
    return [
        [item for item, label in zip(items, labels, strict=True) if label == component]
        for component in set(labels)
    ]


def one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )
