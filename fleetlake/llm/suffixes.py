"""A suffix array in linear groups, without recursion.

Suffixes are first grouped by their longest Lyndon prefix and then ordered within the groups.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """The starts of all suffixes of a text in lexicographic order.

    Groups stand in ``order`` by their prefixes, at first of one byte. They are taken from the
    greatest down. Each suffix of a group looks back for the nearest one of a smaller group, which
    its prefix extends: those suffixes move to the top of their own group, the more often they are
    met the higher. When the least group is reached, all prefixes are complete. Then the suffixes
    are read off in order, and each one settles those whose prefix ends where it starts.
    """
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, size, previous = [0] * n, [0] * n, [0] * (n + 1), [-1] * n
    start = 0
    for i, suffix in enumerate(order):
        if text[suffix] != text[order[start]]:
            start = i
        place[suffix], group[suffix] = i, start
        size[start] += 1

    end = n
    while end:
        start = group[order[end - 1]]
        met: dict[int, int] = {}
        for suffix in sorted(order[start:end]) if end - start > 1 else (order[start],):
            back = suffix - 1
            while back >= 0 and group[back] >= start:
                back = previous[back]
            previous[suffix] = back
            if back >= 0:
                met[back] = met.get(back, 0) + 1
        for times in sorted(set(met.values()), reverse=True):
            raised = [suffix for suffix, count in met.items() if count == times]
            for suffix in raised:
                old = group[suffix]
                size[old] -= 1
                top, here = old + size[old], place[suffix]
                other = order[top]
                order[here], place[other] = other, here
                order[top], place[suffix] = suffix, top
            tops = [group[suffix] + size[group[suffix]] for suffix in raised]
            for top in tops:
                size[top] = 0
            for suffix, top in zip(raised, tops):
                group[suffix] = top
                size[top] += 1
        end = start

    free, array = list(range(n)), [0] * n
    suffix = n - 1
    while suffix >= 0:
        array[free[group[suffix]]] = suffix
        free[group[suffix]] += 1
        suffix = previous[suffix]
    for i in range(n):
        following = array[i]
        suffix, stop = following - 1, previous[following]
        while suffix > stop:
            array[free[group[suffix]]] = suffix
            free[group[suffix]] += 1
            suffix = previous[suffix]
    return array
