"""Suffix sorting by groups (U. Baier, "Linear-time Suffix Sorting", CPM 2016)."""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """The start of each suffix of `text`, in the suffixes' order.

    Suffixes are grouped by their longest Lyndon prefix. Groups are worked off
    from the last to the first. Each suffix of a group is joined to the one
    before it in the text that belongs to a lower group, whose prefix it
    thereby extends, so that this one moves to a new group just above its own.
    With the groups complete, the suffixes are put out in order: what follows
    the prefix is a smaller suffix, so whenever one is put out, those that it
    follows come next in their groups.
    """
    n = len(text)
    members: list[list[int]] = [[] for _ in range(max(text, default=-1) + 1)]
    for i, c in enumerate(text):
        members[c].append(i)
    group = list(text)
    lower = list(range(-1, len(members) - 1))  # the next group down
    upper = list(range(1, len(members) + 1))
    before, done = [-1] * n, bytearray(n)
    now, finished = len(members) - 1, []
    while now >= 0:
        own = [i for i in members[now] if group[i] == now]
        own.sort()
        members[now] = own
        finished.append(now)
        times: dict[int, int] = {}
        for i in own:
            done[i] = 1
        for i in own:
            j = i - 1
            while j >= 0 and done[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for j, k in times.items():
            moved.setdefault((-k, group[j]), []).append(j)
        # those that are followed most often by this group's prefix go highest
        for key in sorted(moved):
            old, new = key[1], len(members)
            above = upper[old]
            members.append(moved[key])
            for j in moved[key]:
                group[j] = new
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new  # the group being worked off is above all of these
        now = lower[now]

    place, at = [0] * len(members), 0
    for g in reversed(finished):
        place[g] = at
        at += len(members[g])
    order, out = [-1] * n, bytearray(n)
    for r in range(-1, n):
        j = (order[r] if r >= 0 else n) - 1
        while j >= 0 and not out[j]:
            g = group[j]
            order[place[g]] = j
            place[g] += 1
            out[j] = 1
            j = before[j]
    return order
