"""Plain-Python models of the specified behaviour, used as brute-force checks on small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

DIGITS = re.compile(r"[0-9]+")
MAX_ID = 2 ** 63


def parse_line(line: str):
    """(user, friends) with integer ids, or None when the line yields no row."""
    s = line.strip()
    if not s:
        return None
    fields = s.split("\t")
    u = fields[0].strip()
    if not DIGITS.fullmatch(u) or int(u) >= MAX_ID:
        return None
    friends = []
    if len(fields) == 2:
        for item in fields[1].split(","):
            it = item.strip()
            if it and DIGITS.fullmatch(it) and int(it) < MAX_ID:
                friends.append(int(it))
    return int(u), friends


def parse_line_text(line: str):
    """(user, friends) with ids kept as text, or None."""
    s = line.strip()
    if not s:
        return None
    fields = s.split("\t")
    u = fields[0].strip()
    if not u:
        return None
    friends = [it.strip() for it in fields[1].split(",") if it.strip()] if len(fields) == 2 else []
    return u, friends


def text_id_key(x: str):
    return (0, int(x), x) if DIGITS.fullmatch(x) else (1, 0, x)


def recommend(rows, key=lambda x: x, k: int = 10) -> dict:
    """user -> up to k candidates by mutual count desc, then key(id) asc."""
    users, blocked, counts = set(), set(), Counter()
    for u, fr in rows:
        users.add(u)
        users.update(fr)
        for f in fr:
            blocked.add((min(u, f), max(u, f)))
        for i in range(len(fr)):
            for j in range(i + 1, len(fr)):
                counts[(min(fr[i], fr[j]), max(fr[i], fr[j]))] += 1
    cands = defaultdict(dict)
    for (a, b), n in counts.items():
        if (a, b) in blocked:
            continue
        cands[a][b] = n
        cands[b][a] = n
    return {u: [c for c, _ in sorted(cands[u].items(), key=lambda x: (-x[1], key(x[0])))[:k]] for u in users}


def components(rows) -> dict:
    """user -> (smallest id of its component, component size) on the undirected clean graph."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, fr in rows:
        find(u)
        for f in fr:
            find(f)
            if f != u:
                a, b = find(u), find(f)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    roots = {x: find(x) for x in parent}
    members = defaultdict(list)
    for x, r in roots.items():
        members[r].append(x)
    return {x: (min(members[r]), len(members[r])) for x, r in roots.items()}
