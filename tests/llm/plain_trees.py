"""Plain Python versions of the tree operators, which look at every row in turn."""

import hashlib
import re


def sha(s):
    return hashlib.sha256(s.encode()).hexdigest()


def sized(v):
    return "-" if v is None else f"{len(str(v).encode())}:{v}"


def tree(nodes, fan=16):
    """The root of ``nodes``, and for each the (left, right) siblings on its way up."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + fan] for i in range(0, len(nodes), fan)]
        for i, p in enumerate(at):
            steps[i].append(("".join(runs[p // fan][: p % fan]), "".join(runs[p // fan][p % fan + 1 :])))
            at[i] = p // fan
        nodes = ["".join(r) and sha("".join(r)) for r in runs]
    return nodes[0], steps


def manifest(rows):
    """(key, leaf, subroot, root, steps) for rows (key, source, values)."""
    sources = {}
    for key, source, values in rows:
        sources.setdefault(source, []).append((key, sha("".join(map(sized, values)))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in names:
        sources[s].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append(tree([leaf for _, leaf in sources[s]]))
    root, upper = tree([top for top, _ in trees])
    return [(key, leaf, top, root, own + up) for s, (top, steps), up in zip(names, trees, upper)
            for (key, leaf), own in zip(sources[s], steps)]


def trie(conversations):
    """All nodes of the prefix trie of {conv_id: [(role, text), ...]}, as the operator returns them."""
    members, below = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for p in members:
        if p:
            below.setdefault(p[:-1], []).append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
        leaves[p] = sum(leaves[x] for x in below.get(p, [])) or 1
        saved[p] = (len(members[p]) - 1) * words + sum(saved[x] for x in below.get(p, []))
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(below.get(p, [])), leaves[p], saved[p],
             sha(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)))) for p, m in members.items()}
