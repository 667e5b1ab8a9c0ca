"""Plain versions of the corpus operators' rules, for small tables."""

import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def shingles(text, size):
    own = words(text)
    return {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()


def groups(texts, size, part, whole):
    """Smallest id that links lead to, for each id."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    lowest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]) and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


def without_shared_lines(texts, length, documents):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    return {
        i: "\n".join(
            line for line in (text or "").split("\n")
            if len(key(line)) < length or len(holders[key(line)]) < documents or max(holders[key(line)]) == i
        )
        for i, text in texts.items()
    }
