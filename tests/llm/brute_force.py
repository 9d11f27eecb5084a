"""Plain single-process versions of the corpus operators, for comparison."""

import re
import string

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, lower=False):
    text = text or ""
    return WORD.findall(text.translate(_LOWER) if lower else text)


def shingles(text, size, lower=False):
    found = words(text, lower)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def likeness(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


def components(nodes, linked):
    """The smallest node that each node reaches; ``linked`` tests two nodes."""
    label = {n: n for n in nodes}
    order = sorted(nodes)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = {n: low if x == high else x for n, x in label.items()}
    return label
