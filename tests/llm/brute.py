"""Plain Python versions of what the corpus operators compute, for small inputs."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def measures(text):
    """Words, their characters, symbols, repeated lines, and words in repeated three-word runs."""
    text = text or ""
    words = SPACED.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def without_repeated_passages(rows, window=13):
    """Number of removed words and the kept text for each (id, text)."""
    words = [SPACED.findall(text or "") for _, text in rows]
    first = {}
    for (key, _), found in zip(rows, words, strict=True):
        for i in range(len(found) - window + 1 if key is not None else 0):
            run = tuple(found[i:i + window])
            first[run] = min(key, first.get(run, key))
    out = []
    for (key, _), found in zip(rows, words, strict=True):
        drop = {i + k for i in range(len(found) - window + 1 if key is not None else 0)
                if first[tuple(found[i:i + window])] < key for k in range(window)}
        out.append((key, len(found), len(drop), " ".join(w for i, w in enumerate(found) if i not in drop)))
    return out


def leaks(rows, items, window=10):
    """Words, hit words and item ids for each (id, text)."""
    runs = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower_ascii(text))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs[tuple(words[i:i + size])].add(str(item))
    out = []
    for key, text in rows:
        words, hit, found = ALPHANUMERIC.findall(lower_ascii(text)), set(), set()
        for size in {len(run) for run in runs}:
            for i in range(len(words) - size + 1):
                if ids := runs.get(tuple(words[i:i + size])):
                    found |= ids
                    hit.update(range(i, i + size))
        out.append((key, len(words), len(hit), sorted(found)))
    return out


def shingle_set(text, size=5):
    words = SPACED.findall(lower_ascii(text))
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups(rows, percent=85):
    """Number of shingles and smallest linked id for each (id, text), by comparing all pairs."""
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if one and sets[j] and 100 * common >= percent * (len(one) + len(sets[j]) - common):
                group = [group[i] if g == group[j] else g for g in group]
    keys = [key for key, _ in rows]
    smallest = {g: min((k for k, h in zip(keys, group, strict=True) if h == g and k is not None), default=None)
                for g in set(group)}
    return [(key, len(s), smallest[g] if s else key) for key, s, g in zip(keys, sets, group, strict=True)]


def phrases(rows, least, covered, top):
    """(lang, rank, phrase, a, l, r, n, score) of the strongest phrases for (text, lang) rows."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {}
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    part = p[i:i + size]
                    inner[part] = max(inner.get(part, 0), a)
        ranked = []
        for p, a in candidates.items():
            if 100 * inner.get(p, 0) >= covered * a:
                continue
            cuts = [(2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def ranking(rows, queries, top=10):
    """(item, rank, document, score) of the best documents for (id, text) rows and queries."""
    counts = [(key, Counter(ALPHANUMERIC.findall(lower_ascii(text)))) for key, text in rows]
    counts = [(key, found, found.total()) for key, found in counts if found]
    n_docs, n_terms = len(counts), sum(size for _, _, size in counts)
    holding = Counter(term for _, found, _ in counts for term in found)
    out = []
    for item, text in set(queries):
        terms = [(t, math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))))
                 for t in ALPHANUMERIC.findall(lower_ascii(text))]
        scores = []
        for key, found, size in counts:
            m = 25 + 75 * size * n_docs // n_terms
            score = sum(w * (1_000_000_000 * found[t] // (1000 * found[t] + 8 * m)) for t, w in terms if t in found)
            if score > 0:
                scores.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1)]
    return out
