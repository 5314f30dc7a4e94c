"""Plain-Python statements of what the operators return, one text or all pairs at a time."""

import re
from collections import Counter
from math import log10

import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text, n=3):
    words = SPACED.findall(lower(text))
    runs = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, bits=3):
    """{id: smallest id reachable} over all pairs of ``marks`` ({id: fingerprint})."""
    by_mark = {}
    for i, m in marks.items():
        by_mark.setdefault(m, []).append(i)
    root = {m: min(ids) for m, ids in by_mark.items()}
    links = [(a, b) for a in by_mark for b in by_mark if a < b and (a ^ b).bit_count() <= bits]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return {i: root[m] for i, m in marks.items()}


def phrases(text, known):
    words = LETTERS.findall(lower(text))
    found = [(i, label) for i in range(len(words)) for phrase, label in known.items() if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), [i for i, _ in found], sorted({x for _, x in found})


def quality(text):
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def luhn(value):
    figures = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(figures)) % 10 == 0


def personal(text):
    size = lambda m: len(re.sub("[^0-9]", "", m))
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= size(m) <= 19 and luhn(m)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= size(m) <= 15),
    ]
    found = [(m.start(), k, name, m.end()) for k, (name, p, ok) in enumerate(kinds) for m in re.finditer(p, text or "") if ok(m[0])]
    return [f"{name}:{a}:{b}" for a, _, name, b in sorted(found)]


def benchmark(text, items, size=10):
    """(n_words, n_hit, sorted item ids found)."""
    words, hit, found = LETTERS.findall(lower(text)), set(), set()
    for item, body in items:
        own = LETTERS.findall(lower(body))
        for run in [own[i : i + size] for i in range(max(len(own) - size + 1, 1))] if own else []:
            for i in range(len(words) - len(run) + 1):
                if words[i : i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def bigram_scores(train, texts):
    """(n_tokens, n_known, base score, Kneser-Ney score) of each text."""
    from feedgate.llm.language_model import discounts

    cut = lambda t: [*SPACED.findall(lower(t)), "</s>"]
    pairs, count = Counter(), Counter()
    for t in train:
        tokens = cut(t)
        count.update(tokens)
        pairs.update(zip(["<s>", *tokens[:-1]], tokens, strict=True))
    n, v = sum(count.values()), len(count)
    lefts, firsts = Counter(w for _, w in pairs), Counter(a for a, _ in pairs.elements())
    d2 = discounts(*(sum(c == k for c in pairs.values()) for k in (1, 2, 3, 4)))
    d1 = discounts(*(sum(c == k for c in lefts.values()) for k in (1, 2, 3, 4)))
    less = lambda c, d: d[min(c, 3) - 1] if c else 0
    spare = sum(less(c, d1) for c in lefts.values()) / len(pairs)
    out = []
    for t in texts:
        tokens, base, score = cut(t), 0, 0
        for a, w in zip(["<s>", *tokens[:-1]], tokens, strict=True):
            p = (lefts[w] - less(lefts[w], d1)) / len(pairs) + spare / (v + 1)
            if firsts[a]:
                left = sum(less(c, d2) for (x, _), c in pairs.items() if x == a)
                p = (pairs[a, w] - less(pairs[a, w], d2) + left * p) / firsts[a]
            base, score = base + log10((count[w] + 0.1) / (n + 0.1 * (v + 1))), score + log10(p)
        out.append((len(tokens), sum(w in count for w in tokens), base, score))
    return out


def runs(words, least_words, least_repeats):
    """(start, length, period) of all runs, found by trying every period on every place."""
    found = []
    for q in range(1, len(words) // least_repeats + 1):
        i = q
        while i < len(words):
            first = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            start, length = first - q, i - first + q
            within = any(q % p == 0 and a <= start and start + length <= a + n for a, n, p in found)
            if i > first and length >= max(least_words, least_repeats * q) and not within:
                found.append((start, length, q))
            i += i == first
    return sorted(found, key=lambda r: (r[0], r[2]))


def repair(turns):
    """(faults, cost, letters, [(role, text)]) of turns (role, text) in order, by a search from the first turn on."""
    import heapq

    faults, said = [], set()
    for turn in turns:
        seen = SPACED.findall(turn[1])
        faults.append("blank" if not seen else "duplicate" if turn in said else "" if seen[-1][-1] in ".!?" else "truncated")
        said.add(turn)
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, i, state, result = heapq.heappop(ways)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            return faults, cost, letters, list(result)
        role = "assistant" if state == "u" else "user"
        ways_on = [(3, "I", i, role[0], (role, ""))]
        if i < len(turns):
            ways_on.append((4, "D", i + 1, state, None))
            if faults[i] in ("", "truncated"):
                extra, initial = 3 * (faults[i] != ""), turns[i][0][:1]
                ways_on.append((3 + extra, "R", i + 1, role[0], (role, turns[i][1])))
                if initial == role[0] or (initial == "s" and state == ""):
                    ways_on.append((extra, "K", i + 1, initial, turns[i]))
        for more, letter, j, after, turn in ways_on:
            heapq.heappush(ways, (cost + more, letters + letter, j, after, result + ((turn,) if turn else ())))
