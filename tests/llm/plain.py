"""The same results as the operators, computed plainly in Python."""

import collections
import hashlib
import math
import re

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def personal_data(text):
    """Counts per kind and the digest of the fixed patterns' spans."""
    text, spans, counts = text or "", [], []
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    for kind, (pattern, good) in tests.items():
        found = [m for m in re.finditer(pattern, text) if good(m[0])]
        counts.append(len(found))
        spans += [f"{kind}:{m.start()}:{m.end()}" for m in found]
    return (*counts, digest(",".join(spans)))


def secrets(text):
    text, spans, counts = text or "", [], []
    tests = [
        (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 8),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    for rank, (kind, (pattern, good)) in enumerate(zip(("assign", "access", "hex"), tests)):
        found = [m for m in re.finditer(pattern, text) if good(m)]
        counts.append(len(found))
        spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in found]
    return (*counts, digest(",".join(s for *_, s in sorted(spans))))


def shared_lines(docs):
    """doc_id -> lines, lines dropped, digest of the text left."""
    key = lambda line: line.strip(SPACES).translate(LOWER)
    held = collections.defaultdict(set)
    split = {i: (text or "").split("\n") for i, text in docs.items()}
    for i, lines in split.items():
        for line in lines:
            if len(key(line)) >= 20:
                held[key(line)].add(i)
    out = {}
    for i, lines in split.items():
        left = [x for x in lines if len(h := held.get(key(x), ())) < 3 or i == max(h)]
        out[i] = (len(lines), len(lines) - len(left), digest("\n".join(left)))
    return out


def word_rules(text):
    """Words, their characters, symbols, repeated lines and words, failed."""
    text = text or ""
    w = words(text)
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    twice = {x for x, n in collections.Counter(windows).items() if n > 1}
    repeated = len({i + k for i, x in enumerate(windows) if x in twice for k in range(3)})
    spoken = [line for line in text.split("\n") if words(line)]
    failed = len(w) < 50 or 100 * repeated > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(spoken) - len(set(spoken)), repeated,
            failed)


def shingles(text, size=3):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(docs, size=3, percent=85):
    """doc_id -> smallest doc_id reachable over links of similar sets."""
    sets = {i: frozenset(shingles(text, size)) for i, text in docs.items()}
    root = {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = collections.defaultdict(list)
    for i in sorted(sets):
        for j, common in collections.Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), find(i)) for i in docs}


def repeated_passages(docs, length=13):
    """doc_id -> words, words removed, digest of the words left."""
    split = {i: words(text) for i, text in docs.items()}
    first = {}
    for i in sorted(split):
        for s in range(len(split[i]) - length + 1):
            first.setdefault(tuple(split[i][s:s + length]), i)
    out = {}
    for i, w in split.items():
        gone = {s + k for s in range(len(w) - length + 1) if first[tuple(w[s:s + length])] < i for k in range(length)}
        out[i] = (len(w), len(gone), digest(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def periodic_runs(text):
    """The runs (start, length, period) by start and period, and the collapsed text."""
    w, found = words(text), {}
    for q in range(1, len(w) // 4 + 1):
        at = 0
        while at < len(w) - q:
            start = at
            while at < len(w) - q and w[at] == w[at + q]:
                at += 1
            if at + q - start >= max(6, 4 * q):
                found.setdefault((start, at + q), q)
            at += at == start
    runs = sorted((s, q, e - s) for (s, e), q in found.items())
    gone = {i for s, q, n in runs for i in range(s + q, s + n)}
    return [(s, n, q) for s, q, n in runs], " ".join(x for i, x in enumerate(w) if i not in gone)


def ranked(docs, queries, top=10):
    """(item, rank, doc_id, score) of the best documents of each query."""
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    counts = {i: collections.Counter(terms(text)) for i, text in docs.items()}
    held = {i: sum(c.values()) for i, c in counts.items() if c}
    df = collections.Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in queries.items():
        scores = []
        for i, n in held.items():
            norm = 25 + 75 * n * len(held) // sum(held.values())
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * norm))
                for t in terms(text) if (tf := counts[i][t])
            )
            scores += [(-score, i)] if score else []
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top], start=1)]
    return out


def perplexity(text, known, others):
    """Of the words of ``text`` in a Kneser-Ney model of the word pairs in ``known``; None without words.

    What is taken off the counts is the same as in the model of ``others``.
    """
    count = lambda texts: collections.Counter(p for t in texts for p in zip(["", *t.split()], t.split()))
    pairs, more = count(known), count(others)
    kinds, more_kinds = (collections.Counter(w for _, w in x) for x in (pairs, more))

    def discount(*counts):
        times = collections.Counter(n for c in counts for n in c.values())
        take = [0.5, 1.0, 1.5]
        if all(times[n] for n in range(1, 5)):
            y = times[1] / (times[1] + 2 * times[2])
            take = [min(max(n - (n + 1) * y * times[n + 1] / times[n], 0.05), n - 0.05) for n in (1, 2, 3)]
        return lambda n: take[min(n, 3) - 1]

    one, two = discount(kinds, more_kinds), discount(pairs, more)
    total = sum(kinds.values())
    unknown = sum(map(one, kinds.values())) / total / (len(kinds) + 1)
    surprise, words_ = 0.0, (text or "").split()
    for before, word in zip(["", *words_], words_):
        p = unknown + ((kinds[word] - one(kinds[word])) / total if word in kinds else 0)
        after = {w: n for (b, w), n in pairs.items() if b == before}
        if after:
            p *= sum(map(two, after.values())) / sum(after.values())
            p += (after[word] - two(after[word])) / sum(after.values()) if word in after else 0
        surprise -= math.log(p)
    return math.exp(surprise / len(words_)) if words_ else None
