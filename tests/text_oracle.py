"""Plain-Python statement of the post rules, used to check the Spark jobs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import regex

RUN = regex.compile(r"[\p{L}\p{N}]+")
STRETCH = regex.compile(r"[一-鿿]+|[^一-鿿]+")


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def java_split_tab(s: str) -> list[str]:
    parts = s.split("\t")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def parse(lines):
    """(line_id, line) pairs to accepted (line_id, doc_id, text) and rejected ids."""
    accepted, rejected = [], []
    for line_id, line in lines:
        f = java_split_tab(java_trim(line))
        if len(f) >= 2:
            accepted.append((line_id, java_trim(f[0]), java_trim(f[1])))
        else:
            rejected.append(line_id)
    return accepted, rejected


def segment(stretch: str, words: set[str], longest: int) -> list[str]:
    out, i = [], 0
    while i < len(stretch):
        step = 1
        for n in range(min(longest, len(stretch) - i), 1, -1):
            if stretch[i : i + n] in words:
                step = n
                break
        out.append(stretch[i : i + step])
        i += step
    return out


def terms_of(text: str, words: set[str], longest: int) -> list[str]:
    out = []
    for run in RUN.findall(text.lower()):
        for part in STRETCH.findall(run):
            if "一" <= part[0] <= "鿿":
                out.extend(segment(part, words, longest))
            else:
                out.append(part)
    return out


def weights(lines, dictionary, idf="floor"):
    words = set(dictionary)
    longest = max((len(w) for w in words), default=1)
    docs, _ = parse(lines)
    n = len(docs)
    tf = Counter()
    for _, doc_id, text in docs:
        for t in terms_of(text, words, longest):
            tf[(doc_id, t)] += 1
    df = Counter(t for (_, t) in tf)
    out = {}
    for (d, t), c in tf.items():
        ratio = (n // df[t]) if idf == "floor" else n / df[t]
        out[(d, t)] = (c, df[t], c * math.log(ratio))
    return n, out


def display(x: float) -> str:
    q = Decimal(x).quantize(Decimal("0.00001"), rounding=ROUND_HALF_EVEN)
    text = f"{q:,.5f}".rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


def vectors(w) -> dict[str, str]:
    by_doc = defaultdict(list)
    for (d, t), (_, _, x) in w.items():
        by_doc[d].append((t, display(x)))
    return {d: "\t".join(f"{t}:{x}" for t, x in sorted(es)) for d, es in by_doc.items()}
