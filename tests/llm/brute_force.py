"""Brute-force reference implementations of the exact operators, for in-memory inputs."""

import hashlib
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

import xxhash


def find_repeated_spans(
    texts: Sequence[str | None], min_bytes: int
) -> list[list[tuple[int, int]]]:
    seen, result = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + min_bytes))
            seen.add(window)
        result.append(spans)
    return result


def simhash(text: str | None, width: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + width] for i in range(max(bool(words), len(words) - width + 1))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    labels: dict[int, int] = {}
    for root in range(len(fingerprints)):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for i, candidate in enumerate(fingerprints):
                if (
                    i not in labels
                    and ((current ^ candidate) % 2**64).bit_count() <= max_distance
                ):
                    labels[i] = root
                    stack.append(i)
    return [labels[index] for index in range(len(fingerprints))]


def compute_contamination(
    text: str | None, items: Sequence[tuple], width: int = 10
) -> dict:
    def tokenize(raw: str | None) -> list[re.Match]:
        lowered = (raw or "").encode().lower().decode()
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    tokens = tokenize(text)
    words = [match[0] for match in tokens]
    hit_indices = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = [match[0] for match in tokenize(item_text)]
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1) if item_words else []:
            if tuple(words[start : start + size]) in ngrams:
                hit_indices.update(range(start, start + size))
                item_ids.add(item_id)
    starts = [
        tokens[i].start() for i in sorted(hit_indices) if i - 1 not in hit_indices
    ]
    ends = [tokens[i].end() for i in sorted(hit_indices) if i + 1 not in hit_indices]
    return {
        "n_words": len(words),
        "n_hit": len(hit_indices),
        "hit_spans": list(zip(starts, ends, strict=True)),
        "item_ids": sorted(str(item_id) for item_id in item_ids - {None}),
        "contaminated": bool(hit_indices),
    }


def quality_counts(text: str | None) -> dict:
    text, word_re = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_re.findall(text)
    lines = [line for line in text.split("\n") if word_re.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    }


def runs(
    words: Sequence, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each periodic run, trying every period and position."""
    result = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end < len(words) and words[end] == words[end - period]:
                continue
            if end - start >= max(min_words, min_repeats * period):
                segment = words[start:end]
                if all(
                    segment[shift:] != segment[:-shift] for shift in range(1, period)
                ):
                    result.append((start, end - start, period))
            start = end - period + 1
    return sorted(result, key=lambda run: (run[0], run[2]))


def collapse_runs(words: Sequence, all_runs: Sequence[tuple[int, int, int]]) -> list:
    dropped = {
        i
        for start, length, period in all_runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def summarize_runs(words: Sequence[bytes]) -> tuple:
    """Return the run count, top run by exponent, and SHA-256 of the runs and collapsed text."""
    all_runs = runs(words)
    top_run = max(all_runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in all_runs
    ).encode()
    return (
        len(all_runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        hashlib.sha256(serialized).hexdigest(),
        hashlib.sha256(b" ".join(collapse_runs(words, all_runs))).hexdigest(),
    )
