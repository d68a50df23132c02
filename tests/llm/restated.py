"""Plain-Python statements of what the text operators return, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def fingerprint(text):
    """Majority vote of the bits of all three-word shingle hashes."""
    words = SPACED_WORD.findall((text or "").translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    votes = [0] * 64
    for h in (xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles):
        for bit in range(64):
            votes[bit] += h >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(shingles))


def components(prints, distance=3):
    """``{id: smallest id reachable}`` for ``{id: fingerprint}``, by comparing all with all."""
    ids_of = defaultdict(list)
    for name, value in prints.items():
        ids_of[value].append(name)
    left, root = set(ids_of), {}
    while left:
        group = [left.pop()]
        for value in group:
            near = {x for x in left if (x ^ value).bit_count() <= distance}
            left -= near
            group.extend(near)
        members = [name for value in group for name in ids_of[value]]
        root |= dict.fromkeys(members, min(members))
    return root


def quality_counts(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = SPACED_WORD.findall(text)
    lines = [x for x in text.split("\n") if SPACED_WORD.search(x)]
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def windows_of(items, width=10):
    """``{window: item ids}`` of ``{id: text}``."""
    found = defaultdict(set)
    for name, text in items.items():
        words = LETTER_WORD.findall((text or "").translate(LOWER))
        for k in range(max(1, len(words) - width + 1) if words else 0):
            found[tuple(words[k:k + width])].add(name)
    return found


def overlap(text, windows):
    """Words, words inside a window, and the items whose windows occur."""
    words = LETTER_WORD.findall((text or "").translate(LOWER))
    hit, names = set(), set()
    for size in {len(w) for w in windows}:
        for k in range(len(words) - size + 1):
            if owners := windows.get(tuple(words[k:k + size])):
                hit.update(range(k, k + size))
                names |= owners
    return len(words), len(hit), names
