"""Pure-Python reference implementations of the corpus operators, for small inputs only."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PERSONAL_DATA = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def shingle_list(text: str | None, width: int) -> list[tuple]:
    """Return word shingles in order. A non-blank text under ``width`` words yields one shingle."""
    words = WORD.findall((text or "").encode().lower())
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def are_similar(left: set, right: set) -> bool:
    """Return whether the Jaccard similarity is at least 0.8."""
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def near_duplicates(texts: list, width: int) -> list[tuple[int, int]]:
    """Return the distinct shingle count and component id of each text."""
    shingle_sets = [set(shingle_list(text, width)) for text in texts]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = ((i, j) for i, j in pairs if are_similar(shingle_sets[i], shingle_sets[j]))
    return list(zip(map(len, shingle_sets), components(len(shingle_sets), edges)))


def without_repeated_bytes(texts: list, window: int) -> list[tuple[list, bytes]]:
    """Remove repeated byte windows and return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def repeated_words(texts: list, length: int, exact_only: bool) -> list[set[int]]:
    """Return byte offsets of words in passages that match an earlier text exactly or nearly."""
    passage_index, results = {}, []
    for text in texts:
        starts = [match.start() for match in WORD.finditer((text or "").encode())]
        shingles, width = shingle_list(text, 5), length - 4
        passages = [
            tuple(shingles[i : i + width]) for i in range(len(starts) - length + 1)
        ]
        results.append(set())
        for i, passage in enumerate(passages):
            candidates = set().union(
                *(passage_index.get(key, ()) for key in enumerate(passage))
            )
            similar = (
                are_similar(_to_multiset(passage), _to_multiset(other))
                for other in candidates
            )
            if passage in candidates or (not exact_only and any(similar)):
                results[-1].update(starts[i : i + length])
        for passage in passages:
            for key in enumerate(passage):
                passage_index.setdefault(key, set()).add(passage)
    return results


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Return validated PII spans, ordered by kind and then start offset."""
    return [
        (kind, *match.span())
        for kind, pattern in PERSONAL_DATA.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]


def _to_multiset(items: Iterable) -> set[tuple]:
    return {(item, i) for item, count in Counter(items).items() for i in range(count)}


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(character) for character in reversed(value) if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 13 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15
