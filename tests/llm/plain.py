"""Pure-Python reference implementations of the corpus operators, favoring clarity over speed."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PERSONAL_DATA_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def runs(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def base_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngram_counts = Counter(runs(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall(ascii_lower(text))
    return set(runs(words, min(width, len(words)))) if words else set()


def components(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {node: min(group) for node, group in groups.items()}


def near_duplicate_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count, component ID and whether it is kept."""
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}

    def are_near_duplicates(a: set, b: set) -> bool:
        return 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    roots = components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if are_near_duplicates(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingle_sets
    ]


def contamination(
    texts: list[tuple],
    benchmark_items: list[tuple],
    containment: Fraction = Fraction(1),
) -> list[tuple]:
    """Return each document's ID, word count, hit positions and matched item IDs by counting aligned shingles per window."""
    shingle_index = defaultdict(list)
    for item_index, (item_id, text) in enumerate(benchmark_items):
        words = BENCHMARK_WORD.findall(ascii_lower(text))
        for start, window in enumerate(
            runs(words, min(10, len(words))) if words else []
        ):
            shingles = runs(list(window), min(3, len(window)))
            for offset, shingle in enumerate(shingles):
                shingle_index[shingle].append(
                    ((item_index, start, item_id, len(window), len(shingles)), offset)
                )
    result = []
    for doc_id, text in texts:
        words, hit_positions, matched_item_ids = (
            BENCHMARK_WORD.findall(ascii_lower(text)),
            set(),
            set(),
        )
        overlap_counts = Counter(
            (window, position - offset)
            for width in (1, 2, 3)
            for position, shingle in enumerate(runs(words, width))
            for window, offset in shingle_index.get(shingle, ())
        )
        for (
            (_, _, item_id, window_size, n_shingles),
            start,
        ), overlap in overlap_counts.items():
            if overlap >= containment * n_shingles:
                hit_positions.update(
                    range(max(start, 0), min(start + window_size, len(words)))
                )
                matched_item_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(str(item_id) for item_id in matched_item_ids - {None}),
            )
        )
    return result


def find_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Return the type, start and end offset of every valid PII match."""

    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        return {
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(pii_type, True)

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PERSONAL_DATA_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
