"""Unoptimised pure-Python reference implementations of the corpus operators."""

import re
from itertools import combinations


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def components(n_nodes: int, has_edge) -> list[int]:
    labels = list(range(n_nodes))
    for i, j in combinations(range(n_nodes), 2):
        if labels[i] != labels[j] and has_edge(i, j):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicate_components(texts) -> list[int]:
    sets = [shingle_set(text) for text in texts]
    return components(
        len(sets),
        lambda a, b: sets[a]
        and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]),
    )


def without_repeated_lines(texts, min_run: int) -> list[str | None]:
    seen, results = set(), []
    for text in texts:
        prefix, *lines = re.split(rb"(?m)^(?=[^\S\n]*\S)", (text or "").encode())
        duplicate_indices = set()
        for start in range(len(lines) - min_run + 1):
            window = tuple(line.strip() for line in lines[start : start + min_run])
            duplicate_indices.update(
                range(start, start + min_run) if window in seen else ()
            )
            seen.add(window)
        deduplicated = prefix + b"".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append(None if text is None else deduplicated.decode())
    return results


def benchmark_hits(text, items, ngram_size: int = 13) -> tuple[int, int, list[str]]:
    """Return the word count, the number of words covered by benchmark n-grams, and the matching item IDs."""

    def extract_words(source):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(source))

    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_words(item)
        width = min(ngram_size, len(item))
        ngrams = {
            tuple(item[start : start + width]) for start in range(len(item) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def to_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    pii_rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 12 <= len(to_digits(s)) <= 19 and passes_luhn(to_digits(s)),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(to_digits(s)) <= 15,
        ),
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in pii_rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
