"""Brute-force reference implementations of the operators. Documents are `(doc_id, text)` pairs."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def hash_list(values):
    return sha256(",".join(map(str, values)))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def get_ngrams(values, width):
    return [tuple(values[n : n + width]) for n in range(len(values) - width + 1)]


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(get_ngrams(tokens, 8))
    repeated_positions = {
        n + k
        for n, ngram in enumerate(get_ngrams(tokens, 8))
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def find_contamination(docs, benchmark_items, width=13):
    """Yield each document's ID, word count, matched word positions and matched item IDs."""

    def tokenize(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in get_ngrams(tokenize(text), min(width, len(tokenize(text)) or 1)):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(get_ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(tokens), matched_positions, matched_item_ids


def remove_duplicate_substrings(docs, width=100):
    """Return each document's ID, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted({(i, text or "") for i, text in docs if i is not None}):
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results[doc_id, text] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return [
        (i, *results.get((i, text or ""), ([], (text or "").encode())))
        for i, text in docs
    ]


def remove_common_lines(docs, min_chars=20, min_documents=3):
    """Yield each document's ID, remaining text, original line count and dropped line count."""

    def normalize_line(line):
        return ascii_lower(line.strip(ASCII_WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize_line(line)) >= min_chars:
                doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_doc_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if doc_id in (None, canonical_doc_ids.get(normalize_line(line), doc_id))
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def get_shingles(text, width):
    tokens = words(ascii_lower(text))
    return set(get_ngrams(tokens, min(width, len(tokens) or 1)))


def are_similar(a, b):
    if not a or not b or 100 * min(len(a), len(b)) < 80 * max(len(a), len(b)):
        return False
    n_common = len(a & b)
    return 100 * n_common >= 80 * (len(a) + len(b) - n_common)


def find_connected_components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def near_duplicates(docs, width):
    """Return each document's ID, shingle count, component ID and whether it is kept."""
    ids = [doc_id for doc_id, _ in docs]
    shingle_sets = [get_shingles(text, width) for _, text in docs]
    pairs = combinations([n for n, doc_id in enumerate(ids) if doc_id is not None], 2)
    labels = find_connected_components(
        len(docs),
        [(a, b) for a, b in pairs if are_similar(shingle_sets[a], shingle_sets[b])],
    )
    by_label = groupby(
        sorted(range(len(docs)), key=labels.__getitem__), labels.__getitem__
    )
    component_ids = {label: min(ids[n] for n in members) for label, members in by_label}
    return [
        (i, len(s), component_ids[label], i == component_ids[label])
        for i, s, label in zip(ids, shingle_sets, labels)
    ]


def find_pattern_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(digits):
        weighted = (
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(digits))
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
