"""Naive pure-Python reference implementations of the operators."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cache

from tokenizers import Tokenizer

Corpus = Mapping[int, str | None]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def without_repeated_phrases(corpus: Corpus, window_size: int) -> list[tuple]:
    """Remove repeated n-grams. Return each ``doc_id`` with its remaining text, ``n_words`` and ``n_removed``."""
    seen, rows = set(), []
    for doc_id in sorted(corpus):
        words, removed_indices = split_words(corpus[doc_id]), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        remaining_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        rows.append((doc_id, remaining_text, len(words), len(removed_indices)))
    return rows


def without_repeated_bytes(corpus: Corpus, window_size: int) -> list[tuple]:
    """Return each ``doc_id`` with its deduplicated bytes, ``n_bytes``, ``n_removed`` and the number of removed spans."""
    seen, rows = set(), []
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
        seen.update(windows)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                remaining_bytes,
                len(data),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
            )
        )
    return rows


def maximal_repeats(
    texts: list[bytes], min_length: int
) -> dict[bytes, set[tuple[int, int]]]:
    """Map each left- and right-maximal repeat to the text index and start offset of all its occurrences."""
    occurrences_by_substring = defaultdict(set)
    for row, text in enumerate(texts):
        for start, end in itertools.combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                occurrences_by_substring[text[start:end]].add((row, start))

    def differs_at_offset(occurrences: set[tuple[int, int]], offset: int) -> bool:
        context_positions = [(row, start + offset) for row, start in occurrences]
        return (
            len(
                {
                    texts[row][pos] if 0 <= pos < len(texts[row]) else (row, pos)
                    for row, pos in context_positions
                }
            )
            > 1
        )

    return {
        substring: occurrences
        for substring, occurrences in occurrences_by_substring.items()
        if differs_at_offset(occurrences, -1)
        and differs_at_offset(occurrences, len(substring))
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def near_duplicates(corpus: Corpus) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in corpus.items()}

    def meets_jaccard_threshold(left_id: int, right_id: int) -> bool:
        n_shared = len(shingles[left_id] & shingles[right_id])
        return n_shared > 0 and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        )

    cluster_ids = find_connected_components(
        shingles,
        (
            pair
            for pair in itertools.combinations(shingles, 2)
            if meets_jaccard_threshold(*pair)
        ),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def compute_base_statistics(text: str | None) -> tuple:
    """Return ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def tokenize(path: str, text: str | None) -> list[int]:
    return [*_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)
