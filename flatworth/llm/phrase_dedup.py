"""Remove passages that occur earlier in the corpus, using Aho-Corasick matching.

Recurring passages are first verified word by word, in shards that hold all variants of a passage. Each document
group then receives the passages relevant to it, compiles them into automata, and scans its full texts. Each document
is therefore matched only against its own group's passages, rather than every passage in the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from flatworth.llm.arrays import (
    span_coverage_mask,
    to_list_array,
    names,
    numbers,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    iter_chunk_bounds,
    to_struct_array,
)
from flatworth.llm.corpus import Columns, group_bytes, assign_hash_groups, map_cogroups
from flatworth.llm.excerpts import find_recurring_excerpts
from flatworth.llm.texts import Texts, Words
from flatworth.llm.windows import SlidingWindows

_PASSAGE_SCHEMA = "passage binary, source_doc_id bigint, source_start int"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "occurrences array<struct<start: int, length: int, source_doc_id: bigint, source_start: int>>"
)

# Longer passages are split into overlapping chunks to bound the automaton depth.
_WINDOWS_PER_PASSAGE = 1024
_WORDS_PER_AUTOMATON = 250_000
_BITS_PER_LETTER = 5


def remove_repeated_phrases(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a ``min_words``-word window that also starts earlier in the corpus.

    Corpus order is by document id, then position, and all matching is against the original input. Words are split on
    ASCII whitespace and compared exactly. The result has one row per document: ``doc_id``, the remaining words joined
    by spaces as ``text``, ``n_words``, ``n_removed``, and the removed ``occurrences``, each with its ``start`` and
    ``length`` in words and the location where the passage first appears. Occurrences may overlap.

    Null or empty texts have no words, and long texts are never truncated. Among identical texts, the one with the
    smallest id is kept. Rows with a null id are dropped, duplicate ids count once, extra columns are ignored, and
    empty input gives empty output.
    """
    groups = assign_hash_groups(docs)
    excerpts = find_recurring_excerpts(groups, SlidingWindows(min_words, "words"))
    passages_df = excerpts.examine(
        partial(_confirm_passages, min_words),
        _PASSAGE_SCHEMA,
        group_bytes(docs.sparkSession) // 8,
    )
    return map_cogroups(
        groups,
        passages_df.select("group", inline("findings")),
        _remove_repeated_passages,
        _RESULT_SCHEMA,
    )


def _confirm_passages(width: int, excerpts: pa.Table) -> pa.ListArray:
    """Return, for each excerpt, the runs of repeated windows whose first occurrences are also consecutive."""
    words = Words.of(excerpts["body"])
    n_windows = words.counts - width + 1
    excerpt_indices = lengths_to_segment_ids(n_windows)
    offsets = concat_ranges(0, n_windows)
    positions = words.offsets[excerpt_indices] + offsets
    phrase_ids = _assign_window_ids(names(_words_to_arrow(words)), width)[positions]

    # Excerpts are in corpus order, so the first window with a phrase is its first occurrence in the corpus.
    _, first_indices, phrase_ids = np.unique(
        phrase_ids, return_index=True, return_inverse=True
    )
    repeated = np.flatnonzero(
        (first_indices[phrase_ids] != np.arange(len(phrase_ids)))
        | (numbers(excerpts["n_places"]) > 1)[excerpt_indices]
    )
    source_indices = first_indices[phrase_ids[repeated]]
    source_doc_ids = numbers(excerpts["first_doc"])[excerpt_indices[source_indices]]
    source_starts = (
        numbers(excerpts["first_start"])[excerpt_indices[source_indices]]
        + offsets[source_indices]
    )

    positions = positions[repeated]
    ranks = np.arange(len(repeated))
    run_bounds = run_offsets(
        positions - ranks,
        source_doc_ids,
        source_starts - ranks,
        offsets[repeated] // _WINDOWS_PER_PASSAGE,
    )
    run_first = run_bounds[:-1]
    run_last = run_bounds[1:] - 1
    texts = words.texts.cut(
        words.starts[positions[run_first]],
        words.ends[positions[run_last] + width - 1] + 1,
    )
    passages = to_struct_array(
        passage=texts.to_arrow(),
        source_doc_id=source_doc_ids[run_first],
        source_start=source_starts[run_first],
    )
    return to_list_array(np.searchsorted(positions[run_first], words.offsets), passages)


def _assign_window_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Turn word ids into window ids by prefix doubling. Two windows share an id if and only if they are equal."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = names(ids[:-step] << 32 | ids[step:])
        current_width = current_width + step
    return ids


def _words_to_arrow(spaced_words: Words) -> pa.Array:
    return Texts(
        spaced_words.texts.data,
        np.append(spaced_words.starts, len(spaced_words.texts.data)),
    ).to_arrow()


def _remove_repeated_passages(docs: pa.Table, passages: pa.Table) -> Columns:
    passages = passages.group_by(
        ["passage", "source_doc_id", "source_start"], use_threads=False
    ).aggregate([])
    words = Words.of(docs["text"]).spaced()
    patterns = Words.of(passages["passage"])
    ends, passage_indices = _find_occurrences(patterns, words)
    starts = ends - patterns.counts[passage_indices]
    order = np.lexsort((ends, starts))
    starts = starts[order]
    ends = ends[order]
    passage_indices = passage_indices[order]

    rows = np.searchsorted(words.offsets, starts, "right") - 1
    matches = {
        "start": starts - words.offsets[rows],
        "length": ends - starts,
        "source_doc_id": numbers(passages["source_doc_id"])[passage_indices],
        "source_start": numbers(passages["source_start"])[passage_indices],
    }
    is_source = (matches["source_doc_id"] == numbers(docs["doc_id"])[rows]) & (
        matches["source_start"] == matches["start"]
    )
    is_duplicate = (ends <= words.offsets[rows + 1]) & ~is_source
    removal_mask = span_coverage_mask(
        len(words.starts), starts[is_duplicate], ends[is_duplicate]
    )
    return {
        "doc_id": docs["doc_id"],
        "text": _remove_words(words, removal_mask),
        "n_words": words.counts,
        "n_removed": np.bincount(words.rows()[removal_mask], minlength=len(docs)),
        "occurrences": to_list_array(
            np.searchsorted(starts[is_duplicate], words.offsets),
            to_struct_array(**matches).filter(is_duplicate),
        ),
    }


def _find_occurrences(patterns: Words, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end position and pattern index of every match of ``patterns`` in ``words``.

    The automaton scans a node's children linearly, so it is fast only on a small alphabet. Each distinct word is
    therefore encoded as a few letters, the first from a separate alphabet so that matches start on word boundaries.
    """
    word_ids = names(
        pa.concat_arrays([_words_to_arrow(patterns), _words_to_arrow(words)])
    )
    n_letters = max(
        1, -(-int(word_ids.max(initial=0)).bit_length() // _BITS_PER_LETTER)
    )
    letters = np.empty((len(word_ids), n_letters), np.uint8)
    for i in range(n_letters):
        letters[:, i] = (word_ids >> _BITS_PER_LETTER * i) % (1 << _BITS_PER_LETTER) + (
            96 if i else 64
        )
    encoded = letters.tobytes().decode("ascii")
    pattern_offsets = (patterns.offsets * n_letters).tolist()
    search_text = encoded[len(patterns.starts) * n_letters :]

    def iter_matches() -> Iterator[int]:
        for start, end in iter_chunk_bounds(patterns.offsets, _WORDS_PER_AUTOMATON):
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for index in range(start, end):
                automaton.add_word(
                    encoded[pattern_offsets[index] : pattern_offsets[index + 1]], index
                )
            automaton.make_automaton()
            yield from chain.from_iterable(automaton.iter(search_text))

    last_letter_positions, pattern_indices = (
        np.fromiter(iter_matches(), np.int64).reshape(-1, 2).T
    )
    return last_letter_positions // n_letters + 1, pattern_indices


def _remove_words(spaced_words: Words, removal_mask: np.ndarray) -> pa.Array:
    retained_indices = np.flatnonzero(~removal_mask)
    text_offsets = np.searchsorted(retained_indices, spaced_words.offsets)
    ends = spaced_words.ends[retained_indices] + 1
    ends[text_offsets[1:][np.diff(text_offsets) > 0] - 1] -= 1
    data, byte_offsets = spaced_words.texts.cut(
        spaced_words.starts[retained_indices], ends
    )
    return Texts(data, byte_offsets[text_offsets]).to_arrow()
