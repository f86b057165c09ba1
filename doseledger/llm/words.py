"""Arrow-based tokenisation and term counting for batches of texts, used by the search index and the classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doseledger.llm.batches import run_starts

_STEM_LENGTHS = (3, 4, 6)
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class TermCounts(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format.

    ``terms[term]`` occurs ``count`` times in text ``row``. ``lengths`` holds the word count of each text.
    """

    terms: pa.Array
    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def count_words(texts: pa.Array) -> TermCounts:
    """Count the lowercased words in each text. A word is a run of Unicode letters, marks and digits."""
    cleaned = pa.array(
        [
            text.translate(_NON_ALNUM_TO_SPACE)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.binary(),
    )
    cleaned = pc.replace_substring_regex(
        cleaned.view(pa.string()), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    tokens = pc.ascii_split_whitespace(cleaned)
    encoded = tokens.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary).dictionary_encode()
    term_ids = lowercased.indices.to_numpy()[encoded.indices.to_numpy()]
    non_empty = term_ids != lowercased.dictionary.index("").as_py()
    row_ids = tokens.value_parent_indices().to_numpy()[non_empty]
    return _build_term_counts(
        lowercased.dictionary,
        row_ids,
        term_ids[non_empty],
        np.bincount(row_ids, minlength=len(texts)),
    )


def prefix_stems(words: pa.Array) -> list[pa.Array]:
    """Return each word's 3-, 4- and 6-character prefixes as ``abc*``, or null if the word is no longer than the prefix."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "")
        for n in _STEM_LENGTHS
    ]
    return [
        pc.if_else(pc.greater(lengths, n), stem, None)
        for n, stem in zip(_STEM_LENGTHS, stems)
    ]


def count_words_and_stems(texts: pa.Array) -> TermCounts:
    """Count words and their prefix stems, so that inflected forms of a word share features."""
    word_counts = count_words(texts)
    matrices = [word_counts]
    for stems in prefix_stems(word_counts.terms):
        stems = stems.dictionary_encode()
        stem_ids = stems.indices.fill_null(-1).to_numpy()[word_counts.term]
        repeats = word_counts.count * (stem_ids >= 0)
        matrices.append(
            _build_term_counts(
                stems.dictionary,
                word_counts.row.repeat(repeats),
                stem_ids.repeat(repeats),
                word_counts.lengths,
            )
        )
    return hstack_term_counts(matrices)


def hstack_term_counts(matrices: list[TermCounts]) -> TermCounts:
    """Horizontally stack matrices that count different terms over the same texts."""
    offsets = np.cumsum([0, *[len(matrix.terms) for matrix in matrices]])
    return TermCounts(
        pa.concat_arrays([matrix.terms for matrix in matrices]),
        np.concatenate([matrix.row for matrix in matrices]),
        np.concatenate(
            [matrix.term + offset for matrix, offset in zip(matrices, offsets)]
        ),
        np.concatenate([matrix.count for matrix in matrices]),
        matrices[0].lengths,
    )


def _build_term_counts(
    terms: pa.Array, row_ids: np.ndarray, term_ids: np.ndarray, lengths: np.ndarray
) -> TermCounts:
    keys = np.sort(row_ids << 32 | term_ids)
    starts = run_starts(keys)
    return TermCounts(
        terms,
        keys[starts] >> 32,
        keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
        lengths,
    )
